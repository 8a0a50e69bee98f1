"""Streaming bar deduplication and resampling into candles.

Lateness is based on each bar's delay from ``bar_time`` to ``received_at`` rather than on a Spark
watermark, so results do not depend on micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickflow import schemas
from wickflow.functions.times import MINUTE, elapsed, floor_time, shift_time
from wickflow.operators.bars import filter_usable
from wickflow.operators.relational import last_n_per_group, top_n_per_group
from wickflow.operators.resample import to_candles
from wickflow.schemas import BAR_HISTORY, BAR_KEY, LONG, STRING, TIMESTAMP
from wickflow.sources.revisions import MergeRule
from wickflow.sources.tables import open_table
from wickflow.streaming.runs import Batch, KeyedStateStore, StreamRun

CANDLES = schemas.struct(
    symbol=STRING,
    market=STRING,
    bucket_start=TIMESTAMP,
    **schemas.double_fields(*schemas.OHLCV),
    trades=LONG,
    bar_count=LONG,
)

_BAR_KEY = schemas.struct(symbol=STRING, bar_time=TIMESTAMP)
# State rows store their batch's watermark in ``horizon``: the earliest ``bar_time`` that could still arrive on time.
_SEEN_KEYS = schemas.struct(symbol=STRING, bar_time=TIMESTAMP, horizon=TIMESTAMP)
_BUFFERED_BARS = StructType(
    [*BAR_HISTORY, *schemas.struct(bucket_start=TIMESTAMP, horizon=TIMESTAMP)]
)


def _filter_on_time_bars(bars_df: DataFrame, max_delay: int) -> DataFrame:
    return bars_df.where(elapsed("bar_time", "received_at") <= max_delay)


def _compute_watermarks(
    state_store: KeyedStateStore, batch: Batch, max_delay: int
) -> list[Column]:
    """Return the watermarks before and after the batch. Each is null until a bar has arrived."""
    batch_watermarks_df = batch.rows.select(
        shift_time("received_at", -max_delay).alias("own")
    )
    combined_df = (
        state_store.all_versions(batch)
        .select("horizon")
        .unionByName(batch_watermarks_df, allowMissingColumns=True)
    )
    watermarks = combined_df.agg(
        F.unix_micros(F.max("horizon")),
        F.unix_micros(F.max(F.coalesce("horizon", "own"))),
    ).first()
    return [F.timestamp_micros(F.lit(micros).cast("long")) for micros in watermarks]


def dedupe_bars(
    spark: SparkSession,
    run: StreamRun,
    *,
    source: str,
    target: str,
    max_delay_minutes: int = 60,
) -> None:
    """Deduplicate the stream, appending only the first on-time version of each bar.

    State holds only the keys that can still arrive on time. If ``received_at`` moves backwards,
    bars behind the watermark are deduplicated against the target table.
    """
    table = open_table(spark, target)
    state_store = KeyedStateStore(spark, run, _SEEN_KEYS, MergeRule(BAR_KEY))
    max_delay = max_delay_minutes * MINUTE
    key_columns = list(BAR_KEY)

    def process_batch(batch: Batch) -> None:
        previous_watermark, watermark = _compute_watermarks(
            state_store, batch, max_delay
        )
        is_expired = F.col("bar_time") < previous_watermark
        keys_df = batch.rows.select(*key_columns)
        with state_store.before(batch, keys_df, expired=is_expired) as state_df:
            new_df = top_n_per_group(batch.rows, key_columns, ["bar_id"], 1).join(
                state_df, key_columns, "anti"
            )
            if not keys_df.where(is_expired).isEmpty():
                new_df = new_df.join(
                    table.read(_BAR_KEY).where(is_expired), key_columns, "anti"
                )
            table.append_once(new_df.select(*BAR_HISTORY.names), batch.label)
        state_store.leave(
            batch,
            keys_df.where(F.col("bar_time") >= watermark)
            .distinct()
            .withColumn("horizon", watermark),
        )

    run.each_batch(
        _filter_on_time_bars(run.bars(spark, source), max_delay),
        process_batch,
        cache=False,
    )


def build_candles(
    spark: SparkSession,
    run: StreamRun,
    *,
    source: str,
    target: str,
    minutes: int = 5,
    max_delay_minutes: int = 10,
) -> None:
    """Aggregate bars into candles, with on-time corrections replacing the original bar.

    Each batch upserts the affected candles into ``target``. Bars must arrive in ``received_at``
    order. Out-of-order bars whose candle is already finalized go to the ``late`` side output.
    """
    # Replace a bucket's candles for all markets together, since a correction may move a bar between markets.
    rule = MergeRule(["symbol", "bucket_start"])
    bucket_width = minutes * MINUTE
    max_delay = max_delay_minutes * MINUTE
    table = open_table(spark, target)
    late_table = run.side_output(spark, "late")
    state_store = KeyedStateStore(spark, run, _BUFFERED_BARS, rule)

    def process_batch(batch: Batch) -> None:
        previous_watermark, watermark = _compute_watermarks(
            state_store, batch, max_delay
        )
        df = batch.rows.select(*BAR_HISTORY.names).withColumn(
            "bucket_start", floor_time("bar_time", bucket_width)
        )
        bucket_end = shift_time("bucket_start", bucket_width)
        is_final = (bucket_end <= previous_watermark).eqNullSafe(True)
        if not (late_df := df.where(is_final)).isEmpty():
            late_table.append_once(late_df, batch.label)
        df = df.where(~is_final)
        with state_store.before(
            batch, df.select(*rule.key), expired=is_final
        ) as state_df:
            bars_df = last_n_per_group(
                state_df.drop("horizon").unionByName(df), BAR_KEY, "bar_id"
            )
            table.merge(to_candles(bars_df, bucket_width), rule, batch.label)
            state_store.leave(
                batch,
                bars_df.where(bucket_end > watermark).withColumn("horizon", watermark),
            )

    run.each_batch(
        _filter_on_time_bars(filter_usable(run.bars(spark, source)), max_delay),
        process_batch,
        cache=False,
    )
