"""Streaming signals, alerts, indicators and forecasts.

``source`` is a location supported by ``sources.bar_store.stream_history``. Batches must be in arrival
order; within a batch, these jobs order rows by ``bar_id``, or by broker timestamp for Kafka.
Per-symbol state never expires, so a market closure does not restart the warm-up period.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickflow import schemas
from wickflow.operators import bars, indicators
from wickflow.operators.detectors import (
    BUILT_IN_DETECTORS,
    AnomalyDetector,
    Detector,
    LinearPredictor,
)
from wickflow.operators.relational import last_n_per_group
from wickflow.operators.series import MAX, Series
from wickflow.operators.signals import (
    SIGNAL_SOURCE_COLUMNS,
    next_close_forecasts,
    reach,
    score,
    signal_rows,
)
from wickflow.operators.skew import lookup_join, collapse_hot_duplicates
from wickflow.schemas import BAR_HISTORY, DOUBLE, INT, LONG, STRING, TIMESTAMP
from wickflow.sources.bar_store import with_arrival_order
from wickflow.sources.revisions import MergeRule
from wickflow.sources.tables import Table, open_table
from wickflow.streaming.runs import Batch, KeyedStateStore, StreamRun
from wickflow.workspace import cached

_BAR_FIELDS = dict(
    symbol=STRING,
    bar_time=TIMESTAMP,
    market=STRING,
    bar_id=LONG,
    **schemas.double_fields(*schemas.OHLCV),
)
_INDICATOR_STATE_FIELDS = {
    **schemas.double_fields(*indicators.STATE_COLUMNS),
    "changes_seen": INT,
}
# ``arrival`` is the sort key, and ``top_id`` is the symbol's ``bar_id`` high-water mark.
_RECENT_BARS = StructType([*BAR_HISTORY, *schemas.struct(arrival=LONG, top_id=LONG)])
_BAR_VERSION = schemas.struct(symbol=STRING, bar_time=TIMESTAMP, bar_id=LONG)
_SYMBOL_MERGE_RULE = MergeRule(["symbol"])
_MIN_ID_SENTINEL = -(2**63)

SIGNALS_WITH_LINEAGE = schemas.struct(
    bar_id=LONG, **schemas.SIGNAL_FIELDS, close=DOUBLE, **schemas.LINEAGE_FIELDS
)
ALERTS = schemas.struct(
    symbol=STRING,
    bar_time=TIMESTAMP,
    market=STRING,
    bar_id=LONG,
    anomaly_type=STRING,
    volume_ratio=DOUBLE,
    price_ratio=DOUBLE,
)
INDICATORS = schemas.struct(
    symbol=STRING,
    bar_time=TIMESTAMP,
    bar_id=LONG,
    **schemas.double_fields("close", "session_vwap", "ema", "rsi"),
)
FORECASTS = schemas.struct(
    symbol=STRING,
    last_time=TIMESTAMP,
    last_close=DOUBLE,
    window_size=INT,
    next_close=DOUBLE,
    confidence=DOUBLE,
)


def _union_state_and_new_rows(state_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union state rows with new rows, adding an ``is_new`` flag to distinguish them."""
    shared_columns = [name for name in state_df.columns if name in new_df.columns]
    flagged_df = new_df.select(*shared_columns, F.lit(True).alias("is_new"))
    return state_df.withColumn("is_new", F.lit(False)).unionByName(
        flagged_df, allowMissingColumns=True
    )


def score_signals(
    spark: SparkSession,
    run: StreamRun,
    *,
    source: str,
    target: str,
    per_market: bool = False,
    detectors: Sequence[Detector] = BUILT_IN_DETECTORS,
) -> None:
    """Score each incoming bar against the bars that arrived before it, and append its signals.

    Late, corrected and backfilled bars are scored as the latest bar, regardless of ID. With ``per_market``,
    history is keyed by symbol and market. Unusable rows and duplicates of bars scored in a previous
    batch go to the ``quarantine`` side output. Each bar's signals are written atomically.
    """
    table = open_table(spark, target)
    quarantine_table = run.side_output(spark, "quarantine")
    key_columns = ["symbol", "market"] if per_market else ["symbol"]
    lookback = max(reach(detectors), 1)
    state_store = KeyedStateStore(spark, run, _RECENT_BARS, MergeRule(key_columns))
    passthrough_columns = [
        "bar_id",
        *SIGNAL_SOURCE_COLUMNS,
        "close",
        *schemas.LINEAGE_FIELDS,
    ]

    def process_batch(batch: Batch) -> None:
        incoming_df = bars.filter_usable(batch.rows)
        with state_store.before(batch, incoming_df.select(*key_columns)) as state_df:
            max_ids_df = state_df.select(*key_columns, "top_id").distinct()
            new_df, replayed_df = _split_replays(
                incoming_df, max_ids_df, state_df, table
            )
            rejected_df = bars.filter_unusable(batch.rows).unionByName(
                replayed_df.withColumn("reject_reason", F.lit("replayed"))
            )
            quarantine_table.append_once(rejected_df, batch.label)

            new_df = with_arrival_order(new_df, source).withColumn(
                "is_new", F.lit(True)
            )
            history_df = new_df.unionByName(
                state_df.drop("top_id"), allowMissingColumns=True
            )
            key_window = Window.partitionBy(*key_columns)
            latest_df = bars.latest_bars_per_symbol(
                history_df, lookback, "arrival", key_columns
            )
            state_columns = {
                "arrival": F.row_number().over(key_window.orderBy("arrival"))
                + _MIN_ID_SENTINEL,
                "top_id": F.greatest("top_id", F.max("bar_id").over(key_window)),
            }
            state_store.leave(
                batch,
                latest_df.join(max_ids_df, key_columns, "left").withColumns(
                    state_columns
                ),
            )

            # Write signals last: a retry that finds them in the target would treat its own bars as replays.
            scored_series = score(
                Series.of(
                    history_df,
                    key_columns,
                    "arrival",
                    before=lookback,
                    version=["bar_time"],
                ),
                detectors,
            )
            table.append_by_day(
                signal_rows(
                    scored_series.frame().where("is_new"),
                    detectors,
                    passthrough_columns,
                ),
                batch.label,
            )

    run.each_batch(run.bars(spark, source), process_batch)


def _split_replays(
    incoming_df: DataFrame, max_ids_df: DataFrame, state_df: DataFrame, table: Table
) -> list[DataFrame]:
    """Split bars into new and previously scored. Only IDs at or below the symbol's high-water mark are looked up."""
    joined_df = lookup_join(
        incoming_df,
        max_ids_df,
        max_ids_df.drop("top_id").columns,
        "inner",
        spread_by=["bar_id"],
    )
    candidates_df = joined_df.where("bar_id <= top_id")
    if candidates_df.isEmpty():
        return [incoming_df, incoming_df.limit(0)]
    join_keys = _BAR_VERSION.names
    seen_df = state_df.select(*join_keys).unionByName(
        table.read_around(_BAR_VERSION, candidates_df)
    )
    replayed_keys_df = lookup_join(
        seen_df,
        candidates_df.select(*join_keys).distinct(),
        join_keys,
        "semi",
        spread_by=join_keys,
    ).distinct()
    return [
        lookup_join(incoming_df, replayed_keys_df, join_keys, how, spread_by=join_keys)
        for how in ("anti", "semi")
    ]


def _flag_late_rows(df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return usable rows with an ``on_time`` flag and a ``late_copies`` count of late or duplicate occurrences."""
    profile = bars.symbol_profile(df, "arrival")
    incoming_df = collapse_hot_duplicates(bars.filter_usable(df), profile)
    state_times_df = state_df.select(
        "symbol", "bar_time", F.lit(_MIN_ID_SENTINEL).alias("arrival")
    )
    combined_df = incoming_df.unionByName(state_times_df, allowMissingColumns=True)
    series = Series.of(combined_df, ["symbol"], "arrival", profile=profile)
    running_max_df = series.running(
        include_current=False, newest=(MAX, F.col("bar_time"))
    ).frame()
    is_on_time = F.isnull("newest") | (F.col("bar_time") > F.col("newest"))
    return running_max_df.where(F.isnotnull("copies")).select(
        *BAR_HISTORY.names,
        is_on_time.alias("on_time"),
        (F.col("copies") - is_on_time.cast("long")).alias("late_copies"),
    )


def _foreach_on_time_batch(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    state_schema: StructType,
    handler: Callable[[Batch, DataFrame, KeyedStateStore], None],
) -> None:
    """Route late and duplicate bars to the ``late`` side output, and pass the rest, unioned with state, to ``handler``."""
    state_store = KeyedStateStore(spark, run, state_schema, _SYMBOL_MERGE_RULE)
    late_table = run.side_output(spark, "late")

    def route_batch(batch: Batch) -> None:
        df = with_arrival_order(batch.rows.select(*BAR_HISTORY.names), source)
        with state_store.before(batch, df.select("symbol")) as state_df, cached(
            _flag_late_rows(df, state_df)
        ) as flagged_df:
            late_table.append_once(
                flagged_df.where(F.col("late_copies") > 0).drop("on_time"), batch.label
            )
            handler(
                batch,
                _union_state_and_new_rows(state_df, flagged_df.where("on_time")),
                state_store,
            )

    run.each_batch(run.bars(spark, source), route_batch, cache=False)


def alert_on_anomalies(
    spark: SparkSession,
    run: StreamRun,
    *,
    source: str,
    target: str,
    detector: AnomalyDetector = AnomalyDetector(),
) -> None:
    """Append an alert for each anomalous bar. Late and duplicate bars go to the ``late`` side output."""
    table = open_table(spark, target)

    def process_batch(
        batch: Batch, history_df: DataFrame, state_store: KeyedStateStore
    ) -> None:
        series = Series.of(
            history_df, ["symbol"], "bar_time", before=detector.window_size
        )
        scored_df = score(series, [detector]).frame()
        signal_column = detector.signal_type
        alerts_df = scored_df.where(
            F.col("is_new") & (F.col(signal_column)["direction"] == "ANOMALY")
        )
        table.append_once(
            alerts_df.select(*_BAR_FIELDS, f"{signal_column}.details.*").select(
                *ALERTS.names
            ),
            batch.label,
        )
        state_store.leave(
            batch,
            last_n_per_group(
                history_df, ["symbol"], "bar_time", count=detector.window_size
            ),
        )

    _foreach_on_time_batch(
        spark, run, source, schemas.struct(**_BAR_FIELDS), process_batch
    )


def add_indicators(
    spark: SparkSession, run: StreamRun, *, source: str, target: str
) -> None:
    """Append each bar with its session VWAP, EMA and RSI. Late and duplicate bars go to the ``late`` side output."""
    table = open_table(spark, target)

    def process_batch(
        batch: Batch, history_df: DataFrame, state_store: KeyedStateStore
    ) -> None:
        resume_state = F.when(
            ~F.col("is_new"), F.struct(*indicators.STATE_COLUMNS)
        ).alias(indicators.RESUME)
        df = history_df.select(*_BAR_FIELDS, "is_new", resume_state)
        series = Series.of(df, ["symbol"], "bar_time", before=indicators.RSI_PERIOD + 1)
        with cached(
            indicators.with_indicators(series).frame().drop(indicators.RESUME)
        ) as enriched_df:
            table.append_once(
                enriched_df.where("is_new").select(
                    *_BAR_FIELDS, "session_vwap", "ema", "rsi"
                ),
                batch.label,
            )
            state_store.leave(
                batch, last_n_per_group(enriched_df, ["symbol"], "bar_time")
            )

    _foreach_on_time_batch(
        spark,
        run,
        source,
        schemas.struct(**_BAR_FIELDS, **_INDICATOR_STATE_FIELDS),
        process_batch,
    )


def forecast_next_close(
    spark: SparkSession,
    run: StreamRun,
    *,
    source: str,
    target: str,
    predictor: LinearPredictor = LinearPredictor(),
) -> None:
    """Upsert a linear forecast of each symbol's next close. Late bars and corrections are applied in event-time order."""
    table = open_table(spark, target)
    state_store = KeyedStateStore(
        spark, run, schemas.struct(**_BAR_FIELDS), _SYMBOL_MERGE_RULE
    )

    def process_batch(batch: Batch) -> None:
        with state_store.before(batch, batch.rows.select("symbol")) as state_df:
            latest_df = state_store.leave(
                batch,
                bars.latest_bars_per_symbol(
                    _union_state_and_new_rows(state_df, batch.rows),
                    predictor.window_size,
                ),
            )
        table.merge(
            next_close_forecasts(latest_df, predictor), _SYMBOL_MERGE_RULE, batch.label
        )

    run.each_batch(run.bars(spark, source), process_batch, cache=False)
