"""Streaming feed monitoring: market counts, sessionization and live/backup mismatch alerts.

These jobs avoid Spark watermarks, which silently drop late rows. Rows that arrive too far out of
order to be processed are written in full to the job's ``late`` side output.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickflow import schemas
from wickflow.functions.times import HOUR, MINUTE, elapsed, period_number
from wickflow.operators import backup, messages, quality
from wickflow.operators.bars import filter_usable
from wickflow.operators.skew import lookup_join, salted_join
from wickflow.schemas import BAR_KEY, BOOLEAN, LONG, STRING, TIMESTAMP
from wickflow.sources.inputs import stream_files
from wickflow.sources.revisions import MergeRule
from wickflow.sources.tables import open_table
from wickflow.streaming.runs import (
    Batch,
    KeyedStateStore,
    StreamRun,
    get_pending_table_location,
)

_SESSION_FIELDS = dict(
    topic=STRING,
    message_key=STRING,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    message_count=LONG,
)

SESSIONS = schemas.struct(**_SESSION_FIELDS)
MISMATCHES = schemas.struct(
    bar_id=LONG,
    backfill_id=LONG,
    symbol=STRING,
    bar_time=TIMESTAMP,
    **schemas.double_fields(
        "live_close", "backup_close", "live_volume", "backup_volume"
    ),
)

# ``feed`` is a non-null composite of topic and message key. Its sessions up to ``final_until`` are finalized.
_OPEN_SESSIONS = schemas.struct(feed=STRING, **_SESSION_FIELDS, final_until=TIMESTAMP)
_BAR_VERSIONS = schemas.struct(
    symbol=STRING,
    bar_time=TIMESTAMP,
    is_live=BOOLEAN,
    id=LONG,
    arrived_at=TIMESTAMP,
    **schemas.double_fields("close", "volume"),
)
_MAX_MARKETS_SHOWN = 100


def count_markets(
    spark: SparkSession, run: StreamRun, *, source: str, target: str | None = None
) -> None:
    """Publish running counts of parsed bars per market after each batch, or print the top counts if no target is set."""

    def report_counts(batch: Batch) -> None:
        if table:
            table.publish(batch.rows)
        else:
            batch.rows.orderBy(F.desc("bar_count")).show(
                _MAX_MARKETS_SHOWN, truncate=False
            )

    table = target and open_table(spark, target)
    run.each_batch(
        messages.market_counts(run.raw_messages(spark, source)),
        report_counts,
        output_mode="complete",
        cache=False,
    )


def track_feed_sessions(
    spark: SparkSession,
    run: StreamRun,
    *,
    source: str,
    target: str,
    gap_minutes: int = 5,
    disorder_hours: int = 24,
) -> None:
    """Sessionize raw messages by topic and key. Inactivity longer than ``gap_minutes`` ends a session.

    Sessions within ``disorder_hours`` of their key's latest message stay in the companion table
    ``<target>_open``, where late messages can still extend or merge them. Older sessions are appended to ``target``.
    """
    final_table = open_table(spark, target)
    pending_table = open_table(spark, get_pending_table_location(target))
    late_table = run.side_output(spark, "late")
    rule = MergeRule(["feed"])
    gap = gap_minutes * MINUTE
    state_store = KeyedStateStore(spark, run, _OPEN_SESSIONS, rule)
    feed_window = Window.partitionBy("feed")
    is_on_time = F.isnotnull("broker_time") & ~(
        elapsed("final_until", "broker_time") <= gap
    ).eqNullSafe(True)
    is_final = (
        elapsed("last_time", F.max("last_time").over(feed_window))
        > disorder_hours * HOUR + gap
    )
    final_until = F.max(
        F.greatest("final_until", F.when(F.col("is_final"), F.col("last_time")))
    ).over(feed_window)

    def process_batch(batch: Batch) -> None:
        messages_df = batch.rows.withColumn(
            "feed", F.to_json(F.array("topic", "message_key"))
        )
        with state_store.before(batch, messages_df.select("feed")) as state_df:
            cutoffs_df = state_df.select("feed", "final_until").dropna().distinct()
            messages_df = lookup_join(
                messages_df, cutoffs_df, ["feed"], "left", spread_by=["message_id"]
            )
            late_table.append_once(
                messages_df.where(~is_on_time).select(*schemas.ENVELOPE.names),
                batch.label,
            )
            sessions_df = _sessionize(
                messages_df.where(is_on_time), state_df, gap
            ).withColumn("is_final", is_final)
            final_table.append_once(
                sessions_df.where("is_final").select(*_SESSION_FIELDS), batch.label
            )
            open_df = state_store.leave(
                batch,
                sessions_df.withColumn("final_until", final_until).where(
                    "NOT is_final"
                ),
            )
        pending_table.merge(open_df.drop("final_until"), rule, batch.label)

    run.each_batch(run.raw_messages(spark, source), process_batch, cache=False)


def _sessionize(messages_df: DataFrame, state_df: DataFrame, gap: int) -> DataFrame:
    """Merge new messages with the open sessions and return the resulting sessions.

    Messages in the same gap-sized time bucket always share a session. They are pre-aggregated
    before the shuffle so that hot keys do not skew the window partitions.
    """
    feed_columns = ["feed", "topic", "message_key"]
    periods_df = messages_df.groupBy(
        *feed_columns, period_number("broker_time", max(gap, 1)).alias("period")
    ).agg(
        F.min("broker_time"), F.max("broker_time"), F.count("*"), F.max("final_until")
    )
    feed_window = Window.partitionBy("feed").orderBy("first_time")
    previous_end = F.max("last_time").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals_df = state_df.union(periods_df.drop("period")).withColumn(
        "opens", elapsed(previous_end, "first_time") > gap
    )
    session_groups = intervals_df.withColumn(
        "number", F.count_if("opens").over(feed_window)
    ).groupBy(*feed_columns, "number")
    merged_df = session_groups.agg(
        F.min("first_time"),
        F.max("last_time"),
        F.sum("message_count"),
        F.max("final_until"),
    )
    return merged_df.drop("number").toDF(*_OPEN_SESSIONS.names)


def alert_on_mismatches(
    spark: SparkSession,
    run: StreamRun,
    *,
    source: str,
    backup_source: str,
    target: str,
    max_hours_apart: int = 6,
    disorder_hours: int = 6,
) -> None:
    """Append an alert when live and backup bars with the same symbol and time differ in close or volume.

    Each bar version is joined to the other feed's versions that arrive within ``max_hours_apart``
    of it. A version is late once both feeds are more than ``disorder_hours`` past its arrival time.
    """
    table = open_table(spark, target)
    late_table = run.side_output(spark, "late")
    rule = MergeRule([*BAR_KEY, "is_live", "id"])
    max_arrival_gap = max_hours_apart * HOUR
    state_store = KeyedStateStore(spark, run, _BAR_VERSIONS, rule)

    def is_behind_slower_feed(versions_df: DataFrame, max_lag: int) -> Column:
        """Return a predicate for versions that arrived more than ``max_lag`` before the slower feed's latest arrival."""
        latest_arrivals = [
            row[1]
            for row in versions_df.groupBy("is_live")
            .agg(F.max(F.unix_micros("arrived_at")))
            .collect()
        ]
        return (
            F.unix_micros("arrived_at") < min(latest_arrivals) - max_lag
            if len(latest_arrivals) == 2
            else F.lit(False)
        )

    def process_batch(batch: Batch) -> None:
        seen_df = state_store.all_versions(batch).select(*_BAR_VERSIONS.names)
        allowed_lateness = disorder_hours * HOUR
        is_late = is_behind_slower_feed(seen_df, allowed_lateness)
        late_table.append_once(batch.rows.where(is_late), batch.label)
        on_time_df = batch.rows.where(~is_late).select(*_BAR_VERSIONS.names).distinct()
        with state_store.before(
            batch,
            on_time_df.select(*BAR_KEY),
            expired=is_behind_slower_feed(seen_df, allowed_lateness + max_arrival_gap),
        ) as state_df:
            new_df = state_store.leave(
                batch, on_time_df.join(state_df, list(rule.key), "anti")
            )
            alerts_df = _find_mismatches(
                new_df, new_df.unionByName(state_df), max_arrival_gap
            ).union(_find_mismatches(state_df, new_df, max_arrival_gap))
            table.append_once(alerts_df, batch.label)

    live_df = filter_usable(run.bars(spark, source)).withColumnsRenamed(
        {"bar_id": "id", "received_at": "arrived_at"}
    )
    backup_df = backup.filter_final_bars(
        quality.validate_bars(
            stream_files(spark, backup_source, schemas.BACKFILL_BARS, run.batch_limit)
        )
    )
    backup_df = backup_df.withColumnsRenamed(
        {"backfill_id": "id", "fetched_at": "arrived_at"}
    )
    feeds = live_df.withColumn("is_live", F.lit(True)), backup_df.withColumn(
        "is_live", F.lit(False)
    )
    run.each_batch(
        feeds[0].unionByName(feeds[1], allowMissingColumns=True),
        process_batch,
        cache=False,
    )


def _find_mismatches(
    left_df: DataFrame, right_df: DataFrame, max_arrival_gap: int
) -> DataFrame:
    """Return mismatches between the live versions in ``left_df`` and the backup versions in ``right_df``."""
    live_df = left_df.where("is_live").drop("is_live")
    live_df = live_df.toDF(
        *BAR_KEY, "bar_id", "received_at", "live_close", "live_volume"
    )
    backup_df = right_df.where("NOT is_live").drop("is_live")
    backup_df = backup_df.toDF(
        *BAR_KEY, "backfill_id", "fetched_at", "backup_close", "backup_volume"
    )
    closes_differ = (
        F.abs(F.col("live_close") - F.col("backup_close")) >= quality.PRICE_TOLERANCE
    )
    volumes_differ = F.col("live_volume") != F.col("backup_volume")
    joined_df = salted_join(live_df, backup_df, BAR_KEY, spread_by=["bar_id"])
    is_within_gap = F.abs(elapsed("received_at", "fetched_at")) <= max_arrival_gap
    return joined_df.where(is_within_gap & (closes_differ | volumes_differ)).select(
        *MISMATCHES.names
    )
