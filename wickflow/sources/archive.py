"""Long-term Parquet archive of enriched bars, partitioned by market, year, month and UTC day."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickflow import schemas
from wickflow.functions.candles import candle_features
from wickflow.functions.times import utc_date
from wickflow.operators.relational import last_n_per_group
from wickflow.schemas import BAR_KEY
from wickflow.sources.files import Folder
from wickflow.sources.partitions import PartitionedFolder, encode_partition_value
from wickflow.workspace import Scratch, materialize

PARTITION_COLUMNS = ("market", "year", "month", "day")

# The market partition column holds a path-safe value; market_name preserves the original.
_STORAGE_SCHEMA = schemas.struct(
    bar_id=schemas.LONG,
    received_at=schemas.TIMESTAMP,
    **schemas.ENRICHED_BAR_FIELDS,
    market_name=schemas.STRING,
    year=schemas.INT,
    month=schemas.INT,
    day=schemas.INT,
)


def _market_partition_value(market: Column) -> Column:
    return F.coalesce(
        encode_partition_value(market, "[a-z][a-z0-9_]{0,39}"), F.lit("~none")
    )


def _to_storage_format(bars: DataFrame) -> DataFrame:
    market = F.col("market")
    date = utc_date("bar_time")
    partition_exprs = {
        "market": _market_partition_value(market),
        "year": F.year(date),
        "month": F.month(date),
        "day": F.day(date),
    }
    return bars.withColumns(
        {**candle_features(), "market_name": market, **partition_exprs}
    ).select(*_STORAGE_SCHEMA.names)


def _from_storage_format(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.isnotnull("bar_id"))
        .withColumn("market", F.col("market_name"))
        .drop("market_name")
    )


def _day_partition_path(year: int, month: int, day: int) -> str:
    return f"year={year}/month={month}/day={day}"


class Archive:
    """A partitioned bar archive. Input bars follow ``schemas.BAR_HISTORY``; candle features are added on write."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._days = PartitionedFolder(
            self._folder, _STORAGE_SCHEMA, PARTITION_COLUMNS, BAR_KEY
        )

    def write(self, bars: DataFrame) -> None:
        """Write complete days of bars, overwriting their partitions."""
        self._days.overwrite(_to_storage_format(bars))

    def append_once(self, bars: DataFrame, label: str) -> None:
        """Append a batch of bars without deduplicating, unless a batch with this label was already written."""
        self._days.recover()
        self._days.append_once(_to_storage_format(bars), label)

    def read(self) -> DataFrame:
        """Read all archived bars."""
        return _from_storage_format(self._days.read_all())

    def read_range(
        self, market: str, first_day: dt.date, last_day: dt.date
    ) -> DataFrame:
        """Read one market's bars from ``first_day`` to ``last_day`` inclusive, scanning only those partitions."""
        market_value = (
            self._spark.range(1, numPartitions=1)
            .select(_market_partition_value(F.lit(market)))
            .first()[0]
        )
        days = (
            first_day + dt.timedelta(offset)
            for offset in range((last_day - first_day).days + 1)
        )
        partition_paths = [
            f"market={market_value}/{_day_partition_path(day.year, day.month, day.day)}"
            for day in days
        ]
        return _from_storage_format(self._days.read(partition_paths))

    def repair(self, late_bars: DataFrame) -> DataFrame:
        """Upsert late bars that are new or have a higher ``bar_id`` than the archived version.

        Expects one bar per symbol and bar time. Rewrites only the affected partitions and returns
        ``bars_added`` and ``bars_removed`` for each. A correction that changes the market counts
        as an addition to the new partition and a removal from the old one.
        """
        self._days.recover()
        incoming = _to_storage_format(late_bars)
        days = incoming.select(*PARTITION_COLUMNS[1:]).distinct().collect()
        market_dirs = self._folder.names("market=")
        archived = self._days.read(
            [
                f"{market_dir}/{_day_partition_path(*day)}"
                for market_dir in market_dirs
                for day in days
            ]
        )
        latest_archived = archived.groupBy(*BAR_KEY).agg(
            F.max(F.struct("bar_id", "market", "market_name")).alias("old")
        )
        should_upsert = F.isnull("old") | (F.col("bar_id") > F.col("old.bar_id"))
        upserts = materialize(
            incoming.join(latest_archived, list(BAR_KEY), "left").where(should_upsert),
            "archive-news",
        )

        additions = upserts.select(
            *PARTITION_COLUMNS, "market_name", F.lit(True).alias("added")
        )
        removals = upserts.where(F.isnotnull("old")).select(
            "old.market", *PARTITION_COLUMNS[1:], "old.market_name", F.lit(False)
        )
        changes = additions.union(removals)
        self._rewrite(
            changes,
            lambda bars: last_n_per_group(
                bars.unionByName(upserts.drop("old")), BAR_KEY, "bar_id"
            ),
        )
        return changes.groupBy(
            F.col("market_name").alias("market"),
            F.make_date("year", "month", "day").alias("bar_date"),
        ).agg(
            F.count_if("added").alias("bars_added"),
            F.count_if(~F.col("added")).alias("bars_removed"),
        )

    def drop_superseded(self) -> None:
        """Deduplicate by symbol and bar time, keeping the highest ``bar_id``. Rewrites only affected partitions."""
        self._days.recover()
        dedup_key = [*BAR_KEY, "market"]
        version_stats = (
            self._days.read_all()
            .where(F.isnotnull("bar_id"))
            .groupBy(*BAR_KEY, *PARTITION_COLUMNS)
        )
        version_stats = version_stats.agg(
            F.count("*").alias("versions"), F.max("bar_id").alias("newest")
        )
        version_stats = version_stats.withColumn(
            "beaten",
            F.col("newest") < F.max("newest").over(Window.partitionBy(*BAR_KEY)),
        )
        with Scratch() as scratch:
            outdated = scratch.table(
                version_stats.where("beaten OR versions > 1"), "outdated-bars"
            )
            superseded = outdated.where("beaten")
            self._rewrite(
                outdated,
                lambda bars: last_n_per_group(bars, dedup_key, "bar_id").join(
                    superseded, dedup_key, "anti"
                ),
            )

    def _rewrite(
        self, affected_rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        def apply_transform(existing_rows: DataFrame) -> DataFrame:
            bars = transform(existing_rows.where(F.isnotnull("bar_id")))
            # A partition is only overwritten if it receives a row, so emptied ones get a placeholder that reads skip.
            placeholders = (
                affected_rows.select(*PARTITION_COLUMNS)
                .distinct()
                .subtract(bars.select(*PARTITION_COLUMNS).distinct())
            )
            return bars.unionByName(placeholders, allowMissingColumns=True)

        self._days.rewrite(self._days.subfolders_of(affected_rows), apply_transform)
