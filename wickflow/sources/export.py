"""Export signals as JSON Lines for external consumers, partitioned by market, symbol and UTC day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow.functions.times import utc_date
from wickflow.schemas import SIGNAL_TABLE
from wickflow.sources.files import Folder
from wickflow.sources.partitions import (
    encode_partition_value,
    create_partition_writer,
    with_partition_overwrite,
)
from wickflow.workspace import materialize

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": False,
}
# Records are mostly repeated field names, which compress well even at the fastest level.
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def write_export(signals: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write full signal records, overwriting the partitions for the days they cover.

    Partition values are path-safe labels; each record keeps the original market and symbol. An existing
    partition for one of those days that no longer has signals is overwritten with a single empty line.
    ``compression`` is a codec supported by Spark's text writer, or ``none`` for uncompressed files.
    """
    partition_exprs = {
        "market_label": encode_partition_value(F.col("market"), "[a-z][a-z0-9_]{0,39}"),
        "symbol_label": encode_partition_value(
            F.col("symbol"), "[A-Z0-9][A-Z0-9_-]{0,79}"
        ),
        "bar_date": utc_date("bar_time"),
    }
    spark = signals.sparkSession
    json_record = F.to_json(F.struct(*SIGNAL_TABLE.names), _JSON_OPTIONS)
    lines = signals.withColumns({**partition_exprs, "value": json_record}).select(
        *partition_exprs, "value"
    )
    output_dir = Folder(spark, path)
    if output_dir.holds("market_label="):
        existing_lines = (
            spark.read.schema(lines.schema)
            .text(path)
            .join(lines.select("bar_date").distinct(), "bar_date")
        )
        stale_partitions = (
            existing_lines.select(*partition_exprs)
            .distinct()
            .subtract(lines.select(*partition_exprs).distinct())
        )
        lines = lines.unionByName(
            materialize(stale_partitions, "emptied-folders").withColumn(
                "value", F.lit("")
            )
        )
    writer = create_partition_writer(lines, list(partition_exprs)).options(
        **_FAST_GZIP_OPTIONS
    )
    with_partition_overwrite(writer, output_dir, "market_label").text(
        path, compression=compression
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read signals from an export or any of its subdirectories."""
    reader = spark.read.schema(SIGNAL_TABLE).options(**_JSON_OPTIONS)
    return reader.json(path, recursiveFileLookup=True, mode="FAILFAST")


def summarize_export(signals: DataFrame) -> DataFrame:
    """Summarize the signals in each export partition."""
    predicted_at = F.when(F.col("signal_type") == "prediction", F.col("bar_time"))
    return signals.groupBy(
        "market", "symbol", utc_date("bar_time").alias("bar_date")
    ).agg(
        F.count("*").alias("signal_count"),
        F.count_if(F.col("direction") == "ANOMALY").alias("anomaly_count"),
        F.count(predicted_at).alias("prediction_count"),
        F.min("bar_time").alias("first_time"),
        F.max("bar_time").alias("last_time"),
        F.max_by("predicted_price", predicted_at).alias("last_predicted_price"),
    )
