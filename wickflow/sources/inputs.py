"""Batch and streaming readers for Parquet inputs with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickflow.schemas import INPUT_TABLES
from wickflow.sources.files import Folder

# With at least this many splits per core, uneven split sizes balance out without a shuffle.
_MIN_SPLITS_PER_CORE = 4


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``schemas.INPUT_TABLES``."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(get_input_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input with fewer partitions than cores so that expensive decoding uses every core.

    Payloads compress well and topics have few partitions, so even a large workload can arrive in
    only a few splits. An input that already has enough partitions is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def repartition_for_decoding(df: DataFrame) -> DataFrame:
    """Repartition more aggressively than :func:`spread`, for rows that cost far more to decode than to shuffle.

    With only one or two splits per core, most cores would sit idle waiting for the largest or last split.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if num_splits >= _MIN_SPLITS_PER_CORE * num_cores:
        return df
    return df.repartition(num_cores * max(1, num_splits // num_cores))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize as an empty relation."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet folder or a single file, oldest file first, with up to ``max_files`` per micro-batch.

    The limit does not apply to another job's output: the files within each of its batches are
    unordered, so they must be read together.
    """
    source = Folder(spark, path)
    if source.is_file():
        # The file source only accepts directories and glob patterns.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    # Declaring the partition column lets the reader start before the first batch is written.
    reader = spark.readStream.schema(StructType(list(schema)).add("batch", "string"))
    if max_files and not source.holds_batches():
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select(*schema.names)
