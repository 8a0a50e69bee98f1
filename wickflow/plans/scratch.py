"""Helpers for queries that run a streaming job over an input table and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickflow.sources.tables import open_table
from wickflow.streaming.runs import StreamRun, get_pending_table_location
from wickflow.workspace import new_scratch_path


def run_to_completion(
    spark: SparkSession, job: Callable[..., None], source: str, **options: str
) -> str:
    """Run ``job`` over all of ``source`` in a new scratch directory and return its output path."""
    run_dir = new_scratch_path(spark, job.__name__)
    job(spark, StreamRun(run_dir), source=source, target=f"{run_dir}/target", **options)
    return f"{run_dir}/target"


def read_with_pending_rows(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Return the union of a target table's finalised and pending rows."""
    return (
        open_table(spark, location)
        .read(schema)
        .unionByName(
            open_table(spark, get_pending_table_location(location)).read(schema)
        )
    )
