"""Helpers for adding computed columns to a DataFrame of documents, regardless of its other columns."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wickflow.llm.ragged import split_by_size

CHUNK_BYTES = 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured. The JVM and Python each hold several copies of a batch."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_bytes`` to bound a task's memory usage. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[chunk_slice] for chunk_slice in split_by_size(sizes, chunk_bytes))


def annotate(
    docs: DataFrame,
    text_col: str,
    schema_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns defined by ``schema_ddl``; ``compute`` takes a chunk of texts and returns one array per column.

    Only the text column is serialized to Python, and only once, regardless of how the new columns are used.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(schema)
    def annotation(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(compute(chunk))
                for chunk in iter_text_chunks(texts, chunk_bytes)
            ]
        )

    # Catalyst would inline a projected UDF call into each filter on its result; a generator (explode) prevents that.
    result_col = unique_column_name(docs, "_computed")
    annotated = docs.withColumn(
        result_col, F.explode(F.array(annotation(F.col(text_col).cast("string"))))
    )
    return annotated.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def document_key(id_col: str, text_col: str) -> Column:
    """Hash the id and text together, so that rows sharing only their text or only their id get different keys."""
    return F.md5(F.concat_ws(":", F.xxhash64(id_col), F.col(text_col).cast("string")))


def replace_spans(
    docs: DataFrame, text_col: str, spans: Column, replacement: str = ""
) -> DataFrame:
    """Substitute ``replacement`` for sorted, non-overlapping text spans, each with ``start_byte`` and ``end_byte``."""
    encoded_col = unique_column_name(docs, "_encoded")
    starts = F.array_prepend(spans["end_byte"], 0)
    ends = F.array_append(spans["start_byte"], F.length(encoded_col))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(encoded_col, start + 1, end - start).cast(
            "string"
        ),
    )
    updated_text = F.when(
        F.size(spans) > 0, F.array_join(segments, replacement)
    ).otherwise(F.col(text_col))
    return (
        docs.withColumn(encoded_col, F.col(text_col).cast("binary"))
        .withColumn(text_col, updated_text)
        .drop(encoded_col)
    )
