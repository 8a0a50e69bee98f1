"""DataFrame helpers for query plan control and top-N selection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def without_whole_stage_codegen(expr: Column) -> Column:
    """Wrap ``expr`` so that the operator evaluating it is excluded from whole-stage code generation.

    Spark fuses consecutive operators into one method, and the JVM does not JIT-compile methods over
    8,000 bytes. A wide operator is several times faster unfused, which any higher-order function forces.
    """
    return F.get(F.transform(F.array(F.lit(0)), lambda _: expr), 0)


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent expensive expressions from being re-evaluated.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    It never pushes a filter below the generator that produces the filtered column.
    """
    computed = without_whole_stage_codegen(
        F.struct(*(expr.alias(name) for name, expr in columns.items()))
    )
    return df.select(
        *(name for name in df.columns if name not in columns),
        F.inline(F.array(computed))
    )


def top_n_per_group(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_column``.

    Spark also applies limits of up to 1,000 before the shuffle, so even a hot key shuffles at most
    ``count`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= count)


def last_n_per_group(
    df: DataFrame, key: Sequence[str], *order: str, count: int = 1
) -> DataFrame:
    """Return the last ``count`` rows per key according to the ``order`` columns."""
    return top_n_per_group(
        df, key, [F.desc(name) for name in order], count, "_place"
    ).drop("_place")
