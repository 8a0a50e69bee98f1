"""First-order linear recurrences (``y = keep * previous y + add``), such as exponential smoothing.

Window functions cannot refer to their own previous result, so this step runs in NumPy, one Arrow
batch at a time. Linearity lets the chunks of a series run in parallel: each starts from zero and
tracks the cumulative decay to apply to its unknown initial value at every row. The actual initial
values are then computed by solving the same recurrence over the chunks' last rows.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickflow.operators.series import CHUNK, IS_OWN_ROW, Series
from wickflow.operators.skew import KEY_HASH


class Recurrence(NamedTuple):
    """``y = keep * previous y + add``, with ``y = add`` on a key's first row. Neither term may be null."""

    keep: Column
    add: Column


def with_recurrences(series: Series, **recurrences: Recurrence) -> Series:
    """Add one column per recurrence. All other columns are serialized to Python, so prune them first."""
    names = list(recurrences)
    terms = {"_first": ~F.coalesce(F.lag(IS_OWN_ROW).over(series.window), F.lit(False))}
    for name, (decay, increment) in recurrences.items():
        terms |= {
            _decay_column_name(name): decay.cast("double"),
            name: increment.cast("double"),
        }
    without_overlap = series.with_columns(**terms).where(F.lit(True))
    order = (*series.chunk_key, series.order)
    solved = replace(
        without_overlap,
        rows=_solve(without_overlap.rows, order, names, with_kept=series.is_cut),
    )
    if not series.is_cut:
        return solved

    chunk_ends = _solve(
        without_overlap.cut_rows(),
        order,
        names,
        with_kept=True,
        carry=[KEY_HASH, CHUNK, series.order],
        only_ends=True,
    )
    last_values = (
        F.max_by(name, series.order).alias(name)
        for name in (*names, *map(_decay_column_name, names))
    )
    seeded = solved.with_chunk_values(
        _chunk_initial_values(
            chunk_ends.groupBy(KEY_HASH, CHUNK).agg(*last_values), names
        )
    )
    corrected = {
        name: F.col(name)
        + F.col(_decay_column_name(name)) * F.coalesce(f"_start.{name}", F.lit(0.0))
        for name in names
    }
    return replace(
        seeded,
        rows=seeded.rows.withColumns(corrected).drop(
            "_start", *map(_decay_column_name, names)
        ),
    )


def _decay_column_name(name: str) -> str:
    return f"_kept_{name}"


def _chunk_initial_values(chunk_ends: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each chunk's initial values, which are the corrected final values of the previous chunk."""
    chunk_window = Window.partitionBy(KEY_HASH).orderBy(CHUNK)
    flagged = chunk_ends.withColumn("_first", F.row_number().over(chunk_window) == 1)
    solved = _solve(flagged, (KEY_HASH, CHUNK), names)
    return solved.select(
        KEY_HASH, (F.col(CHUNK) + 1).alias(CHUNK), F.struct(*names).alias("_start")
    )


def _solve(
    df: DataFrame,
    order: Sequence[str],
    names: Sequence[str],
    *,
    with_kept: bool = False,
    carry: Sequence[str] | None = None,
    only_ends: bool = False,
) -> DataFrame:
    """Evaluate the recurrences within each partition, starting a new segment at every ``_first`` row.

    The window that computed the flag has already co-located each segment's rows in one partition.
    ``with_kept`` also returns the cumulative product of the segment's decay factors. ``only_ends``
    keeps only the last row of each segment and of each batch, since a segment may end there too.
    """
    terms = ["_first", *names, *map(_decay_column_name, names)]
    carry = carry or [name for name in df.columns if name not in terms]
    outputs = [*carry, *names, *(map(_decay_column_name, names) if with_kept else ())]

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_values = defaultdict(float)
        for batch in batches:
            is_first, values = batch["_first"].to_numpy(zero_copy_only=False), {}
            for name in names:
                decay = batch[_decay_column_name(name)].to_numpy()
                increments = {name: batch[name].to_numpy()} | (
                    {_decay_column_name(name): decay * is_first} if with_kept else {}
                )
                for output, increment in increments.items():
                    values[output] = linear_scan(
                        decay * ~is_first, increment, last_values[output]
                    )
                    last_values[output] = values[output][-1]
            result = pa.record_batch(
                {
                    name: values[name] if name in values else batch[name]
                    for name in outputs
                }
            )
            yield result.filter(np.append(is_first[1:], True)) if only_ends else result

    return (
        df.sortWithinPartitions(*order)
        .select(*carry, *terms)
        .mapInArrow(solve_partition, df.select(*outputs).schema)
    )


def linear_scan(decay: np.ndarray, increment: np.ndarray, initial: float) -> np.ndarray:
    """Compute ``y[i] = decay[i] * y[i - 1] + increment[i]`` with ``y[-1] = initial``, in log2(n) vectorized steps."""
    decay = np.append(0.0, decay)
    values = np.append(initial, increment)
    stride = 1
    with np.errstate(all="ignore"):
        while stride < len(decay) and decay.any():
            # Mask zero decay so that an overflow in one series cannot propagate to the next as 0 * inf.
            values[stride:] += np.where(
                decay[stride:] == 0, 0.0, decay[stride:] * values[:-stride]
            )
            decay[stride:] = decay[stride:] * decay[:-stride]
            stride *= 2
    return values[1:]
