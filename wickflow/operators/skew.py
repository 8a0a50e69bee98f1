"""Detect skewed keys and distribute their rows across tasks.

A :class:`KeyProfile` is a bounded sample of an input's keys, similar to the one used for range
partitioning. It only affects which task processes a row, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, TimestampType

MIN_CHUNK_ROWS_SETTING = "spark.wickflow.minChunkRows"
BROADCAST_BYTES_SETTING = "spark.wickflow.broadcastBytes"

KEY_HASH = "_key_hash"

_MIN_CHUNK_ROWS = 50_000
_MAX_CHUNK_ROWS = 2_000_000
_BROADCAST_BYTES = 64 * 2**20
_CHUNKS_PER_CORE = 8
_MIN_CHUNKS_TO_SPLIT = 4
_SAMPLES_PER_CHUNK = 1_024
_MAX_SAMPLES = 2_000_000


def key_hash(key_cols: Sequence[str]) -> Column:
    """Hash any number of key columns into a single fixed-width value."""
    return F.xxhash64(F.lit(0), *key_cols)


def order_value(df: DataFrame, order_col: str) -> Column:
    """Return the ordering column in a form that sorts identically in Spark and NumPy."""
    return (
        F.unix_micros(order_col)
        if isinstance(df.schema[order_col].dataType, TimestampType)
        else F.col(order_col)
    )


def _min_chunk_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(_MIN_CHUNK_ROWS)))


def should_split(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` rows could cause a straggler task if they all shared one key."""
    return row_count > _MIN_CHUNKS_TO_SPLIT * _min_chunk_rows(spark)


@dataclass(frozen=True)
class KeyProfile:
    """Sampled ``(key hash, position)`` points and the number of points that represent one task's workload.

    The default profile has no points, meaning that no key needs splitting.
    """

    points: pd.DataFrame | None = None
    points_per_chunk: int = _SAMPLES_PER_CHUNK

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_col: str | None = None,
        *,
        row_count: int | None = None,
        work_per_row: int = 1,
    ) -> KeyProfile:
        """Build a profile by sampling ``df``, unless it is too small for skew to matter.

        The sample is capped at about two million points regardless of input size. Pass ``row_count``
        to skip the count when an upper bound is known, and ``work_per_row`` when rows will fan out.
        """
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        total_work = row_count * work_per_row
        if not should_split(spark, total_work):
            return cls()
        work_per_chunk = total_work / (
            _CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        chunk_rows = (
            max(_min_chunk_rows(spark), min(work_per_chunk, _MAX_CHUNK_ROWS))
            / work_per_row
        )
        fraction = min(1.0, _SAMPLES_PER_CHUNK / chunk_rows, _MAX_SAMPLES / row_count)
        position = order_value(df, order_col) if order_col else F.lit(0)
        points = df.select(
            key_hash(key_cols).alias(KEY_HASH), position.alias("position")
        )
        sample = points.sample(fraction, seed=0).toArrow().to_pandas()
        return cls(sample, max(16, int(chunk_rows * fraction)))

    @property
    def is_large(self) -> bool:
        """Whether the input was large enough to be sampled."""
        return self.points is not None

    @property
    def piled_up(self) -> bool:
        """Whether duplicate ``(key, position)`` pairs cause skew that range splitting cannot resolve."""
        return (
            self.is_large and self.points.duplicated().sum() > self.points_per_chunk / 2
        )

    def floored(self, width: int) -> KeyProfile:
        """Return the profile with its positions bucketed into periods of ``width``."""
        if not self.is_large:
            return self
        return replace(
            self,
            points=self.points.assign(
                position=self.points["position"] // width * width
            ),
        )

    def cuts(self, lookback: int, lookahead: int) -> pa.Table | None:
        """Return the chunk boundaries for each oversized key, or None if every key fits in one chunk.

        ``_starts`` holds the start position of every chunk except the first. Sampled points are real
        rows, so at least ``lookback`` rows lie between a ``_lead_ins`` entry and its start, and at
        least ``lookahead`` rows between a start and its ``_run_outs`` entry.
        """
        if not self.is_large:
            return None
        chunk_size = max(self.points_per_chunk, 3 * max(lookback, lookahead))
        distinct_points = self.points.drop_duplicates()
        key_sizes = distinct_points.groupby(KEY_HASH)["position"].transform("size")
        plans = []
        for hash_value, group in distinct_points[key_sizes > 1.5 * chunk_size].groupby(
            KEY_HASH
        ):
            positions = np.sort(group["position"].to_numpy())
            num_chunks = -(-len(positions) // chunk_size)
            start_indices = np.arange(1, num_chunks) * len(positions) // num_chunks
            plans.append(
                {
                    KEY_HASH: hash_value,
                    "_starts": positions[start_indices].tolist(),
                    "_lead_ins": positions[start_indices - lookback].tolist(),
                    "_run_outs": positions[start_indices + lookahead].tolist(),
                }
            )
        return pa.Table.from_pylist(plans) if plans else None

    def lanes(self) -> pa.Table | None:
        """Return the number of salt buckets (``_lanes``) per hot key, or None if there are no hot keys."""
        if not self.is_large:
            return None
        salt_counts = -(-self.points[KEY_HASH].value_counts() // self.points_per_chunk)
        hot_keys = salt_counts[salt_counts > 1]
        return (
            pa.table(
                {KEY_HASH: hot_keys.index.to_numpy(), "_lanes": hot_keys.to_numpy()}
            )
            if len(hot_keys)
            else None
        )


def collapse_hot_duplicates(df: DataFrame, profile: KeyProfile) -> DataFrame:
    """Deduplicate rows only if duplicates cause skew. Always add ``copies``, the input rows per output row."""
    if profile.piled_up:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return df.withColumn("copies", F.lit(1).cast("long"))


def with_key_plan(df: DataFrame, key_cols: Sequence[str], plan: pa.Table) -> DataFrame:
    """Join a profile's chunk boundaries or salt counts to ``df``. They are null for keys that are not split.

    A plan has at most one entry per 8 sampled points, so this broadcast is at most a few megabytes.
    """
    plan_df = F.broadcast(df.sparkSession.createDataFrame(plan))
    return (
        df.withColumn(KEY_HASH, key_hash(key_cols))
        .join(plan_df, KEY_HASH, "left")
        .drop(KEY_HASH)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting any hot keys on the left side.

    Rows with a hot key are salted by hashing the ``spread_by`` columns, and only the matching rows
    in ``right`` are replicated for each salt value. The join keys must have the same types on both
    sides. If no ``profile`` is given, ``left`` is profiled first.
    """
    salt_plan = (profile or KeyProfile.measure(left, on)).lanes()
    if salt_plan is None:
        return left.join(right, list(on), how)
    num_salts = F.coalesce("_lanes", F.lit(1))
    salted = with_key_plan(left, on, salt_plan).withColumn(
        "_lane", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated = with_key_plan(right, on, salt_plan).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: broadcasting the salted side would leave all of a key's salt buckets
    # in the task that replicated them.
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes").hint("merge"), [*on, "_lane"], how)
        .drop("_lane")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    string_cols += [
        F.to_json(field.name)
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, StructType))
    ]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + 16 * (
        len(df.columns) + 1
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Broadcast-join ``lookup`` if it is small enough, otherwise use a salted join.

    The size check scans ``lookup``, so it should be cheap to read.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how, spread_by=spread_by)


def prune_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a stored table with a broadcast semi join on ``keys`` to shrink later shuffles.

    This is only an optimisation, so callers must not rely on it for correctness: ``df`` is returned
    unchanged if it is small or if the distinct keys are too large to broadcast.
    """
    distinct_keys = keys.distinct()
    if should_split(df.sparkSession, df.count()) and fits_broadcast(distinct_keys):
        return df.join(F.broadcast(distinct_keys), keys.columns, "semi")
    return df
