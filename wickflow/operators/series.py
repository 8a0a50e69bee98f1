"""Skew-tolerant ordered windows over series of any length.

``Window.partitionBy("symbol")`` sends a symbol's entire history to one task. A :class:`Series` splits
hot keys into consecutive chunks instead, and keeps results exact in two ways:

* Bounded frames (``lag``, ``lead``, the last 20 bars) read *overlap* rows: copies of the
  adjacent chunks' boundary rows, which are dropped from the result.
* Unbounded frames (running totals, per-key min/max) merge in the other chunks' partial aggregates,
  from a table with one row per chunk.

Other keys are not split, and without hot keys the query plan is that of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickflow.operators.relational import last_n_per_group
from wickflow.operators.skew import (
    KEY_HASH,
    KeyProfile,
    key_hash,
    order_value,
    with_key_plan,
)
from wickflow.workspace import materialize

# 0 for an unsplit key; the chunks of a split key are numbered from 1.
CHUNK = "_chunk"
# False on overlap rows copied from an adjacent chunk.
IS_OWN_ROW = "_own"


@dataclass(frozen=True)
class Aggregator:
    """An aggregate function and a combiner for two of its partial results. Both ignore nulls."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MAX = Aggregator(F.max, F.greatest)
MIN = Aggregator(F.min, F.least)


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``key``, sorted by ``order`` and split into chunks that each fit in one task."""

    rows: DataFrame
    key: tuple[str, ...]
    order: str
    profile: KeyProfile
    is_cut: bool = False
    before: int = 0
    after: int = 0
    ties: tuple[Column | str, ...] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: str,
        *,
        before: int = 0,
        after: int = 0,
        version: Sequence[str] = (),
        ties: Sequence[Column | str] = (),
        profile: KeyProfile | None = None,
    ) -> Series:
        """Prepare ``rows`` for windows with up to ``before`` preceding and ``after`` following rows.

        ``order`` must not be null. Rows are deduplicated on key and order, keeping the one with the
        greatest ``version`` columns; this needs no extra shuffle unless duplicates are heavily skewed.
        Without ``version``, duplicates are retained and sorted by ``ties``.
        """
        profile = profile or KeyProfile.measure(rows, key, order)
        if version and profile.piled_up:
            rows = last_n_per_group(rows, [*key, order], *version)
            version = ()
        boundaries = profile.cuts(before, after)
        if boundaries is None:
            rows = rows.withColumns({CHUNK: F.lit(0), IS_OWN_ROW: F.lit(True)})
        else:
            rows = _assign_chunks(rows, key, order, boundaries)
        series = cls(
            rows,
            tuple(key),
            order,
            profile,
            boundaries is not None,
            before,
            after,
            tuple(ties),
        )
        return series._last_versions(version) if version else series

    @classmethod
    def short(
        cls, rows: DataFrame, key: Sequence[str], order: str, max_rows: int
    ) -> Series:
        """Build an unsplit series for keys known to have at most ``max_rows`` rows each."""
        return cls.of(
            rows, key, order, before=max_rows, after=max_rows, profile=KeyProfile()
        )

    @property
    def chunk_key(self) -> tuple[str, ...]:
        """The columns that identify a chunk."""
        return (*self.key, CHUNK) if self.is_cut or not self.key else self.key

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a chunk, including overlap rows."""
        return Window.partitionBy(*self.chunk_key).orderBy(self.order, *self.ties)

    def preceding(self, count: int, *, include_current: bool = False) -> WindowSpec:
        """Return a window frame over up to ``count`` preceding rows."""
        self._check_reach(count, self.before)
        return self.window.rowsBetween(-count, 0 if include_current else -1)

    def lag(self, value: Column | str, offset: int = 1) -> Column:
        """Return ``value`` from ``offset`` rows before the current row."""
        self._check_reach(offset, self.before)
        return F.lag(value, offset).over(self.window)

    def lead(self, value: Column | str, offset: int = 1) -> Column:
        """Return ``value`` from ``offset`` rows after the current row."""
        self._check_reach(offset, self.after)
        return F.lead(value, offset).over(self.window)

    def step(self) -> Column:
        """Return a row number that is exact for a key's first ``before`` rows and above ``before`` for the rest."""
        return F.row_number().over(self.window)

    def with_columns(self, **columns: Column) -> Series:
        """Add or replace columns."""
        return replace(self, rows=self.rows.withColumns(columns))

    def keep_columns(self, *names: str) -> Series:
        """Select only ``names`` plus the key, order and internal columns."""
        return replace(
            self,
            rows=self.rows.select(
                *dict.fromkeys((*self.key, self.order, *names, CHUNK, IS_OWN_ROW))
            ),
        )

    def where(self, condition: Column) -> Series:
        """Filter rows. Overlap rows are also dropped, since too few may remain to fill a window frame."""
        return replace(
            self, rows=self.rows.where(F.col(IS_OWN_ROW) & condition), before=0, after=0
        )

    def regrouped(self, *key: str) -> Series:
        """Change the grouping key without reassigning chunks, e.g. from symbol to symbol and day."""
        return replace(self, key=key)

    def checkpointed(self) -> Series:
        """Materialize the rows of a split series, which an unbounded frame would otherwise compute twice."""
        return (
            replace(self, rows=materialize(self.rows, "series"))
            if self.is_cut
            else self
        )

    def running(
        self, *, include_current: bool = True, **aggregations: tuple[Aggregator, Column]
    ) -> Series:
        """Add cumulative aggregates per key."""
        cumulative_window = self.window.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        preceding_chunks = (
            Window.partitionBy(KEY_HASH)
            .orderBy(CHUNK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._fold(aggregations, cumulative_window, preceding_chunks)

    def extremes(self, *names: str) -> Series:
        """Add ``<name>_min`` and ``<name>_max`` over all rows of the key."""
        aggregations = {f"{name}_min": (MIN, F.col(name)) for name in names}
        aggregations |= {f"{name}_max": (MAX, F.col(name)) for name in names}
        return self._fold(
            aggregations,
            Window.partitionBy(*self.chunk_key),
            Window.partitionBy(KEY_HASH),
        )

    def cut_rows(self) -> DataFrame:
        """Return the rows of split keys, including overlap rows, with the key hash added."""
        return self.rows.where(F.col(CHUNK) > 0).withColumn(
            KEY_HASH, key_hash(self.key)
        )

    def with_chunk_values(self, chunk_values: DataFrame) -> Series:
        """Left-join a table of fixed-width values on key hash and chunk.

        The profile's bounded sample also bounds the number of chunks, so the table is safe to broadcast.
        """
        hashed = self.rows.withColumn(KEY_HASH, key_hash(self.key))
        return replace(
            self,
            rows=hashed.join(F.broadcast(chunk_values), [KEY_HASH, CHUNK], "left").drop(
                KEY_HASH
            ),
        )

    def frame(self) -> DataFrame:
        """Return the DataFrame without overlap rows or internal columns."""
        return self.rows.where(IS_OWN_ROW).drop(CHUNK, IS_OWN_ROW)

    def _last_versions(self, version: Sequence[str]) -> Series:
        version_window = Window.partitionBy(*self.chunk_key).orderBy(
            self.order, *version
        )
        is_superseded = (
            F.lead(self.order).over(version_window).eqNullSafe(F.col(self.order))
        )
        flagged = self.rows.withColumn("_superseded", is_superseded)
        return replace(
            self, rows=flagged.where(~F.col("_superseded")).drop("_superseded")
        )

    def _fold(
        self,
        aggregations: Mapping[str, tuple[Aggregator, Column]],
        rows: WindowSpec,
        chunks: WindowSpec,
    ) -> Series:
        partial_aggs = {
            name: agg.aggregate(F.when(F.col(IS_OWN_ROW), value))
            for name, (agg, value) in aggregations.items()
        }
        with_partials = self.with_columns(
            **{name: aggregate.over(rows) for name, aggregate in partial_aggs.items()}
        )
        if not self.is_cut:
            return with_partials
        chunk_totals = (
            self.cut_rows()
            .groupBy(KEY_HASH, CHUNK)
            .agg(*(partial_aggs[name].alias(name) for name in aggregations))
        )
        cross_chunk_aggs = {
            f"_other_{name}": agg.aggregate(F.col(name)).over(chunks)
            for name, (agg, _) in aggregations.items()
        }
        # With a finer-grained key, most groups fit in one chunk; each boundary splits at most one group.
        multi_chunk = chunk_totals.withColumn(
            "_spans", F.count("*").over(Window.partitionBy(KEY_HASH))
        ).where("_spans > 1")
        joined = with_partials.with_chunk_values(
            multi_chunk.withColumns(cross_chunk_aggs).select(
                KEY_HASH, CHUNK, *cross_chunk_aggs
            )
        )
        final_aggs = {
            name: agg.combine(F.col(f"_other_{name}"), F.col(name))
            for name, (agg, _) in aggregations.items()
        }
        return replace(
            self, rows=joined.rows.withColumns(final_aggs).drop(*cross_chunk_aggs)
        )

    @staticmethod
    def _check_reach(required: int, available: int) -> None:
        if required > available:
            raise ValueError(
                f"the window reaches {required} rows, but the series was prepared for {available}"
            )


def _assign_chunks(
    rows: DataFrame, key: Sequence[str], order: str, boundaries: pa.Table
) -> DataFrame:
    """Assign each row to a chunk, and copy rows near a boundary into the adjacent chunk as overlap."""
    position = order_value(rows, order)
    chunk_index = F.col("_passed")

    def is_at_or_after(bounds_column: str, index: Column) -> Column:
        return F.coalesce(F.get(bounds_column, index) <= position, F.lit(False))

    # Binary search for the zero-based chunk index, unrolled so that it stays in generated code.
    indexed = with_key_plan(rows, key, boundaries).withColumn("_passed", F.lit(0))
    max_boundaries = max(len(starts) for starts in boundaries["_starts"])
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = chunk_index + 2**bit
        next_index = F.when(
            is_at_or_after("_starts", candidate - 1), candidate
        ).otherwise(chunk_index)
        indexed = indexed.withColumn("_passed", next_index)

    chunk_id = chunk_index + F.col("_starts").isNotNull().cast("int")
    overlaps_previous = (chunk_index > 0) & ~is_at_or_after(
        "_run_outs", chunk_index - 1
    )
    overlaps_next = is_at_or_after("_lead_ins", chunk_index)
    chunk_offsets = F.sequence(
        -overlaps_previous.cast("int"), overlaps_next.cast("int"), F.lit(1)
    )
    exploded = indexed.select(
        *rows.columns, chunk_id.alias(CHUNK), F.explode(chunk_offsets).alias("_shift")
    )
    return exploded.withColumns(
        {CHUNK: F.col(CHUNK) + F.col("_shift"), IS_OWN_ROW: F.col("_shift") == 0}
    ).drop("_shift")
