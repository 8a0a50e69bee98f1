"""Per-symbol exponential smoothing of volume, with a grid search over 100 values of alpha.

A segment of bars can be summarised before its initial level is known: its squared error is
quadratic in that level, and its final level is linear in it. These summaries merge exactly, so the
chunks of a long series are fitted in parallel, for all alphas at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickflow.operators.bars import bar_series
from wickflow.operators.series import CHUNK

ALPHA_GRID = np.arange(1, 101) / 100
_BLOCK_ROWS = 1_024


class SegmentSummaries(NamedTuple):
    """Summaries of consecutive bar segments: one row per segment, one column per alpha.

    Given the initial level ``anchor + x``, a segment has the squared error
    ``error - 2 * pull * x + curvature * x**2`` and the final level ``end + memory * x``.
    """

    anchor: np.ndarray
    error: np.ndarray
    pull: np.ndarray
    curvature: np.ndarray
    end: np.ndarray
    memory: np.ndarray

    @classmethod
    def of_bars(cls, volumes: np.ndarray) -> SegmentSummaries:
        """Create one segment per bar, anchored at that bar's volume."""
        levels = volumes[:, None]
        return cls(*np.broadcast_arrays(levels, 0.0, 0.0, 1.0, levels, 1 - ALPHA_GRID))

    @classmethod
    def stacked(cls, summaries: list[SegmentSummaries]) -> SegmentSummaries:
        """Concatenate the segments of all summaries in order."""
        return cls(*map(np.concatenate, zip(*summaries)))

    def rows(self, row_slice: slice) -> SegmentSummaries:
        """Return the segments selected by ``row_slice``."""
        return SegmentSummaries(*(field[row_slice] for field in self))

    def then(self, following: SegmentSummaries) -> SegmentSummaries:
        """Merge each segment with its successor, taken from the same row of ``following``."""
        level_offset = self.end - following.anchor
        adjusted_pull = following.pull - following.curvature * level_offset
        return SegmentSummaries(
            self.anchor,
            self.error
            + following.error
            - (following.pull + adjusted_pull) * level_offset,
            self.pull + adjusted_pull * self.memory,
            self.curvature + following.curvature * self.memory**2,
            following.end + following.memory * level_offset,
            self.memory * following.memory,
        )

    def merged(self) -> SegmentSummaries:
        """Reduce all segments to one by recursively merging adjacent pairs."""
        count = len(self.anchor)
        if count == 1:
            return self
        reduced = (
            self.rows(slice(0, count - 1, 2))
            .then(self.rows(slice(1, count, 2)))
            .merged()
        )
        return reduced.then(self.rows(slice(-1, None))) if count % 2 else reduced


def _summarise_chunk(bars: pa.Table) -> pa.Table:
    volumes = (
        bars.select(["bar_time", "volume"]).sort_by("bar_time")["volume"].to_numpy()
    )
    blocks = np.split(volumes, range(_BLOCK_ROWS, len(volumes), _BLOCK_ROWS))
    summary = SegmentSummaries.stacked(
        [SegmentSummaries.of_bars(block).merged() for block in blocks]
    ).merged()
    first_row = bars.slice(0, 1)
    return pa.table(
        {
            "symbol": first_row["symbol"],
            CHUNK: first_row[CHUNK],
            "bars": [len(volumes)],
            "summary": [np.ravel(summary)],
        }
    )


def _select_best_alpha(chunks: pa.Table) -> pa.Table:
    summaries = np.stack(chunks.sort_by(CHUNK)["summary"].to_numpy())
    merged = SegmentSummaries(
        *np.hsplit(summaries, len(SegmentSummaries._fields))
    ).merged()
    bar_count = chunks["bars"].to_numpy().sum()
    best_index = merged.error[0].argmin()
    fit = {
        "alpha": ALPHA_GRID[best_index],
        "mse": merged.error[0, best_index] / max(bar_count - 1, 1),
        "next_volume": merged.end[0, best_index],
    }
    return pa.Table.from_pylist(
        [{"symbol": chunks["symbol"][0].as_py(), "bar_count": bar_count, **fit}]
    )


def fit_volume_smoothing(history: DataFrame, min_bars: int = 11) -> DataFrame:
    """Return each symbol's ``alpha`` with the lowest one-step-ahead ``mse``, and its ``next_volume`` forecast."""
    series = bar_series(history).keep_columns("volume")
    return (
        series.rows.groupBy(*series.chunk_key)
        .applyInArrow(
            _summarise_chunk,
            f"symbol string, {CHUNK} int, bars long, summary array<double>",
        )
        .groupBy("symbol")
        .applyInArrow(
            _select_best_alpha,
            "symbol string, bar_count long, alpha double, mse double, next_volume double",
        )
        .where(F.col("bar_count") >= min_bars)
    )
