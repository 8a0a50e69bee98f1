"""Detectors: rules that score a bar against a trailing window, written as column expressions.

To add one, subclass :class:`Detector` and pass an instance to any scoring operator or job.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickflow.functions.numbers import ratio_or_zero
from wickflow.operators.series import Series

WINDOW_SIZE = 20
MIN_HISTORY = 10
WARMING_UP = "INSUFFICIENT_DATA"

# Differences this small come from floating-point error and must not affect a label.
EPSILON = 1e-9

STEP = "_step"


class TrailingWindow:
    """A window of up to ``window_size`` bars preceding the bar being scored.

    Its methods return columns that are added in two stages during scoring: first
    ``window_columns``, then the ``derived_columns`` computed from them.
    """

    def __init__(self, series: Series, window_size: int, name: str):
        self.size = F.least(F.col(STEP) - 1, F.lit(window_size))
        self.window_columns: dict[str, Column] = {}
        self.derived_columns: dict[str, Column] = {}
        self._frame = series.preceding(window_size) if window_size else None
        self._window_size = window_size
        self._name = name

    def aggregate(self, agg_expr: Column) -> Column:
        """Apply an aggregate expression, such as ``F.max("high")``, over the window."""
        return F.col(self._add(self.window_columns, agg_expr.over(self._frame)))

    def mean(self, value: Column) -> Column:
        """Return the mean of a column that is never null. Over a sliding frame, ``sum`` is much cheaper than ``avg``."""
        return F.try_divide(self.aggregate(F.sum(value)), self.size)

    def close_line(self) -> "Line":
        """Fit a least-squares line to the closing prices in the window."""
        closes_col = self._add(
            self.window_columns, F.collect_list("close").over(self._frame)
        )
        sum_cols = (
            self._add(self.derived_columns, expr)
            for expr in Line.sums(closes_col, self._window_size)
        )
        return Line(self.size, *map(F.col, sum_cols))

    def _add(self, columns: dict[str, Column], expr: Column) -> str:
        name = f"_{self._name}_{len(self.window_columns) + len(self.derived_columns)}"
        columns[name] = expr
        return name


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree to limit expression depth for large windows."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


@dataclass(frozen=True)
class Line:
    """A least-squares line fitted to ``size`` values at x = 0, 1, 2 and so on."""

    size: Column
    first: Column
    total: Column
    moment: Column
    squares: Column

    @staticmethod
    def sums(array_col: str, max_size: int) -> list[Column]:
        """Return the first value of an array column, and the sums of y, x * y and y squared.

        Taking y relative to the first value preserves precision at any price level. The unrolled
        sums are much faster than ``regr_*`` over a sliding frame.
        """
        first = f"get(`{array_col}`, 0)"
        deltas = [
            f"coalesce(get(`{array_col}`, {x}) - {first}, 0d)" for x in range(max_size)
        ]
        term_lists = (
            deltas,
            [f"{x} * {y}" for x, y in enumerate(deltas)],
            [f"pow({y}, 2)" for y in deltas],
        )
        return [
            F.expr(first),
            *(F.expr(_balanced_sum_sql(terms)) for terms in term_lists),
        ]

    @property
    def _co_moment(self) -> Column:
        return self.moment - self.total * (self.size - 1) * 0.5

    @property
    def slope(self) -> Column:
        """The change in the fitted value per step."""
        return F.try_divide(12 * self._co_moment, F.pow(self.size, 3) - self.size)

    @property
    def next_value(self) -> Column:
        """The value extrapolated one step past the last observation."""
        return self.first + (
            F.try_divide(self.total, self.size) + self.slope * (self.size + 1) * 0.5
        )

    @property
    def r_squared(self) -> Column:
        """The fraction of variance explained: 1 for constant values, 0 when negligible."""
        total_sum_squares = self.squares - F.try_divide(
            self.total * self.total, self.size
        )
        explained_ratio = F.try_divide(self.slope * self._co_moment, total_sum_squares)
        # With zero variance the ratio is null, which least() skips.
        return F.when(explained_ratio < EPSILON, 0.0).otherwise(
            F.least(explained_ratio, F.lit(1.0))
        )


@dataclass(frozen=True)
class DetectorResult:
    """A detector's output for one bar. ``details`` is serialized as the signal's JSON object."""

    direction: Column
    confidence: Column
    predicted_price: Column | None = None
    details: Mapping[str, Column] = field(default_factory=dict)


class Detector(ABC):
    """Base class for detectors, with a lookback of ``window_size`` bars and a warm-up of ``min_history`` bars."""

    signal_type: str
    window_size: int = 0
    min_history: int = 0

    @abstractmethod
    def judge(self, history: TrailingWindow) -> DetectorResult:
        """Score the current row, which includes the bar's numeric columns and candle features."""


@dataclass(frozen=True)
class TrendDetector(Detector):
    """Classifies a candle by its body-to-range ratio. Both thresholds are exclusive."""

    strong: float = 0.7
    weak: float = 0.4
    signal_type: str = "trend"

    def judge(self, history: TrailingWindow | None = None) -> DetectorResult:
        body_ratio = F.coalesce(F.try_divide("body_size", "price_range"), F.lit(0.0))

        def build_label(strength: str) -> Column:
            return F.when(F.col("is_bullish"), f"{strength}_BULLISH").otherwise(
                f"{strength}_BEARISH"
            )

        direction = F.when(body_ratio > self.strong, build_label("STRONG")).when(
            body_ratio > self.weak, build_label("WEAK")
        )
        details = {
            "body_ratio": body_ratio,
            "upper_shadow": F.col("upper_shadow"),
            "lower_shadow": F.col("lower_shadow"),
        }
        return DetectorResult(
            direction.otherwise("NEUTRAL"), body_ratio, details=details
        )


def exceeds(ratio: Column, threshold: float) -> Column:
    """Return whether ``ratio`` exceeds ``threshold`` by more than the floating-point tolerance."""
    return ratio > threshold + EPSILON


@dataclass(frozen=True)
class AnomalyDetector(Detector):
    """Flags a bar whose volume or price range exceeds a given multiple of the trailing mean."""

    volume_limit: float = 3.0
    price_limit: float = 2.5
    window_size: int = WINDOW_SIZE
    min_history: int = MIN_HISTORY
    signal_type: str = "anomaly"

    def judge(self, history: TrailingWindow) -> DetectorResult:
        volume = F.col("volume")
        price_range = F.col("price_range")
        avg_volume = history.mean(volume)
        avg_range = history.mean(price_range)
        volume_ratio = ratio_or_zero(volume, avg_volume)
        price_ratio = ratio_or_zero(price_range, avg_range)
        is_volume_anomaly = exceeds(volume_ratio, self.volume_limit)
        is_price_anomaly = exceeds(price_ratio, self.price_limit)
        anomaly_type = F.concat_ws(
            "_and_",
            F.when(is_volume_anomaly, "volume"),
            F.when(is_price_anomaly, "price"),
        )
        details = {
            "current_volume": volume,
            "average_volume": avg_volume,
            "volume_ratio": volume_ratio,
            "current_price_range": price_range,
            "average_price_range": avg_range,
            "price_ratio": price_ratio,
            "anomaly_type": F.when(is_volume_anomaly | is_price_anomaly, anomaly_type),
        }
        direction = F.when(is_volume_anomaly | is_price_anomaly, "ANOMALY").otherwise(
            "NORMAL"
        )
        return DetectorResult(
            direction, F.greatest(volume_ratio, price_ratio), details=details
        )


@dataclass(frozen=True)
class LinearPredictor(Detector):
    """Predicts a bar's close by linear regression on the preceding closes.

    The prediction is for the current bar, not the next one: ``UP`` means the close is below the fitted line.
    """

    window_size: int = WINDOW_SIZE
    min_history: int = MIN_HISTORY
    signal_type: str = "prediction"

    def judge(self, history: TrailingWindow) -> DetectorResult:
        close, line = F.col("close"), history.close_line()
        prediction = line.next_value
        delta = F.when(
            F.abs(prediction - close) > EPSILON * F.abs(close), prediction - close
        ).otherwise(0.0)
        details = {
            "current_close": close,
            "predicted_close": prediction,
            "price_delta": delta,
            "window_size": history.size,
            "model": F.lit("linear_regression"),
        }
        return DetectorResult(
            F.when(delta > 0, "UP").otherwise("DOWN"),
            line.r_squared,
            prediction,
            details,
        )


BUILT_IN_DETECTORS = (TrendDetector(), AnomalyDetector(), LinearPredictor())
