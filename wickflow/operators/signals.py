"""Apply signal detectors to bars. All detectors share a single shuffle and sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.functions.candles import candle_features
from wickflow.operators.bars import bar_series, current_bars
from wickflow.operators.detectors import (
    BUILT_IN_DETECTORS,
    STEP,
    WARMING_UP,
    AnomalyDetector,
    Detector,
    TrailingWindow,
    Line,
    LinearPredictor,
    TrendDetector,
)
from wickflow.operators.relational import (
    without_whole_stage_codegen,
    with_columns_no_inline,
)
from wickflow.operators.series import Series
from wickflow.schemas import BAR_KEY

SIGNAL_SOURCE_COLUMNS = (*BAR_KEY, "market")


def reach(detectors: Sequence[Detector]) -> int:
    """Return the longest lookback, in bars, that any of the detectors needs."""
    return max(detector.window_size for detector in detectors)


def score(series: Series, detectors: Sequence[Detector] = BUILT_IN_DETECTORS) -> Series:
    """Add the candle features and one result struct per detector, named after its signal type.

    The struct holds ``direction``, ``confidence``, ``predicted_price``, ``history_size`` and the
    typed ``details``. During warm-up the direction is ``WARMING_UP``, and the price and detail
    fields are null.
    """
    if len({detector.signal_type for detector in detectors}) < len(detectors):
        raise ValueError("every detector needs a signal type of its own")
    window_cols = {}
    derived_cols = {}
    result_cols = {}
    for detector in detectors:
        window = TrailingWindow(series, detector.window_size, detector.signal_type)
        result_cols[detector.signal_type] = _result_struct(detector, window)
        window_cols |= window.window_columns
        derived_cols |= window.derived_columns
    with_features = series.with_columns(**candle_features(), **{STEP: series.step()})
    return (
        with_features.with_columns(**window_cols)
        .with_columns(**derived_cols)
        .with_columns(**result_cols)
    )


def _result_struct(detector: Detector, window: TrailingWindow) -> Column:
    result = detector.judge(window)
    is_ready = (
        without_whole_stage_codegen(window.size >= detector.min_history)
        if detector.min_history
        else F.lit(True)
    )
    return F.struct(
        F.when(is_ready, result.direction).otherwise(WARMING_UP).alias("direction"),
        F.when(is_ready, result.confidence.cast("double"))
        .otherwise(0.0)
        .alias("confidence"),
        F.when(is_ready, result.predicted_price)
        .cast("double")
        .alias("predicted_price"),
        window.size.alias("history_size"),
        F.struct(
            *(
                F.when(is_ready, value).alias(name)
                for name, value in result.details.items()
            )
        ).alias("details"),
    )


def scored_bars(
    history: DataFrame, detectors: Sequence[Detector] = BUILT_IN_DETECTORS
) -> DataFrame:
    """Score the current version of each bar in time order."""
    return score(bar_series(history, before=reach(detectors)), detectors).frame()


def signal_rows(
    scored: DataFrame,
    detectors: Sequence[Detector] = BUILT_IN_DETECTORS,
    carry: Sequence[str] = SIGNAL_SOURCE_COLUMNS,
) -> DataFrame:
    """Unpivot to one row per bar and detector, keeping the ``carry`` columns and dropping warm-up rows."""
    signal_types = [detector.signal_type for detector in detectors]

    def select_result(extract) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("signal_type") == name, extract(F.col(name)))
                for name in signal_types
            )
        )

    return (
        scored.withColumn("signal_type", F.explode(F.lit(signal_types)))
        .select(
            *carry,
            "signal_type",
            select_result(lambda result: result["direction"]).alias("direction"),
            select_result(lambda result: result["confidence"]).alias("confidence"),
            select_result(lambda result: result["predicted_price"]).alias(
                "predicted_price"
            ),
            select_result(
                lambda result: F.to_json(
                    result["details"], {"ignoreNullFields": "false"}
                )
            ).alias("details"),
        )
        .where(F.col("direction") != WARMING_UP)
    )


def all_signals(
    history: DataFrame, detectors: Sequence[Detector] = BUILT_IN_DETECTORS
) -> DataFrame:
    """Compute the signal table rows for a full bar history."""
    return signal_rows(scored_bars(history, detectors), detectors)


def trend_signals(
    history: DataFrame, detector: TrendDetector = TrendDetector()
) -> DataFrame:
    """Classify the trend of every current bar. This does not require ordering the bars."""
    result = detector.judge()
    return (
        current_bars(history)
        .withColumns(candle_features())
        .withColumns({"direction": result.direction, "confidence": result.confidence})
        .select(
            *SIGNAL_SOURCE_COLUMNS,
            "direction",
            "confidence",
            "upper_shadow",
            "lower_shadow",
        )
    )


def anomaly_signals(
    history: DataFrame, detector: AnomalyDetector = AnomalyDetector()
) -> DataFrame:
    """Score every current bar against its trailing baseline, including warm-up rows."""
    detail_cols = (
        "average_volume",
        "average_price_range",
        "volume_ratio",
        "price_ratio",
        "anomaly_type",
    )
    results = scored_bars(history, [detector]).select(
        *SIGNAL_SOURCE_COLUMNS, f"{detector.signal_type}.*"
    )
    return results.select(
        *SIGNAL_SOURCE_COLUMNS,
        "direction",
        "confidence",
        "history_size",
        *(f"details.{name}" for name in detail_cols),
    )


def prediction_signals(
    history: DataFrame, detector: LinearPredictor = LinearPredictor()
) -> DataFrame:
    """Score every current bar against a linear fit of its preceding closes, including warm-up rows."""
    results = scored_bars(history, [detector]).select(
        *SIGNAL_SOURCE_COLUMNS, "close", f"{detector.signal_type}.*"
    )
    return results.select(
        *SIGNAL_SOURCE_COLUMNS,
        "close",
        "direction",
        "confidence",
        "predicted_price",
        "details.price_delta",
        F.col("history_size").alias("window_size"),
    )


def next_close_forecasts(
    recent_bars: DataFrame, predictor: LinearPredictor = LinearPredictor()
) -> DataFrame:
    """Forecast each symbol's next close by linear extrapolation.

    ``recent_bars`` must contain at most ``predictor.window_size`` bars per symbol.
    """
    windows = recent_bars.groupBy("symbol").agg(
        F.max("bar_time").alias("last_time"),
        F.max_by("close", "bar_time").alias("last_close"),
        F.count("*").cast("int").alias("window_size"),
        F.sort_array(F.collect_list(F.struct("bar_time", "close")))["close"].alias(
            "closes"
        ),
    )
    sums = dict(
        zip(
            ("first", "total", "moment", "squares"),
            Line.sums("closes", predictor.window_size),
        )
    )
    line = Line(F.col("window_size"), *map(F.col, sums))
    fitted = with_columns_no_inline(
        windows.where(line.size >= predictor.min_history), sums
    )
    return fitted.withColumns(
        {"next_close": line.next_value, "confidence": line.r_squared}
    ).drop("closes", *sums)
