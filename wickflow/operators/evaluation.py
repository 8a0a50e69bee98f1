"""Detector evaluation metrics and parameter sweeps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickflow.functions.numbers import simple_return
from wickflow.operators.audits import QUANTILE_ACCURACY
from wickflow.operators.bars import arrival_series, bar_series
from wickflow.operators.detectors import (
    BUILT_IN_DETECTORS,
    WARMING_UP,
    AnomalyDetector,
    Detector,
    LinearPredictor,
    exceeds,
)
from wickflow.operators.relational import last_n_per_group
from wickflow.operators.signals import (
    anomaly_signals,
    reach,
    score,
    scored_bars,
    signal_rows,
)
from wickflow.schemas import BAR_KEY

# MAE values within this factor of the minimum are treated as ties.
_ERROR_TIE_RATIO = 1.000001


def _past_warm_up(detector: Detector) -> Column:
    return F.col(detector.signal_type)["history_size"] >= detector.min_history


def prediction_accuracy(history: DataFrame) -> DataFrame:
    """Compare the linear predictor's errors with a naive previous-close baseline, per symbol."""
    predictor = LinearPredictor()
    close = F.col("close")
    series = bar_series(history, before=predictor.window_size, after=1)
    price_changes = series.with_columns(
        last_move=close - series.lag(close), next_move=series.lead(close) - close
    )
    error = F.col("prediction.details.price_delta")
    has_next_move = F.col("next_move") != 0
    is_hit = (F.col("prediction.direction") == "UP") == (F.col("next_move") > 0)
    return (
        score(price_changes, [predictor])
        .frame()
        .where(_past_warm_up(predictor))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("scored_bars"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs("last_move")).alias("naive_mae"),
            F.count_if(has_next_move).alias("next_moves"),
            F.avg(F.when(has_next_move, is_hit.cast("double"))).alias("hit_rate"),
        )
    )


def prediction_window_search(
    history: DataFrame, window_sizes: Sequence[int] = (10, 20, 40, 60)
) -> DataFrame:
    """Compute the linear predictor's MAE per symbol and window size, and flag the best size."""
    predictors = [
        LinearPredictor(window_size=size, signal_type=f"line_{size}")
        for size in window_sizes
    ]
    mae_structs = (
        F.struct(
            F.lit(predictor.window_size).alias("window_size"),
            F.avg(F.abs(f"{predictor.signal_type}.details.price_delta")).alias("mae"),
        )
        for predictor in predictors
    )
    results = (
        scored_bars(history, predictors)
        .where(_past_warm_up(predictors[0]))
        .groupBy("symbol")
        .agg(F.count("*").alias("scored_bars"), F.array(*mae_structs).alias("errors"))
        .select("symbol", "scored_bars", F.inline("errors"))
    )
    symbol_window = Window.partitionBy("symbol")
    compared = results.withColumn(
        "is_good", F.col("mae") <= _ERROR_TIE_RATIO * F.min("mae").over(symbol_window)
    )
    is_best = F.col("window_size") == F.min(
        F.when(F.col("is_good"), F.col("window_size"))
    ).over(symbol_window)
    return compared.select(
        "symbol", "window_size", "scored_bars", "mae", is_best.alias("is_best")
    )


def anomaly_threshold_sweep(
    history: DataFrame,
    window_sizes: Sequence[int] = (10, 20, 50),
    volume_thresholds: Sequence[float] = (2.0, 3.0, 5.0),
    price_thresholds: Sequence[float] = (2.0, 2.5, 4.0),
) -> DataFrame:
    """Count the alerts per market for every combination of window size and thresholds.

    Bars are pre-aggregated by the highest thresholds they exceed, so only the counts, rather than
    individual bars, are exploded across the threshold grid.
    """
    detectors = [
        AnomalyDetector(window_size=size, signal_type=f"anomaly_{size}")
        for size in window_sizes
    ]

    def build_ratio_struct(detector: AnomalyDetector) -> Column:
        ratio_cols = (
            f"{detector.signal_type}.details.{name}"
            for name in ("volume_ratio", "price_ratio")
        )
        return F.struct(F.lit(detector.window_size).alias("window_size"), *ratio_cols)

    def max_exceeded_threshold(ratio_col: str, thresholds: Sequence[float]) -> Column:
        return F.coalesce(
            *(
                F.when(exceeds(F.col(ratio_col), threshold), threshold)
                for threshold in sorted(thresholds, reverse=True)
            )
        )

    counts = (
        scored_bars(history, detectors)
        .where(_past_warm_up(detectors[0]))
        .select(
            "market", "symbol", F.inline(F.array(*map(build_ratio_struct, detectors)))
        )
        .groupBy(
            "market",
            "symbol",
            "window_size",
            max_exceeded_threshold("volume_ratio", volume_thresholds).alias(
                "volume_level"
            ),
            max_exceeded_threshold("price_ratio", price_thresholds).alias(
                "price_level"
            ),
        )
        .count()
    )
    is_flagged = (F.col("volume_level") >= F.col("volume_limit")) | (
        F.col("price_level") >= F.col("price_limit")
    )
    return (
        counts.withColumn(
            "volume_limit", F.explode(F.lit(list(map(float, volume_thresholds))))
        )
        .withColumn("price_limit", F.explode(F.lit(list(map(float, price_thresholds)))))
        .groupBy("market", "window_size", "volume_limit", "price_limit")
        .agg(
            F.sum("count").alias("scored_bars"),
            F.sum(F.when(is_flagged, F.col("count")).otherwise(0)).alias(
                "flagged_bars"
            ),
            F.count_distinct(F.when(is_flagged, F.col("symbol"))).alias(
                "flagged_symbols"
            ),
        )
    )


def anomaly_thresholds(history: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Estimate per-symbol thresholds as the approximate ``quantile`` of the volume and price ratios."""
    scored = anomaly_signals(history).where(F.col("direction") != WARMING_UP)
    return scored.groupBy("symbol").agg(
        F.count("*").alias("scored_bars"),
        F.percentile_approx("volume_ratio", quantile, QUANTILE_ACCURACY).alias(
            "volume_limit"
        ),
        F.percentile_approx("price_ratio", quantile, QUANTILE_ACCURACY).alias(
            "price_limit"
        ),
    )


def signal_forward_returns(
    history: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Aggregate forward returns by market, signal type, direction and horizon (in bars)."""
    series = bar_series(history, before=reach(BUILT_IN_DETECTORS), after=max(horizons))
    forward_returns = (
        F.struct(
            F.lit(horizon).alias("horizon"),
            simple_return(F.col("close"), series.lead("close", horizon)).alias("gain"),
        )
        for horizon in horizons
    )
    scored = score(series.with_columns(outcomes=F.array(*forward_returns))).frame()
    return (
        signal_rows(scored, carry=["market", "outcomes"])
        .select("market", "signal_type", "direction", F.inline("outcomes"))
        .where(F.isnotnull("gain"))
        .groupBy("market", "signal_type", "direction", "horizon")
        .agg(
            F.count("*").alias("signal_count"),
            F.avg("gain").alias("mean_return"),
            F.avg(F.abs("gain")).alias("mean_abs_return"),
            F.avg((F.col("gain") > 0).cast("double")).alias("up_share"),
        )
    )


def signal_order_drift(history: DataFrame) -> DataFrame:
    """Compare signals scored in arrival order and in event-time order, per symbol and signal type."""
    signal_types = [detector.signal_type for detector in BUILT_IN_DETECTORS]

    def build_direction_columns(prefix: str) -> list[Column]:
        return [
            F.when(_past_warm_up(detector), F.col(name)["direction"]).alias(
                f"{prefix}_{name}"
            )
            for detector, name in zip(BUILT_IN_DETECTORS, signal_types)
        ]

    # History is append-only, so a bar's latest version has every signal that its earlier versions had.
    scored_arrivals = score(
        arrival_series(history, before=reach(BUILT_IN_DETECTORS))
    ).frame()
    live_signals = last_n_per_group(
        scored_arrivals.select(*BAR_KEY, "bar_id", *build_direction_columns("live")),
        BAR_KEY,
        "bar_id",
    )
    joined = (
        scored_bars(history)
        .select(*BAR_KEY, *build_direction_columns("batch"))
        .join(live_signals, list(BAR_KEY))
    )
    comparison_structs = (
        F.struct(
            F.lit(name).alias("signal_type"),
            F.col(f"live_{name}").alias("live"),
            F.col(f"batch_{name}").alias("batch"),
        )
        for name in signal_types
    )
    return (
        joined.select("symbol", F.inline(F.array(*comparison_structs)))
        .where(F.isnotnull("live") | F.isnotnull("batch"))
        .groupBy("symbol", "signal_type")
        .agg(
            F.count_if(F.col("live") == F.col("batch")).alias("agreeing"),
            F.count_if(F.col("live") != F.col("batch")).alias("differing"),
            F.count_if(F.isnull("batch")).alias("only_live"),
            F.count_if(F.isnull("live")).alias("only_batch"),
        )
    )
