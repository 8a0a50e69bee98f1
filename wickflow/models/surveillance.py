"""Features and labels for two classifiers: next-bar anomaly risk and market manipulation.

Features are relative to each bar's preceding bars, so one model serves all symbols and there is
no look-ahead bias.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.functions.candles import candle_features
from wickflow.functions.numbers import clamp
from wickflow.operators.bars import bar_series
from wickflow.operators.detectors import WARMING_UP, WINDOW_SIZE, AnomalyDetector
from wickflow.operators.market import is_anomalous
from wickflow.operators.signals import score
from wickflow.schemas import BAR_KEY

_RECENT_BARS = 4
_ACTIVITY_COLUMNS = ("volume", "price_range", "trades")


def _log_ratio(value: Column, baseline: Column) -> Column:
    """Return the clamped log of ``value / baseline``, or 0 when they are equal or cannot be compared."""
    ratio = F.when((baseline > 0) & (value >= 0), value / baseline).otherwise(1.0)
    return F.log(clamp(ratio, 0.2, 50.0))


def _share_of_range(size: str) -> Column:
    return clamp(F.coalesce(F.try_divide(size, "price_range"), F.lit(0.0)), 0.0, 1.0)


def _risk_features() -> dict[str, Column]:
    features = {
        "flat_share": F.col("flat_share"),
        "flat_odds": F.col("flat_share") * (1 - F.col("flat_share")),
    }
    for name in ("volume", "price_range"):
        baseline = F.col(f"anomaly.details.average_{name}")
        current_log_ratio = _log_ratio(F.col(name), baseline)
        features |= {
            f"{name}_now": current_log_ratio,
            f"{name}_surge": F.greatest(current_log_ratio - 0.5, F.lit(0.0)),
            f"{name}_recent": _log_ratio(F.col(f"recent_{name}"), baseline),
        }
    return features


def risk_examples(history: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return one example per bar after warm-up, and the feature names.

    The ``next_is_anomaly`` label is null for each symbol's latest bar.
    """
    detector = AnomalyDetector()
    scored = score(
        bar_series(history, before=detector.window_size, after=1), [detector]
    )
    recent_window = scored.preceding(_RECENT_BARS - 1, include_current=True)
    next_baseline_window = scored.preceding(
        detector.window_size - 1, include_current=True
    )
    bars = scored.with_columns(
        next_is_anomaly=scored.lead(is_anomalous()),
        recent_volume=F.avg("volume").over(recent_window),
        recent_price_range=F.avg("price_range").over(recent_window),
        flat_share=F.avg((F.col("price_range") == 0).cast("double")).over(
            next_baseline_window
        ),
    ).frame()
    features = _risk_features()
    examples = bars.where(F.col("anomaly.direction") != WARMING_UP).withColumns(
        features
    )
    return examples.select(*BAR_KEY, "next_is_anomaly", *features), list(features)


def _fraud_features() -> dict[str, Column]:
    """Build features for wash trading (high volume, few trades, flat price) and pumps (a spike that reverts)."""
    volume, price_range, trades = (
        _log_ratio(F.col(name), F.col(f"usual_{name}")) for name in _ACTIVITY_COLUMNS
    )
    trade_size = F.when(
        F.isnotnull("trades") & F.isnotnull("usual_trades"), volume - trades
    ).otherwise(0.0)
    body, upper, lower = map(
        _share_of_range, ("body_size", "upper_shadow", "lower_shadow")
    )
    excess_volume = F.greatest(volume, F.lit(0.0))
    excess_range = F.greatest(price_range, F.lit(0.0))
    return {
        "relative_volume": volume,
        "relative_range": price_range,
        "relative_trade_size": trade_size,
        "body_share": body,
        "upper_share": upper,
        "churn": excess_volume * (1 - body),
        "spike_up": excess_range * upper,
        "spike_down": excess_range * lower,
    }


def fraud_examples(
    history: DataFrame, reviews: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return one example per current bar, and the feature names.

    ``is_fraud`` is the bar's latest non-null review label, or null if it has none.
    """
    # Feeds without trade counts send 0 or null.
    series = bar_series(history, before=WINDOW_SIZE).with_columns(
        **candle_features(), trades=F.when(F.col("trades") > 0, F.col("trades"))
    )
    baselines = {
        f"usual_{name}": F.avg(name).over(series.preceding(WINDOW_SIZE))
        for name in _ACTIVITY_COLUMNS
    }
    features = _fraud_features()
    bars = (
        series.with_columns(**baselines)
        .frame()
        .withColumns(features)
        .select(*BAR_KEY, *features)
    )
    labelled_reviews = reviews.where(F.isnotnull("is_fraud"))
    labels = labelled_reviews.groupBy(*BAR_KEY).agg(
        F.max_by("is_fraud", "review_id").alias("is_fraud")
    )
    return bars.join(labels, list(BAR_KEY), "left"), list(features)
