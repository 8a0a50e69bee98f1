"""Market summaries: anomaly episodes, daily rankings and market breadth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.functions.numbers import simple_return
from wickflow.functions.times import DAY, MINUTE, floor_time, utc_date
from wickflow.operators.bars import bar_series
from wickflow.operators.detectors import AnomalyDetector
from wickflow.operators.relational import top_n_per_group
from wickflow.operators.resample import to_candles
from wickflow.operators.series import MAX
from wickflow.operators.signals import score, scored_bars
from wickflow.schemas import BAR_KEY


def is_anomalous() -> Column:
    """Return whether the anomaly detector flagged a scored bar."""
    return F.col("anomaly.direction") == "ANOMALY"


def anomaly_episodes(history: DataFrame) -> DataFrame:
    """Group each symbol's consecutive anomalous bars into episodes, so that one event raises one alert."""
    detector = AnomalyDetector()
    scored = score(bar_series(history, before=detector.window_size + 1), [detector])
    flagged = scored.with_columns(
        continues=scored.lag(is_anomalous()).eqNullSafe(True),
        cause=F.col("anomaly.details.anomaly_type"),
        confidence=F.col("anomaly.confidence"),
    )
    anomalies = (
        flagged.where(is_anomalous())
        .keep_columns("continues", "cause", "confidence")
        .checkpointed()
    )
    labelled = anomalies.running(
        first_time=(MAX, F.when(~F.col("continues"), F.col("bar_time")))
    ).frame()
    return labelled.groupBy("symbol", "first_time").agg(
        F.max("bar_time").alias("last_time"),
        F.count("*").alias("bar_count"),
        F.count_if(F.col("cause").contains("volume")).alias("volume_bars"),
        F.count_if(F.col("cause").contains("price")).alias("price_bars"),
        F.max("confidence").alias("peak_confidence"),
    )


def top_daily_anomalies(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest-confidence anomalies per market and UTC day, with trend and prediction directions."""
    signal_columns = {
        "anomaly_type": F.col("anomaly.details.anomaly_type"),
        "confidence": F.col("anomaly.confidence"),
        "trend_direction": F.col("trend.direction"),
        "prediction_direction": F.col("prediction.direction"),
    }
    anomalies = (
        scored_bars(history)
        .where(is_anomalous())
        .withColumns({"bar_date": utc_date("bar_time"), **signal_columns})
    )
    # Round to six decimals so that floating-point error does not break ties.
    order = [F.round("confidence", 6).desc(), *BAR_KEY]
    ranked = top_n_per_group(anomalies, ["market", "bar_date"], order, count)
    return ranked.select("market", "bar_date", "rank_no", *BAR_KEY, *signal_columns)


def daily_top_movers(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the top gainers and losers per market and UTC day, ranked by open-to-close return."""
    day_return = simple_return(F.col("open"), F.col("close"))
    daily_candles = to_candles(bar_series(history).frame(), DAY).withColumns(
        {
            "bar_date": utc_date("bucket_start"),
            "day_return": day_return,
            "side": F.when(day_return > 0, "gainer").when(day_return < 0, "loser"),
        }
    )
    group_key = ["market", "bar_date", "side"]
    ranked = top_n_per_group(
        daily_candles.where(F.isnotnull("side")),
        group_key,
        [F.abs("day_return").desc(), "symbol"],
        count,
    )
    return ranked.select(
        *group_key, "rank_no", "symbol", "open", "close", "volume", "day_return"
    )


def market_breadth(history: DataFrame) -> DataFrame:
    """Count the symbols that rose, fell or had an anomalous bar, per market and minute."""
    symbol_minutes = (
        scored_bars(history, [AnomalyDetector()])
        .groupBy(
            "market", floor_time("bar_time", MINUTE).alias("minute_start"), "symbol"
        )
        .agg(
            F.min_by("open", "bar_time").alias("open"),
            F.max_by("close", "bar_time").alias("close"),
            F.bool_or(is_anomalous()).alias("flagged"),
        )
    )
    return (
        symbol_minutes.groupBy("market", "minute_start")
        .agg(
            F.count("*").alias("symbol_count"),
            F.count_if(F.col("close") > F.col("open")).alias("rising"),
            F.count_if(F.col("close") < F.col("open")).alias("falling"),
            F.count_if("flagged").alias("anomalous"),
        )
        .withColumn("anomalous_share", F.col("anomalous") / F.col("symbol_count"))
    )
