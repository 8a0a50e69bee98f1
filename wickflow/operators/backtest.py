"""Long-only backtests of the trading signals, ignoring transaction costs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.operators.bars import bar_series
from wickflow.operators.detectors import EPSILON, LinearPredictor, TrendDetector
from wickflow.operators.series import MAX, SUM, Series
from wickflow.operators.signals import reach, score
from wickflow.schemas import BAR_KEY
from wickflow.workspace import materialize

# Signal directions for which each strategy holds a long position until the next bar.
HOLD_DIRECTIONS = {"trend": ("STRONG_BULLISH", "WEAK_BULLISH"), "prediction": ("UP",)}


def backtest(history: DataFrame) -> DataFrame:
    """Compute trade counts, log return, maximum drawdown and buy-and-hold return per symbol and strategy.

    A trade is a position held continuously across bars with a positive close. It wins if its exit price
    is above its entry price. Symbols with fewer than two such bars are omitted.
    """
    bars = _tradable_bars(history)
    log_return = F.log(bars.lead("close") / F.col("close"))
    returns = bars.with_columns(
        gain=log_return,
        **{
            f"{name}_before": bars.lag(name).eqNullSafe(True)
            for name in HOLD_DIRECTIONS
        },
    )
    running_aggs, peak_aggs = {}, {}
    for name in HOLD_DIRECTIONS:
        running_aggs[f"{name}_equity"] = SUM, F.when(
            _is_in_position(name), F.col("gain")
        ).otherwise(0.0)
        running_aggs[f"{name}_entry"] = MAX, F.when(
            _is_trade_entry(name), F.struct("bar_time", "close")
        )
        peak_aggs[f"{name}_peak"] = MAX, F.greatest(f"{name}_equity", F.lit(0.0))
    equity_curves = (
        returns.running(**running_aggs).checkpointed().running(**peak_aggs).frame()
    )
    hold_return = _snap_to_zero(
        F.log(F.max_by("close", "bar_time") / F.min_by("close", "bar_time"))
    )
    metrics = F.array(*map(_strategy_metrics, HOLD_DIRECTIONS)).alias("outcomes")
    results = equity_curves.groupBy("symbol").agg(
        F.count("gain").alias("steps"), metrics, hold_return.alias("hold_log_return")
    )
    return results.where("steps > 0").select(
        "symbol", F.inline("outcomes"), "hold_log_return"
    )


def _tradable_bars(history: DataFrame) -> Series:
    """Return bars with a positive close and a position flag per strategy. Signals are computed before filtering."""
    detectors = [TrendDetector(), LinearPredictor()]
    scored = score(bar_series(history, before=reach(detectors)), detectors)
    positions = (
        F.col(name)["direction"].isin(*directions).alias(name)
        for name, directions in HOLD_DIRECTIONS.items()
    )
    bars = scored.frame().where("close > 0").select(*BAR_KEY, "close", *positions)
    if scored.profile.is_large:
        return Series.of(
            materialize(bars, "tradable-bars"),
            ["symbol"],
            "bar_time",
            before=1,
            after=1,
        )
    return Series.of(
        bars, ["symbol"], "bar_time", before=1, after=1, profile=scored.profile
    )


def _is_in_position(name: str) -> Column:
    return F.col(name) & F.isnotnull("gain")


def _is_trade_entry(name: str) -> Column:
    return _is_in_position(name) & ~F.col(f"{name}_before")


def _strategy_metrics(name: str) -> Column:
    is_winning_exit = (
        F.col(f"{name}_before")
        & ~_is_in_position(name)
        & (F.col("close") > F.col(f"{name}_entry.close"))
    )
    return F.struct(
        F.lit(name).alias("signal_type"),
        F.count_if(_is_trade_entry(name)).alias("trade_count"),
        F.count_if(is_winning_exit).alias("winning_trades"),
        _snap_to_zero(F.max_by(f"{name}_equity", "bar_time")).alias("log_return"),
        _snap_to_zero(F.max(F.col(f"{name}_peak") - F.col(f"{name}_equity"))).alias(
            "max_drawdown"
        ),
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)
