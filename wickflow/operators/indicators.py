"""Technical indicators over a symbol's full history: session VWAP, EMA and RSI.

Streaming jobs update them incrementally by prepending a *resume row* to each symbol's new bars:
the last processed bar, with the ``STATE_COLUMNS`` values in a struct named ``resume``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.functions.candles import typical_price
from wickflow.functions.times import utc_date
from wickflow.operators.bars import bar_series
from wickflow.operators.detectors import EPSILON
from wickflow.operators.recurrence import Recurrence, with_recurrences
from wickflow.operators.series import MAX, SUM, Series
from wickflow.schemas import BAR_KEY

EMA_SPAN = 20
RSI_PERIOD = 14

RESUME = "resume"
STATE_COLUMNS = (
    "session_volume",
    "session_value",
    "ema",
    "changes_seen",
    "average_gain",
    "average_loss",
)


def _restore_state(series: Series, name: str, default: Column) -> Column:
    """Return the saved state field ``name`` on resume rows and ``default`` on all other rows."""
    return (
        F.coalesce(F.col(RESUME)[name], default)
        if RESUME in series.rows.columns
        else default
    )


def _session_terms() -> dict[str, Column]:
    """Return a bar's contribution to the cumulative volume and traded value of its UTC day."""
    return {
        "session_volume": F.col("volume"),
        "session_value": typical_price() * F.col("volume"),
    }


def _session_vwap() -> Column:
    return F.try_divide("session_value", "session_volume")


def _session_sums(series: Series) -> dict[str, Recurrence]:
    is_same_day = utc_date("bar_time").eqNullSafe(utc_date(series.lag("bar_time")))
    return {
        name: Recurrence(is_same_day, _restore_state(series, name, term))
        for name, term in _session_terms().items()
    }


def _ema(series: Series, span: int) -> Recurrence:
    alpha, close = 2 / (span + 1), F.col("close")
    seed = _restore_state(series, "ema", close)
    return Recurrence(
        F.lit(1 - alpha),
        F.when(series.lag(close).isNull(), seed).otherwise(alpha * close),
    )


def _with_changes(series: Series, period: int) -> Series:
    """Add the close-to-close change and a running count of changes, capped once the RSI warm-up ends."""
    prior_count = F.first(_restore_state(series, "changes_seen", F.lit(0))).over(
        series.window
    )
    return series.with_columns(
        change=F.coalesce(F.col("close") - series.lag("close"), F.lit(0.0)),
        changes_seen=F.least(prior_count + series.step() - 1, F.lit(period + 1)),
    )


def _wilder_averages(series: Series, period: int) -> dict[str, Recurrence]:
    """Smooth gains and losses with alpha ``1 / period``, seeded with their mean over the first ``period`` changes."""
    decay = F.when(F.col("changes_seen") <= period, 1.0).otherwise(
        (period - 1) / period
    )
    signed_changes = {"average_gain": F.col("change"), "average_loss": -F.col("change")}
    return {
        name: Recurrence(
            decay, _restore_state(series, name, F.greatest(change, F.lit(0.0)) / period)
        )
        for name, change in signed_changes.items()
    }


def _rsi(period: int) -> Column:
    gain = F.col("average_gain")
    loss = F.col("average_loss")
    return F.when(
        F.col("changes_seen") >= period,
        F.coalesce(100 * F.try_divide(gain, gain + loss), F.lit(50.0)),
    )


def with_indicators(
    series: Series, span: int = EMA_SPAN, period: int = RSI_PERIOD
) -> Series:
    """Add ``session_vwap``, ``ema``, ``rsi`` and their state columns. Requires a lookback of ``period + 1`` rows."""
    series = _with_changes(series, period)
    recurrences = {
        **_session_sums(series),
        "ema": _ema(series, span),
        **_wilder_averages(series, period),
    }
    return with_recurrences(series, **recurrences).with_columns(
        session_vwap=_session_vwap(), rsi=_rsi(period)
    )


def session_vwap(history: DataFrame) -> DataFrame:
    """Compute the cumulative VWAP per symbol and UTC day, alongside the feed's per-bar VWAP."""
    sessions = (
        bar_series(history)
        .with_columns(bar_date=utc_date("bar_time"))
        .regrouped("symbol", "bar_date")
    )
    return (
        sessions.running(
            **{name: (SUM, term) for name, term in _session_terms().items()}
        )
        .frame()
        .withColumns(
            {
                "typical_price": typical_price(),
                "session_vwap": _session_vwap(),
                "feed_vwap": F.col("vwap"),
            }
        )
        .select(
            *BAR_KEY, "typical_price", "session_volume", "session_vwap", "feed_vwap"
        )
    )


def ema(history: DataFrame, span: int = EMA_SPAN) -> DataFrame:
    """Compute the exponential moving average of each symbol's closes, seeded with its first close."""
    series = bar_series(history, before=1).keep_columns("close")
    return with_recurrences(series, ema=_ema(series, span)).frame()


def rsi(history: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Compute Wilder's relative strength index: null for a symbol's first ``period`` bars, 50 for a constant price."""
    series = _with_changes(
        bar_series(history, before=period + 1).keep_columns("close"), period
    )
    averages = with_recurrences(series, **_wilder_averages(series, period)).frame()
    return averages.select(*BAR_KEY, "close", _rsi(period).alias("rsi"))


def ema_crossovers(
    history: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Return the bars where the fast EMA crosses above or below the slow EMA."""
    series = bar_series(history, before=1).keep_columns("close")
    averages = with_recurrences(
        series, fast_ema=_ema(series, fast_span), slow_ema=_ema(series, slow_span)
    )
    ema_diff = F.col("fast_ema") - F.col("slow_ema")
    tolerance = EPSILON * F.abs("close")
    side = F.when(ema_diff > tolerance, "ABOVE").when(-ema_diff > tolerance, "BELOW")
    labelled = averages.with_columns(side=side).where(F.isnotnull("side"))

    # Drop consecutive duplicate sides within a chunk. Whether its first row is a crossover depends on earlier chunks.
    is_same_side = F.lag("side").over(labelled.window).eqNullSafe(F.col("side"))
    candidates = (
        labelled.with_columns(repeats=is_same_side)
        .where(~F.col("repeats"))
        .checkpointed()
    )
    with_previous_side = candidates.running(
        include_current=False, earlier=(MAX, F.struct("bar_time", "side"))
    ).frame()
    crossovers = with_previous_side.where(F.col("earlier.side") != F.col("side"))
    return crossovers.select(*BAR_KEY, "side", "close", "fast_ema", "slow_ema")
