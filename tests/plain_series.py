"""Pure-Python, bar-by-bar reference implementation of signals and indicators, used to verify the Spark operators."""

import math
import statistics

from tests.support import max_row_per_key, group_rows

OHLCV = ("open", "high", "low", "close", "volume")


def deduplicate_arrivals(history):
    """Return valid rows in arrival order, deduplicated by ``bar_id``."""
    non_null_rows = (
        row for row in history if row["bar_time"] and row["market"] is not None
    )
    valid_by_id = {
        row["bar_id"]: row
        for row in non_null_rows
        if all(math.isfinite(row[name]) for name in OHLCV)
    }
    return [valid_by_id[bar_id] for bar_id in sorted(valid_by_id)]


def latest_bars(history):
    return max_row_per_key(deduplicate_arrivals(history), "symbol bar_time", "bar_id")


def in_order_arrivals(history):
    """Return bars whose ``bar_time`` is later than that of every earlier arrival for the same symbol."""
    max_time_by_symbol, in_order_bars = {}, []
    for bar in deduplicate_arrivals(history):
        if (
            bar["symbol"] not in max_time_by_symbol
            or bar["bar_time"] > max_time_by_symbol[bar["symbol"]]
        ):
            max_time_by_symbol[bar["symbol"]] = bar["bar_time"]
            in_order_bars.append(bar)
    return in_order_bars


def fit_linear_trend(closes):
    """Fit a least-squares line to the closes and return its one-step-ahead forecast and R squared."""
    if len(set(closes)) == 1:
        return closes[0], 1.0
    slope, intercept = statistics.linear_regression(range(len(closes)), closes)
    r_squared = statistics.correlation(range(len(closes)), closes) ** 2
    return intercept + slope * len(closes), r_squared if r_squared >= 1e-9 else 0.0


def _trend_signal(bar, _):
    open_, high, low, close = (bar[name] for name in OHLCV[:4])
    body_ratio = abs(close - open_) / (high - low) if high != low else 0.0
    trend = "BULLISH" if close > open_ else "BEARISH"
    direction = (
        f"STRONG_{trend}"
        if body_ratio > 0.7
        else f"WEAK_{trend}" if body_ratio > 0.4 else "NEUTRAL"
    )
    return (
        direction,
        body_ratio,
        None,
        dict(
            body_ratio=body_ratio,
            upper_shadow=high - max(open_, close),
            lower_shadow=min(open_, close) - low,
        ),
    )


def _anomaly_signal(bar, past):
    price_range = bar["high"] - bar["low"]
    avg_volume = statistics.fmean(past_bar["volume"] for past_bar in past)
    avg_price_range = statistics.fmean(
        past_bar["high"] - past_bar["low"] for past_bar in past
    )
    volume_ratio = bar["volume"] / avg_volume if avg_volume > 0 else 0.0
    price_ratio = price_range / avg_price_range if avg_price_range > 0 else 0.0
    anomaly_type = [[None, "price"], ["volume", "volume_and_price"]][
        volume_ratio - 3 > 1e-9
    ][price_ratio - 2.5 > 1e-9]
    details = dict(
        current_volume=bar["volume"],
        average_volume=avg_volume,
        volume_ratio=volume_ratio,
        current_price_range=price_range,
        average_price_range=avg_price_range,
        price_ratio=price_ratio,
        anomaly_type=anomaly_type,
    )
    return (
        "ANOMALY" if anomaly_type else "NORMAL",
        max(volume_ratio, price_ratio),
        None,
        details,
    )


def _prediction_signal(bar, past):
    predicted_close, r_squared = fit_linear_trend(
        [past_bar["close"] for past_bar in past]
    )
    delta = (
        predicted_close - bar["close"]
        if abs(predicted_close - bar["close"]) > 1e-9 * abs(bar["close"])
        else 0.0
    )
    details = dict(
        current_close=bar["close"],
        predicted_close=predicted_close,
        price_delta=delta,
        window_size=len(past),
        model="linear_regression",
    )
    return "UP" if delta > 0 else "DOWN", r_squared, predicted_close, details


def signals(bars, order_by="bar_time", key="symbol"):
    rows = []
    for series in group_rows(bars, key, order_by).values():
        for index, bar in enumerate(series):
            rules = {"trend": _trend_signal} | (
                {"anomaly": _anomaly_signal, "prediction": _prediction_signal}
                if index >= 10
                else {}
            )
            for signal_type, rule in rules.items():
                signal_fields = zip(
                    ("direction", "confidence", "predicted_price", "details"),
                    rule(bar, series[max(index - 20, 0) : index]),
                )
                rows.append({**bar, "signal_type": signal_type, **dict(signal_fields)})
    return rows


def _exponential_moving_average(values, alpha):
    averages = [values[0]]
    for value in values[1:]:
        averages.append(alpha * value + (1 - alpha) * averages[-1])
    return averages


def _rsi(closes):
    changes = [current - previous for previous, current in zip(closes, closes[1:])]
    if len(changes) < 14:
        return [None] * len(closes)
    gains_and_losses = [
        [max(sign * change, 0) for change in changes] for sign in (1, -1)
    ]
    avg_gains, avg_losses = (
        _exponential_moving_average([sum(values[:14]) / 14, *values[14:]], 1 / 14)
        for values in gains_and_losses
    )
    return [None] * 14 + [
        100 * gain / (gain + loss) if gain + loss else 50.0
        for gain, loss in zip(avg_gains, avg_losses)
    ]


def indicators(bars):
    rows = []
    for series in group_rows(bars, "symbol", "bar_time").values():
        closes, totals_by_date = [bar["close"] for bar in series], {}
        columns = {
            name: _exponential_moving_average(closes, 2 / (span + 1))
            for name, span in dict(ema=20, fast_ema=12, slow_ema=26).items()
        }
        columns["rsi"] = _rsi(closes)
        for index, bar in enumerate(series):
            vwap_totals = totals_by_date.setdefault(bar["bar_time"].date(), [0.0, 0.0])
            vwap_totals[0] += (
                (bar["high"] + bar["low"] + bar["close"]) / 3 * bar["volume"]
            )
            vwap_totals[1] += bar["volume"]
            values = {name: column[index] for name, column in columns.items()}
            rows.append(
                {
                    **bar,
                    **values,
                    "session_vwap": (
                        vwap_totals[0] / vwap_totals[1] if vwap_totals[1] else None
                    ),
                }
            )
    return rows


def crossovers(bars):
    rows, last_side_by_symbol = [], {}
    for row in indicators(bars):
        ema_spread = row["fast_ema"] - row["slow_ema"]
        if abs(ema_spread) > 1e-9 * abs(row["close"]):
            side = "ABOVE" if ema_spread > 0 else "BELOW"
            if last_side_by_symbol.get(row["symbol"], side) != side:
                rows.append({**row, "side": side})
            last_side_by_symbol[row["symbol"]] = side
    return rows


def candles(bars, minutes):
    def floor_to_bucket(time):
        return time.replace(
            minute=time.minute // minutes * minutes, second=0, microsecond=0
        )

    buckets = group_rows(
        [{**bar, "bucket_start": floor_to_bucket(bar["bar_time"])} for bar in bars],
        "symbol bucket_start",
        "bar_time",
    )
    return [
        {
            **group[0],
            "high": max(bar["high"] for bar in group),
            "low": min(bar["low"] for bar in group),
            "close": group[-1]["close"],
            "volume": sum(bar["volume"] for bar in group),
        }
        for group in buckets.values()
    ]


def forecasts(history):
    rows = []
    for (symbol,), series in group_rows(
        latest_bars(history), "symbol", "bar_time"
    ).items():
        closes = [bar["close"] for bar in series[-20:]]
        if len(closes) >= 10:
            window_summary = dict(
                symbol=symbol,
                last_time=series[-1]["bar_time"],
                last_close=closes[-1],
                window_size=len(closes),
            )
            rows.append(
                window_summary
                | dict(zip(("next_close", "confidence"), fit_linear_trend(closes)))
            )
    return rows
