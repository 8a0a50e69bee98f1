"""Select each symbol's rows around target timestamps without sorting the full history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickflow.functions.times import HOUR, MINUTE, period_number
from wickflow.operators.skew import lookup_join, prune_by_keys

_PERIOD_MINUTES = 10
_PERIOD = _PERIOD_MINUTES * MINUTE


def periods_around(
    df: DataFrame, targets: DataFrame, *, has_versions: bool
) -> DataFrame:
    """Find the ten-minute periods covering ``before`` rows up to each target's ``time`` and ``after`` rows past it.

    Returns ``symbol``, ``period`` and the period's row count as ``rows``. With ``has_versions``, several
    rows may be versions of one bar, so only one bar per non-empty minute is guaranteed. Those minutes
    are counted with a bitmask that is aggregated before the shuffle. The window functions process one
    row per symbol and period.
    """
    minute = F.pmod(period_number("bar_time", MINUTE), F.lit(_PERIOD_MINUTES)).cast(
        "int"
    )
    minute_bit = F.call_function("shiftleft", F.lit(1), minute)
    bar_periods = df.select(
        "symbol",
        period_number("bar_time", _PERIOD).alias("period"),
        minute_bit.alias("bit"),
    )
    target_periods = targets.select(
        "symbol", period_number("time", _PERIOD).alias("period"), "before", "after"
    )
    num_bars = (
        F.coalesce(F.bit_count(F.bit_or("bit")), F.lit(0))
        if has_versions
        else F.count("bit")
    )
    periods = (
        bar_periods.unionByName(target_periods, allowMissingColumns=True)
        .groupBy("symbol", "period")
        .agg(
            num_bars.alias("stock"),
            F.count("bit").alias("rows"),
            *(F.max(col).alias(col) for col in ("before", "after"))
        )
    )
    asc_window, desc_window = (
        Window.partitionBy("symbol").orderBy(order)
        for order in ("period", F.desc("period"))
    )
    start = F.col("end") - F.col("stock")
    end = F.col("end")
    in_lookback = end > F.min(start - F.col("before")).over(desc_window)
    in_lookahead = start < F.max(end + F.col("after")).over(asc_window)
    with_running_total = periods.withColumn("end", F.sum("stock").over(asc_window))
    flagged = with_running_total.withColumn("wanted", in_lookback | in_lookahead)
    return flagged.where("wanted AND rows > 0").select("symbol", "period", "rows")


def filter_to_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep the rows that fall within ``periods``, a materialised result of :func:`periods_around`."""
    bucketed = df.withColumn("period", period_number("bar_time", _PERIOD))
    join_keys = ["symbol", "period"]
    return lookup_join(
        bucketed, periods.select(*join_keys), join_keys, "semi", spread_by=["bar_time"]
    ).drop("period")


def prune_by_hours(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``df`` by symbol and hour, returning a superset of the rows that match ``keys``.

    Hourly buckets stay small enough to broadcast for much larger inputs than exact timestamps do.
    """
    hour = period_number("bar_time", HOUR).alias("_hour")
    return prune_by_keys(df.select("*", hour), keys.select("symbol", hour)).select(
        *df.columns
    )
