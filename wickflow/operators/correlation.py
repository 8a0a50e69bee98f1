"""Pairwise correlation of returns between symbols that share a watchlist.

Minute returns are packed into one array per symbol and UTC day. Pairs are generated from
deduplicated watchlists and joined once per day on which their returns overlap. Each such pair-day
shuffles two arrays instead of one row per minute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.functions.numbers import simple_return
from wickflow.functions.times import DAY, MINUTE, elapsed, period_number
from wickflow.operators.components import component_roots
from wickflow.operators.resample import candle_series
from wickflow.operators.skew import KeyProfile, lookup_join, salted_join
from wickflow.operators.watchlists import join_to_watchlists, prune_to_watched_symbols
from wickflow.workspace import Scratch, materialize

# Fan-out estimates used for salting: pair-days per watchlist member, and minutes per pair-day.
_PAIR_DAYS_PER_MEMBER = 100
_MINUTES_PER_PAIR_DAY = 100


def _daily_returns(history: DataFrame) -> DataFrame:
    """Build an array of returns for minutes ``first`` to ``last`` per symbol and day, with nulls for gaps."""
    series = candle_series(history, MINUTE, before=1)
    is_consecutive = elapsed(series.lag("bucket_start"), "bucket_start") == MINUTE
    returns = series.with_columns(
        gain=F.when(is_consecutive, simple_return(series.lag("close"), F.col("close")))
    ).frame()
    point = F.struct(period_number("bucket_start", MINUTE).alias("minute"), "gain")
    daily_points = (
        returns.where(F.isnotnull("gain"))
        .groupBy("symbol", period_number("bucket_start", DAY).alias("day"))
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
    )

    def pad_preceding_gap(point: Column, index: Column) -> Column:
        gap = F.coalesce(
            point["minute"] - F.get("points", index - 1)["minute"] - 1, F.lit(0)
        ).cast("int")
        return F.array_append(
            F.array_repeat(F.lit(None).cast("double"), gap), point["gain"]
        )

    return daily_points.select(
        "symbol",
        "day",
        F.element_at("points", 1)["minute"].alias("first"),
        F.element_at("points", -1)["minute"].alias("last"),
        F.flatten(F.transform("points", pad_preceding_gap)).alias("returns"),
    )


def _with_side_suffix(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{side}" for name in ("symbol", "first", "last", "returns")}
    )


def watched_pairs(
    watchlists: DataFrame, time_ranges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return symbol pairs with overlapping ``time_ranges``, once per distinct watchlist containing both."""
    members = scratch.table(join_to_watchlists(watchlists, time_ranges), "list-members")
    content_hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "symbol")).alias(f"content_{seed}")
        for seed in range(2)
    ]
    hashed_lists = (
        members.groupBy("watchlist_id")
        .agg(*content_hashes, F.count("*").alias("size"))
        .where("size > 1")
    )
    distinct_lists = hashed_lists.groupBy("content_0", "content_1").agg(
        F.min("watchlist_id").alias("watchlist_id")
    )
    distinct_lists = scratch.table(
        distinct_lists.select("watchlist_id"), "distinct-lists"
    )
    members = scratch.table(
        lookup_join(
            members, distinct_lists, ["watchlist_id"], "semi", spread_by=["symbol"]
        ),
        "lists",
    )
    profile = KeyProfile.measure(
        members, ["watchlist_id"], work_per_row=_PAIR_DAYS_PER_MEMBER
    )
    join_sides = _with_side_suffix(members, "a"), _with_side_suffix(members, "b")
    pairs = salted_join(
        *join_sides, ["watchlist_id"], spread_by=["symbol_a"], profile=profile
    )
    return pairs.where(
        (F.col("symbol_a") < F.col("symbol_b")) & _spans_overlap()
    ).select("symbol_a", "symbol_b")


def _spans_overlap() -> Column:
    return F.greatest("first_a", "first_b") <= F.least("last_a", "last_b")


def _overlapping_pair_days(
    watchlists: DataFrame, daily_returns: DataFrame, min_minutes: int
) -> DataFrame:
    """Materialize each ``(symbol_a, symbol_b, day)`` where the symbols share a watchlist and overlap that day."""
    minute_count = F.sum(F.size(F.array_compact("returns"))).alias("minutes")
    time_ranges = daily_returns.groupBy("symbol").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), minute_count
    )
    with Scratch() as scratch:
        pairs = watched_pairs(
            watchlists,
            time_ranges.where(F.col("minutes") >= min_minutes).drop("minutes"),
            scratch,
        )
        pairs, daily_ranges = scratch.table(
            pairs.distinct(), "watched-pairs"
        ), daily_returns.drop("returns")
        pair_days = scratch.table(
            salted_join(
                pairs,
                _with_side_suffix(daily_ranges, "a"),
                ["symbol_a"],
                spread_by=["symbol_b"],
            ),
            "pair-days",
        )
        joined = salted_join(
            pair_days,
            _with_side_suffix(daily_ranges, "b"),
            ["symbol_b", "day"],
            spread_by=["symbol_a"],
        )
        return materialize(
            joined.where(_spans_overlap()).select("symbol_a", "symbol_b", "day"),
            "meetings",
        )


def watchlist_correlations(
    watchlists: DataFrame, history: DataFrame, min_minutes: int = 20
) -> DataFrame:
    """Compute Pearson correlations of minute returns for watchlist pairs sharing at least ``min_minutes`` minutes."""
    daily_returns = materialize(
        _daily_returns(prune_to_watched_symbols(history, watchlists)), "daily-returns"
    )
    pair_days = paired_returns = _overlapping_pair_days(
        watchlists, daily_returns, min_minutes
    )
    pair_day_count = pair_days.count()
    for side, other_side in ("ab", "ba"):
        join_keys = [f"symbol_{side}", "day"]
        profile = KeyProfile.measure(
            pair_days,
            join_keys,
            row_count=pair_day_count,
            work_per_row=_MINUTES_PER_PAIR_DAY,
        )
        paired_returns = salted_join(
            paired_returns,
            _with_side_suffix(daily_returns, side),
            join_keys,
            spread_by=[f"symbol_{other_side}"],
            profile=profile,
        )

    minute_returns = paired_returns.select(
        "*", F.posexplode("returns_a").alias("place", "a")
    ).withColumn(
        "b",
        F.get(
            "returns_b",
            (F.col("place") + F.col("first_a") - F.col("first_b")).cast("int"),
        ),
    )
    # Rounding can give a constant series non-zero variance, so detect it by comparing min and max.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.when(
        both_vary,
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")),
    )
    return (
        minute_returns.where(F.isnotnull("a") & F.isnotnull("b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(F.count("*").alias("shared_minutes"), correlation.alias("correlation"))
        .where((F.col("shared_minutes") >= min_minutes) & F.isnotnull("correlation"))
    )


def comoving_groups(correlations: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find connected components over correlations of at least ``threshold``, each labelled by its minimum symbol."""
    is_edge = (F.col("correlation") >= threshold) & ~F.isnan("correlation")
    pairs = materialize(
        correlations.select("symbol_a", "symbol_b", is_edge).toDF(
            "low", "high", "is_link"
        ),
        "pairs",
    )
    roots = component_roots(pairs.where("is_link").select("low", "high")).toDF(
        "root", "symbol"
    )
    members = (
        pairs.select(F.explode(F.array("low", "high")).alias("symbol"), "is_link")
        .groupBy("symbol")
        .agg(F.count_if("is_link").alias("link_count"))
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("root", "symbol"))
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    profile = KeyProfile.measure(members, ["group_symbol"], row_count=2 * pairs.count())
    joined = salted_join(
        members, group_sizes, ["group_symbol"], spread_by=["symbol"], profile=profile
    )
    return joined.select("symbol", "group_symbol", "group_size", "link_count")
