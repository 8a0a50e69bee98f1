"""As-of joins that serve dashboard requests in bulk, each as of its own request time.

A range join on ``bar_time <= requested_at`` would match every request to its symbol's entire prior
history. Instead, requests are unioned with the symbol's rows and sorted by time. A running count
then gives each request its row number range, and an equi-join on pages of rows fetches that range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.functions.times import floor_divide
from wickflow.operators.bars import current_bars, filter_usable
from wickflow.operators.series import MAX, SUM, Series
from wickflow.operators.serving import PREVIEW_ROWS, SIGNAL_VALUES
from wickflow.operators.skew import (
    KeyProfile,
    fits_broadcast,
    should_split,
    prune_by_keys,
    salted_join,
)
from wickflow.operators.slices import periods_around, filter_to_periods
from wickflow.schemas import BAR_KEY, OHLCV, SIGNAL_KEY
from wickflow.workspace import materialize

DEFAULT_BAR_LIMIT = 120
DEFAULT_SIGNAL_LIMIT = 20

_PAGE_ROWS = 32
_PAGE_KEY = ("symbol", "page")
_AS_OF_KEY = ("symbol", "requested_at")


def _build_timeline(
    df: DataFrame, time_col: str, requests: DataFrame, row_count: int, **series_options
) -> Series:
    """Union data rows and distinct request times into one series per symbol. Requests sort last on ties."""
    request_times = requests.select(*_AS_OF_KEY).dropna().distinct()
    combined = df.withColumn("tick", 2 * F.unix_micros(time_col)).unionByName(
        request_times.withColumn("tick", 2 * F.unix_micros("requested_at") + 1),
        allowMissingColumns=True,
    )
    profile = KeyProfile.measure(combined, ["symbol"], "tick", row_count=row_count)
    return Series.of(combined, ["symbol"], "tick", profile=profile, **series_options)


def _is_data_row() -> Column:
    return F.isnull("requested_at")


def _join_results_to_requests(
    requests: DataFrame, results: DataFrame, how: str, request_count: int
) -> DataFrame:
    """Join each request to the single result for its as-of key, salting hot keys from auto-refreshing pages."""
    profile = KeyProfile.measure(requests, _AS_OF_KEY, row_count=request_count)
    return salted_join(
        requests, results, _AS_OF_KEY, how, spread_by=["request_id"], profile=profile
    )


def _requests_with_positive_limit(
    requests: DataFrame, limit_col: str, default_limit: int
) -> DataFrame:
    """Return the requests whose ``limit`` is positive, using ``default_limit`` for nulls."""
    with_limit = requests.select(
        "request_id",
        *_AS_OF_KEY,
        F.coalesce(limit_col, F.lit(default_limit)).alias("limit"),
    )
    return with_limit.where(F.col("limit") > 0)


def _prune_to_request_ranges(
    df: DataFrame, requests: DataFrame, row_count: int, *, has_versions: bool
) -> tuple[DataFrame, int]:
    """Prune a large table to the symbols and periods the requests need, and return it with its row count."""
    if not should_split(df.sparkSession, row_count):
        return df, row_count
    request_ranges = requests.selectExpr(
        "symbol", "requested_at AS time", "limit AS before", "0 AS after"
    )
    periods = materialize(
        periods_around(df, request_ranges, has_versions=has_versions), "wanted-periods"
    )
    return filter_to_periods(df, periods), periods.agg(F.sum("rows")).first()[0] or 0


def _join_row_ranges(
    numbered: Series, requests: DataFrame, request_count: int
) -> DataFrame:
    """Join each request to the rows whose ``row_no`` is between its ``first_no`` and ``last_no``."""

    def get_page(row_no_col: str) -> Column:
        return floor_divide(F.col(row_no_col), _PAGE_ROWS)

    may_skew = should_split(requests.sparkSession, request_count * _PAGE_ROWS)
    timeline = numbered.frame().drop("tick")
    if may_skew or numbered.profile.is_large:
        timeline = materialize(timeline, "timeline")
    range_ends = timeline.where(~_is_data_row() & (F.col("row_no") > 0)).select(
        *_AS_OF_KEY, F.col("row_no").alias("last_no")
    )
    first_no = F.greatest(F.col("last_no") - F.col("limit") + 1, F.lit(1)).alias(
        "first_no"
    )
    request_pages = (
        _join_results_to_requests(requests, range_ends, "inner", request_count)
        .select("request_id", "symbol", first_no, "last_no")
        .withColumn(
            "page", F.explode(F.sequence(get_page("first_no"), get_page("last_no")))
        )
    )
    paged_rows = timeline.where(_is_data_row()).withColumn("page", get_page("row_no"))
    profile = (
        KeyProfile.measure(request_pages, _PAGE_KEY, work_per_row=_PAGE_ROWS)
        if may_skew
        else KeyProfile()
    )
    joined = salted_join(
        request_pages, paged_rows, _PAGE_KEY, spread_by=["request_id"], profile=profile
    )
    return joined.where(F.col("row_no").between(F.col("first_no"), F.col("last_no")))


def serve_chart_requests(
    requests: DataFrame, history: DataFrame, default_limit: int = DEFAULT_BAR_LIMIT
) -> DataFrame:
    """Return the latest bars as of each request, numbered oldest first, with a preview flag and the latest change."""
    chart_requests = _requests_with_positive_limit(requests, "bar_limit", default_limit)
    request_count = requests.count()
    bars = filter_usable(history).select(*BAR_KEY, "bar_id", *OHLCV)
    bars, row_count = _prune_to_request_ranges(
        bars, chart_requests, history.count(), has_versions=True
    )
    timeline = _build_timeline(
        bars, "bar_time", chart_requests, row_count + request_count, version=["bar_id"]
    )
    counted = timeline.running(
        include_current=False,
        rows_before=(SUM, _is_data_row().cast("long")),
        previous=(MAX, F.when(_is_data_row(), F.struct("tick", "close"))),
    )
    numbered = counted.with_columns(
        row_no=F.coalesce("rows_before", F.lit(0)) + _is_data_row().cast("long"),
        change=F.col("close") - F.col("previous.close"),
    ).keep_columns("requested_at", "row_no", "bar_time", *OHLCV, "change")
    bar_no = (F.col("row_no") - F.col("first_no") + 1).cast("int")
    return _join_row_ranges(numbered, chart_requests, request_count).select(
        "request_id",
        bar_no.alias("bar_no"),
        *BAR_KEY,
        *OHLCV,
        (bar_no <= PREVIEW_ROWS).alias("in_preview"),
        F.when(
            (F.col("row_no") == F.col("last_no")) & (bar_no > 1), F.col("change")
        ).alias("latest_change"),
    )


def serve_signal_requests(
    requests: DataFrame, signals: DataFrame, default_limit: int = DEFAULT_SIGNAL_LIMIT
) -> DataFrame:
    """Return the latest signals as of each request, numbered newest first and by signal type within a bar.

    Only the signal keys are sorted and numbered. Value columns are joined last, for the selected signals only.
    """
    signal_requests = _requests_with_positive_limit(
        requests, "signal_limit", default_limit
    )
    request_count = requests.count()
    # The streaming job scores every version of a bar and distinguishes them by bar_id.
    version_cols = [name for name in signals.columns if name == "bar_id"]
    join_key = [*SIGNAL_KEY, *version_cols]
    tiebreakers = [F.desc("signal_type"), *version_cols]
    signal_keys, row_count = _prune_to_request_ranges(
        signals.select(*join_key), signal_requests, signals.count(), has_versions=False
    )
    timeline = _build_timeline(
        signal_keys,
        "bar_time",
        signal_requests,
        row_count + request_count,
        ties=tiebreakers,
    )
    selected = _join_row_ranges(
        timeline.running(row_no=(SUM, _is_data_row().cast("long"))),
        signal_requests,
        request_count,
    )
    signal_no = (F.col("last_no") - F.col("row_no") + 1).cast("int")
    selected = materialize(
        selected.select("request_id", signal_no.alias("signal_no"), *join_key),
        "wanted-signals",
    )
    if fits_broadcast(selected):
        results = signals.join(F.broadcast(selected), join_key)
    else:
        results = salted_join(
            selected,
            prune_by_keys(signals, selected.select(*BAR_KEY)),
            join_key,
            spread_by=["request_id"],
        )
    return results.select("request_id", "signal_no", "symbol", *SIGNAL_VALUES)


def price_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest bar received as of each request, and that bar's final close after all corrections."""
    request_count = requests.count()
    arrivals = filter_usable(history).select(
        "symbol", "received_at", "bar_time", "bar_id", "close"
    )
    timeline = _build_timeline(
        arrivals,
        "received_at",
        requests,
        history.count() + request_count,
        version=["bar_time", "bar_id"],
    )
    with_latest = timeline.running(
        best=(MAX, F.when(_is_data_row(), F.struct("bar_time", "bar_id", "close")))
    ).frame()
    known_prices = with_latest.where(~_is_data_row() & F.isnotnull("best")).select(
        *_AS_OF_KEY,
        "best.bar_id",
        "best.bar_time",
        F.col("best.close").alias("known_close"),
    )
    if timeline.profile.is_large:
        known_prices = materialize(known_prices, "known-prices")
        history = prune_by_keys(history, known_prices.select(*BAR_KEY))
    final_prices = current_bars(history).select(
        *BAR_KEY, F.col("close").alias("final_close")
    )
    profile = KeyProfile.measure(known_prices, BAR_KEY, row_count=request_count)
    prices = salted_join(
        known_prices, final_prices, BAR_KEY, spread_by=["requested_at"], profile=profile
    )
    results = _join_results_to_requests(requests, prices, "left", request_count)
    return results.select(
        "request_id", *_AS_OF_KEY, "bar_id", "bar_time", "known_close", "final_close"
    )
