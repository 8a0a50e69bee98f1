"""Compare every query expressible in SQL with its DuckDB reference implementation."""

import pytest

from tests.support import (
    assert_rows_equal,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)
from wickflow.operators.skew import MIN_CHUNK_ROWS_SETTING
from wickflow.plans import dashboard, indicators, models, processing, signals, storage
from wickflow.session import session_settings

QUERY_KEYS = {
    dashboard.bars_preview: "symbol bar_no",
    dashboard.comoving_symbol_groups: "symbol",
    dashboard.daily_top_movers: "market bar_date side rank_no",
    dashboard.latest_bars: "symbol bar_no",
    dashboard.list_symbols: "symbol",
    dashboard.prediction_overlay: "symbol bar_time",
    dashboard.price_as_known: "request_id",
    dashboard.serve_chart_requests: "request_id bar_no",
    dashboard.watchlist_correlations: "symbol_a symbol_b",
    indicators.fill_short_gaps: "symbol minute_start",
    indicators.resample_bars: "bucket_size symbol market bucket_start",
    indicators.session_bars: "symbol bar_time",
    indicators.session_vwap: "symbol bar_time",
    indicators.stream_resample_bars: "symbol market bucket_start",
    models.normalised_feature_vectors: "symbol bar_time",
    processing.heavy_message_keys: "topic message_key",
    processing.lost_offset_ranges: "topic topic_partition first_missing",
    signals.anomaly_episodes: "symbol first_time",
    signals.anomaly_signals: "symbol bar_time",
    signals.anomaly_threshold_sweep: "market window_size volume_limit price_limit",
    signals.backtest_signals: "symbol signal_type",
    signals.custom_detector_signals: "symbol bar_time signal_type",
    signals.export_daily_signals: "market symbol bar_date",
    signals.market_breadth: "market minute_start",
    signals.prediction_accuracy: "symbol",
    signals.prediction_signals: "symbol bar_time",
    signals.prediction_window_search: "symbol window_size",
    signals.signal_forward_returns: "market signal_type direction horizon",
    signals.stream_anomaly_alerts: "symbol bar_time",
    signals.top_daily_anomalies: "market bar_date rank_no",
    signals.trend_signals: "symbol bar_time",
    storage.bar_gaps: "symbol last_before",
    storage.clean_backfill_bars: "backfill_id",
    storage.compact_bar_table: "symbol bar_time",
    storage.daily_quality_report: "fetched_date market outcome",
    storage.late_bar_audit: "symbol",
    storage.quarantine_bars: "backfill_id",
    storage.read_archive_range: "symbol bar_time",
    storage.reconcile_backup_feed: "symbol bar_date",
    storage.repair_archive_days: "market bar_date",
    storage.stream_backup_mismatches: "bar_id backfill_id",
    storage.stream_dedupe_bars: "symbol bar_time",
    storage.upsert_backfill_bars: "symbol bar_time",
}


@pytest.mark.parametrize("query", QUERY_KEYS, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    expected = run_sql(data_dir, query.__name__)
    assert result.columns == list(expected[0])
    assert_rows_equal(result, expected, QUERY_KEYS[query])


@pytest.mark.parametrize(
    "query",
    [dashboard.price_as_known, dashboard.watchlist_correlations],
    ids=lambda query: query.__name__,
)
def test_prefiltering_does_not_change_results(spark, odd_dir, query):
    with session_settings(spark, {MIN_CHUNK_ROWS_SETTING: "1"}):
        assert_rows_equal(
            query(spark, odd_dir), run_sql(odd_dir, query.__name__), QUERY_KEYS[query]
        )


def test_latest_signals(spark, data_dir):
    result = dashboard.latest_signals(spark, data_dir).drop("details")
    assert_rows_equal(result, run_sql(data_dir, "newest_signals"), "symbol signal_no")


def test_symbol_page(spark, sample_dir):
    sections = {
        "bar": run_sql(sample_dir, "latest_bars"),
        "signal": run_sql(sample_dir, "newest_signals"),
    }
    page = dashboard.read_symbol_page(spark, sample_dir).drop("details")
    expected = [
        dict.fromkeys(page.columns)
        | row
        | {"section": section, "row_no": row[f"{section}_no"]}
        for section, rows in sections.items()
        for row in rows
        if row["symbol"] == "ZORVUSD"
    ]
    assert len(expected) == 80
    assert_rows_equal(page, expected, "section row_no")


def test_signal_requests(spark, data_dir):
    result = dashboard.serve_signal_requests(spark, data_dir).drop("details")
    assert_rows_equal(
        result, run_sql(data_dir, "requested_signals"), "request_id signal_no"
    )


def test_sparse_requests_prune_large_history(spark, sample_dir, tmp_path):
    history = read_rows(sample_dir, "bar_history")
    timestamped = [row for row in history if row["bar_time"]]
    requests = [
        dict(
            request_id=limit,
            requested_at=row["bar_time"],
            symbol=row["symbol"],
            bar_limit=limit,
            signal_limit=limit,
        )
        for limit, row in zip(
            [1, 2, 30, 59, 60, 61, 120, 250, 500, 2**31 - 1], timestamped[900::1100]
        )
    ]
    data_dir = write_tables(tmp_path, bar_history=history, dashboard_requests=requests)
    with session_settings(spark, {MIN_CHUNK_ROWS_SETTING: "1"}):
        charts = dashboard.serve_chart_requests(spark, data_dir)
        requested_signals = dashboard.serve_signal_requests(spark, data_dir).drop(
            "details"
        )
    assert_rows_equal(
        charts, run_sql(data_dir, "serve_chart_requests"), "request_id bar_no"
    )
    assert_rows_equal(
        requested_signals,
        run_sql(data_dir, "requested_signals"),
        "request_id signal_no",
    )
    timeline = spark.read.parquet(
        *(path for path in charts.inputFiles() if "timeline" in path)
    )
    assert timeline.count() < len(history) / 2


def test_latest_change(spark, data_dir):
    result = dashboard.latest_change(spark, data_dir)
    assert_rows_equal(
        result.drop("close_text", "change_text"),
        run_sql(data_dir, "latest_quotes"),
        "symbol",
    )

    def get_accepted_strings(pattern, value):
        """Return the accepted formatted strings, allowing ties to round either way."""
        return (
            {None}
            if value is None
            else {pattern % (value * factor) for factor in (1 - 1e-14, 1 + 1e-14)}
        )

    for row in collect_rows(result):
        assert row["close_text"] in get_accepted_strings("$%.4f", row["latest_close"])
        assert row["change_text"] in get_accepted_strings("%+.4f", row["close_change"])
