"""Tests for the CLI, scratch storage, empty inputs and the physical plans of the main queries."""

import sys
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)
from wickflow import cli
from wickflow.operators import serving, signals
from wickflow.operators.bars import current_bars
from wickflow.plans import models, processing
from wickflow.plans.catalog import all_queries
from wickflow.schemas import SIGNAL_TABLE
from wickflow.sources.archive import Archive
from wickflow.sources.export import summarize_export, read_export
from wickflow.sources.files import Folder
from wickflow.sources.inputs import get_input_path, read_input
from wickflow.sources.tables import open_table
from wickflow.sources.topics import FolderTopics
from wickflow.workspace import Scratch, materialize, get_checkpoint_dir


def run_command(spark, command_line):
    cli.run_job(spark, cli.build_parser().parse_args(command_line.split()))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cli_writes_query_output(spark, odd_dir, tmp_path):
    run_command(
        spark, f"query list_symbols --data-dir {odd_dir} --output {tmp_path}/symbols"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/symbols"),
        run_sql(odd_dir, "list_symbols"),
        "symbol",
    )


def test_cli_chains_jobs(spark, odd_dir, tmp_path, capsys):
    raw_path = get_input_path(odd_dir, "raw_messages")
    run_command(
        spark,
        f"process-raw --source {raw_path} --target {tmp_path}/bars --clean-topics {tmp_path}/clean --home {tmp_path}/home",
    )
    run_command(
        spark,
        f"archive-history --source table:{tmp_path}/bars --target {tmp_path}/archive",
    )
    run_command(
        spark,
        f"read-archive --source {tmp_path}/archive --market crypto --first-day 2025-11-02 --last-day 2025-11-02",
    )
    assert "HOTUSD" in capsys.readouterr().out


def test_cli_exports_signal_table(spark, odd_dir, tmp_path):
    run_command(
        spark,
        f"backfill-signals --source {get_input_path(odd_dir, 'bar_history')} --target {tmp_path}/signals",
    )
    run_command(
        spark, f"export-signals --source {tmp_path}/signals --target {tmp_path}/export"
    )
    summary = summarize_export(read_export(spark, f"{tmp_path}/export"))
    assert_rows_equal(
        summary, run_sql(odd_dir, "export_daily_signals"), "market symbol bar_date"
    )


def test_cli_repairs_archive(spark, odd_dir, tmp_path):
    partial_dir = write_tables(
        tmp_path, bar_history=read_rows(odd_dir, "bar_history")[:900]
    )
    run_command(
        spark,
        f"archive-history --source {get_input_path(partial_dir, 'bar_history')} --target {tmp_path}/archive",
    )
    run_command(
        spark,
        f"repair-archive --source {get_input_path(odd_dir, 'bar_history')} --target {tmp_path}/archive",
    )
    archived = Archive(spark, f"{tmp_path}/archive").read().drop("year", "month", "day")
    assert_rows_equal(archived, run_sql(odd_dir, "current_bars"), "symbol bar_time")


def test_saved_model_scores_later_bars_without_reviews(spark, odd_dir, tmp_path):
    common_args = (
        f"--source {get_input_path(odd_dir, 'bar_history')} --model {tmp_path}/model"
    )
    run_command(
        spark,
        f"train-fraud-score {common_args} --reviews {get_input_path(odd_dir, 'bar_reviews')} --until 2026-02-01",
    )
    run_command(
        spark,
        f"score-fraud {common_args} --since 2026-02-01T01:00:00+01:00 --output {tmp_path}/scores",
    )
    scores = spark.read.parquet(f"{tmp_path}/scores").drop("is_fraud")
    assert_rows_equal(
        scores, models.fraud_score_model(spark, odd_dir), "symbol bar_time"
    )


def test_cli_uses_custom_text_model(spark, odd_dir, tmp_path, monkeypatch):
    # Stub model with a synthetic response.
    model = SimpleNamespace(
        __spec__=None, ask=lambda prompts: ["Bearish, 0.25"] * len(prompts)
    )
    monkeypatch.setitem(sys.modules, "made_up", model)
    source = get_input_path(odd_dir, "bar_history")
    run_command(
        spark,
        f"add-sentiment --source {source} --target {tmp_path}/signals --text-model made_up:ask",
    )
    sentiments = (
        open_table(spark, f"{tmp_path}/signals")
        .read(SIGNAL_TABLE)
        .select("direction", "confidence")
    )
    assert set(sentiments.collect()) == {("BEARISH", 0.25)}


def test_cli_overrides_topic_names(spark, odd_dir, tmp_path):
    path_args = f"--source {get_input_path(odd_dir, 'raw_messages')} --target {tmp_path}/clean --home {tmp_path}/home"
    run_command(
        spark,
        f"publish-clean {path_args} --topic clean_stock=equities --topic fallback=other",
    )
    topics = FolderTopics(spark, f"{tmp_path}/clean").read().select("topic").distinct()
    assert {row.topic for row in topics.collect()} == {
        "equities",
        "clean.crypto",
        "other",
    }


def test_scratch_deletes_only_its_own_tables(spark):
    external = materialize(spark.range(1), "test")
    with Scratch() as scratch:
        temporary = scratch.table(spark.range(2), "test")
        retained = scratch.keep(scratch.table(spark.range(3), "test"))
        scratch.free(external)
    assert [
        Folder(spark, table.inputFiles()[0]).exists()
        for table in (external, temporary, retained)
    ] == [True, False, True]


def test_market_counts_are_printed_without_target(spark, odd_dir, tmp_path, capsys):
    run_command(
        spark,
        f"count-markets --source {get_input_path(odd_dir, 'raw_messages')} --home {tmp_path}",
    )
    assert "|crypto" in capsys.readouterr().out


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize(
    "name", sorted(all_queries().keys() - {"ingest_watched_feeds"})
)
def test_queries_handle_empty_tables(spark, tmp_path, name):
    total_only_rows = [dict(grain="total", topic=None, market=None, bar_count=0)]
    assert collect_rows(all_queries()[name](spark, write_tables(tmp_path))) == (
        total_only_rows if name == "routing_counts" else []
    )


def test_all_detectors_share_one_shuffle_and_sort(spark, sample_dir, routes, plan_of):
    history = materialize(
        current_bars(read_input(spark, sample_dir, "bar_history")), "bars"
    )
    plan = plan_of(signals.all_signals(history))
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)
    assert "Python" not in plan and "Arrow" not in plan


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, plan_of):
    plan = plan_of(processing.routing_counts(spark, sample_dir))
    typed_parses = plan.count("from_json(StructField")
    token_parses = plan.count("from_json(ArrayType")
    assert (typed_parses, token_parses) == (1, 1)


def test_single_symbol_chart_pushes_down_filter_and_limit(spark, sample_dir, plan_of):
    chart = serving.latest_bars(
        read_input(spark, sample_dir, "bar_history").where(F.col("symbol") == "ZORVUSD")
    )
    pre_shuffle_plan = plan_of(chart).split("Exchange")[-1]
    assert (
        "Partial" in pre_shuffle_plan
        and "EqualTo(" in pre_shuffle_plan.split("PushedFilters")[1]
    )
    assert "vwap" not in pre_shuffle_plan
