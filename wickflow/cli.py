"""Command-line interface with one subcommand per job. Options map to the job's keyword arguments."""

import argparse
import datetime as dt
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wickflow.jobs import (
    bar_table,
    cleaning,
    dashboard,
    rebuild,
    signal_table,
    training,
)
from wickflow.operators.messages import TopicNames
from wickflow.plans.catalog import all_queries
from wickflow.session import create_cluster_session, create_local_session
from wickflow.sources.tables import open_table
from wickflow.streaming import (
    chain,
    consumers,
    ingest,
    monitors,
    process,
    scoring,
    shaping,
)
from wickflow.streaming.runs import StreamRun


def query(spark: SparkSession, *, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return all_queries()[name](spark, data_dir)


JOBS = (
    chain.run_chain,
    ingest.ingest_feeds,
    ingest.track_open_candles,
    process.process_raw,
    process.publish_clean,
    process.archive_bars,
    process.upsert_bars,
    scoring.score_signals,
    scoring.alert_on_anomalies,
    scoring.add_indicators,
    scoring.forecast_next_close,
    shaping.dedupe_bars,
    shaping.build_candles,
    consumers.publish_live_prices,
    monitors.count_markets,
    monitors.track_feed_sessions,
    monitors.alert_on_mismatches,
    rebuild.rebuild,
    cleaning.clean_backfill,
    cleaning.split_backfill,
    cleaning.quarantine_frames,
    cleaning.publish_backfill,
    bar_table.compact_history,
    bar_table.load_current_bars,
    bar_table.merge_backfill,
    bar_table.compact_table,
    bar_table.archive_history,
    bar_table.repair_archive,
    bar_table.dedupe_archive,
    bar_table.read_archive,
    signal_table.backfill_signals,
    signal_table.repair_signals,
    signal_table.add_sentiment,
    signal_table.export_signals,
    dashboard.serve_charts,
    dashboard.serve_signals,
    dashboard.read_page,
    training.train_anomaly_risk,
    training.score_anomaly_risk,
    training.train_fraud_score,
    training.score_fraud,
    training.train_sequence_model,
    training.forecast_sequences,
    query,
)


def _instant(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.timezone.utc)


def _assignment(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_ARG_OPTIONS = dict(type=_assignment, action="append", default=[])
# Arguments of other types, such as detectors, can only be passed through the Python API.
_OPTION_TYPES = {
    str: str,
    str | None: str,
    int: int,
    dt.date: dt.date.fromisoformat,
    dt.datetime: _instant,
}


def _format_query_list() -> str:
    descriptions = (
        f"  {name:28}{inspect.getdoc(query_fn)}"
        for name, query_fn in sorted(all_queries().items())
    )
    return "\n".join(["queries:", *descriptions])


def _add_job_parser(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    parser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
        epilog=_format_query_list() if job is query else None,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(job=job)
    signature = inspect.signature(job)
    for name, param in signature.parameters.items():
        flag = "--" + name.replace("_", "-")
        param_type = param.annotation
        required = param.default is param.empty
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif job is query and name == "name":
            parser.add_argument(
                name,
                choices=sorted(all_queries()),
                metavar="NAME",
                help="one of the queries below",
            )
        elif param_type in _OPTION_TYPES:
            parser.add_argument(
                flag,
                type=_OPTION_TYPES[param_type],
                required=required,
                default=argparse.SUPPRESS,
            )
    if "run" in signature.parameters:
        parser.add_argument(
            "--home",
            required=True,
            help="shared folder for the checkpoint and side outputs",
        )
        parser.add_argument(
            "--every-seconds", type=float, help="keep running, with a batch this often"
        )
        parser.add_argument(
            "--batch-limit", type=int, help="most files or Kafka offsets in one batch"
        )
    if signature.parameters.keys() & {"run", "topics"}:
        roles = ", ".join(vars(TopicNames()))
        parser.add_argument(
            "--topic",
            **_KEY_VALUE_ARG_OPTIONS,
            metavar="ROLE=NAME",
            help=f"rename a topic: {roles}",
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="store the result as a new table instead of showing its first rows",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="wickflow", description="Stock and crypto price bars on Apache Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of through spark-submit",
    )
    parser.add_argument(
        "--conf",
        **_KEY_VALUE_ARG_OPTIONS,
        metavar="NAME=VALUE",
        help="a setting of the Spark session",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_job_parser(subparsers, job)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments, then write or print its result."""
    options = {
        name: value
        for name, value in vars(args).items()
        if name not in ("local", "conf")
    }
    job = options.pop("job")
    output = options.pop("output", None)
    if "topic" in options:
        options["topics"] = TopicNames(**dict(options.pop("topic")))
    if "home" in options:
        options["run"] = StreamRun(
            *map(options.pop, ("home", "every_seconds", "batch_limit", "topics"))
        )
    result = job(spark, **options)
    if output:
        open_table(spark, output).create(result)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(dict(result))


def _stop_streams_on_signal(spark: SparkSession) -> None:
    """Register SIGINT and SIGTERM handlers that gracefully stop active streaming queries."""

    def stop_active_queries() -> None:
        for active_query in spark.streams.active:
            active_query.stop()

    # The main thread's JVM connection is blocked waiting for the query, so stop it from another thread.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(
            signum, lambda *_: threading.Thread(target=stop_active_queries).start()
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. The process exits with a non-zero status if the job fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wickflow").setLevel(logging.INFO)
    settings = dict(args.conf)
    with (
        create_local_session(args.local, settings=settings)
        if args.local
        else create_cluster_session(settings)
    ) as spark:
        if getattr(args, "every_seconds", None) is not None:
            _stop_streams_on_signal(spark)
        run_job(spark, args)
