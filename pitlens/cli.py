"""Command-line interface that exposes each job in ``pitlens.plans`` as a subcommand."""

import argparse
import inspect
import logging
import os
import signal
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pitlens.functions.time import DAY, TimeRange
from pitlens.models.classifiers import MAX_ROLES
from pitlens.plans import (
    broker,
    cards,
    casework,
    dashboard,
    detection,
    feed,
    games,
    learning,
    monitoring,
    players,
    roster,
    teams,
)
from pitlens.rules import ALLOWED_LATENESS, DETECTOR_RULES
from pitlens.session import build_session
from pitlens.sinks.database import Database
from pitlens.sinks.warehouse import Warehouse
from pitlens.sources.broker import KafkaBroker
from pitlens.storage import scratch_scope
from pitlens.streaming.job import Mode, StreamOptions

Job = Callable[..., DataFrame]

_PLAN_MODULES = [
    detection,
    feed,
    teams,
    dashboard,
    broker,
    roster,
    cards,
    games,
    players,
    casework,
    monitoring,
    learning,
]

# Credentials come from the environment, which keeps them out of process listings.
_JDBC_ENV_VARS = {"user": "PITLENS_JDBC_USER", "password": "PITLENS_JDBC_PASSWORD"}


def discover_jobs() -> dict[str, Job]:
    """Return the public plan functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _rule(text: str) -> tuple[str, float]:
    (name, value), defaults = _setting(text), asdict(DETECTOR_RULES)
    if name not in defaults:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(defaults)}")
    return name, type(defaults[name])(value)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and flags derived from the job's signature."""
    parser = argparse.ArgumentParser(
        "pitlens", description="Blackjack surveillance jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_flags(subparser, set(inspect.signature(job).parameters))
    return parser


def _add_flags(parser: argparse.ArgumentParser, parameters: set[str]) -> None:
    add, now = parser.add_argument, datetime.now(UTC)
    time_opts = {"type": _instant, "metavar": "TIME"}
    kv_opts = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    add("--data", required=True, help="the folder with the input tables")
    add("--master", help="the Spark master; by default spark-submit decides")
    add("--conf", **kv_opts, help="a Spark setting")
    add(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    if "output" in parameters:
        add("--output", required=True, help="the warehouse folder; reuse it to resume")
        add(
            "--jdbc-url",
            help="a PostgreSQL database that mirrors the dashboard's tables",
        )
    if "options" in parameters:
        add("--mode", choices=[mode.value for mode in Mode], default=Mode.BACKLOG.value)
        add(
            "--lateness",
            type=float,
            default=ALLOWED_LATENESS.total_seconds(),
            metavar="SECONDS",
        )
        add(
            "--files-per-batch",
            type=int,
            help="the most input files in one micro-batch",
        )
    if "rules" in parameters:
        add("--rule", **kv_opts | {"type": _rule}, help="a detector threshold")
    if "as_of" in parameters:
        add(
            "--as-of",
            **time_opts,
            default=now,
            help="ISO 8601, UTC unless stated; by default now",
        )
    if "first_start" in parameters:
        add(
            "--first-start",
            **time_opts,
            default=now,
            help="when the consumer first connects",
        )
    if "during" in parameters:
        add("--from", dest="start", **time_opts, help="by default a day before --to")
        add(
            "--to",
            dest="end",
            **time_opts,
            help="by default now, or open for a live job",
        )
    if "table_id" in parameters:
        add("--table-id", required=True, help="the gaming table")
    if "max_roles" in parameters:
        add(
            "--max-roles",
            type=int,
            default=MAX_ROLES,
            help="the most roles in a sound roster",
        )
    if "load_file" in parameters:
        add(
            "--load-file",
            help="a tab-separated file to load instead of the roster_lines table",
        )
    if "broker" in parameters:
        add(
            "--kafka",
            nargs=2,
            metavar=("SERVERS", "REGISTRY_URL"),
            help="a live broker",
        )
        add("--kafka-option", **kv_opts, help="an option of Spark's Kafka connector")
        add("--topic", **kv_opts, help="the broker's own name for a topic")


def _build_job_arguments(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    passthrough = ("as_of", "first_start", "table_id", "max_roles", "load_file")
    job_kwargs = {name: getattr(args, name) for name in passthrough if name in args}
    if "output" in args:
        credentials = {
            key: os.environ[name]
            for key, name in _JDBC_ENV_VARS.items()
            if name in os.environ
        }
        database = (
            Database(spark, args.jdbc_url, credentials) if args.jdbc_url else None
        )
        job_kwargs["output"] = replace(
            Warehouse.at(spark, args.output), database=database
        )
    if "mode" in args:
        lateness = timedelta(seconds=args.lateness)
        job_kwargs["options"] = StreamOptions(
            Mode(args.mode), lateness, args.files_per_batch
        )
    if "rule" in args:
        job_kwargs["rules"] = replace(DETECTOR_RULES, **dict(args.rule))
    if "end" in args:
        end = args.end or datetime.now(UTC)
        is_live = getattr(args, "mode", None) == Mode.LIVE.value
        job_kwargs["during"] = TimeRange(
            args.start or end - DAY, args.end if is_live else end
        )
    if getattr(args, "kafka", None):
        topics = dict(args.topic)
        options = dict(args.kafka_option)
        job_kwargs["broker"] = KafkaBroker(spark, *args.kafka, topics, options)
    return job_kwargs


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments, and print or save its result."""
    with scratch_scope():
        result_df = args.job(spark, args.data, **_build_job_arguments(spark, args))
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.show, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job in its own SparkSession."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pitlens").setLevel(logging.INFO)
    spark = build_session(f"pitlens {args.job.__name__}", args.master, dict(args.conf))
    # Raise KeyboardInterrupt on both signals so that live jobs flush pending output and exit.
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, signal.default_int_handler)
    try:
        run(spark, args)
    finally:
        spark.stop()
