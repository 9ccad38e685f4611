"""Command-line interface: ``python -m pitlens.llm JOB --data FOLDER --save FOLDER``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pitlens.llm import jobs
from pitlens.session import build_session
from pitlens.storage import scratch_scope

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.quality_scores,
    jobs.quality_verdicts,
    jobs.near_duplicate_groups,
    jobs.texts_without_repeats,
    jobs.benchmark_leaks,
    jobs.file_licenses,
    jobs.document_tokens,
    jobs.document_shards,
)


def add_common_flags(parser: argparse.ArgumentParser) -> None:
    """Add the flags that ``run_and_save`` expects."""
    parser.add_argument("--data", required=True, help="the corpus folder")
    parser.add_argument(
        "--save", required=True, help="a new Parquet folder for the result"
    )
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each optional job parameter."""
    parser = argparse.ArgumentParser(
        "pitlens.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        add_common_flags(subparser)
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
            default = parameter.default
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, default=default
            )
    return parser


def run_and_save(
    job: Callable[..., DataFrame],
    data: str,
    save: str,
    master: str | None,
    **job_kwargs: object,
) -> None:
    """Run a job on a corpus directory, write its result and clean up its scratch tables."""
    spark = build_session(f"pitlens {job.__name__}", master)
    with scratch_scope():
        job(spark, data, **job_kwargs).write.parquet(save)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    run_and_save(**vars(build_parser().parse_args(argv)))
