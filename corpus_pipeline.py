"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Every stage takes a SparkSession, the output of the previous stage, and the corpus directory.
All but the last preserve the input schema. Null, empty and duplicate rows are handled as
documented by each stage's operator, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pitlens.llm.cli import add_common_flags, run_and_save
from pitlens.llm.corpus import Corpus
from pitlens.llm.decontamination import drop_contaminated, split_benchmark_items
from pitlens.llm.near_dedup import drop_near_duplicates
from pitlens.llm.quality_rules import fit_log_ratios, filter_by_quality
from pitlens.llm.substring_dedup import deduplicate_substrings
from pitlens.llm.tokenization import encode, load_vocabulary
from pitlens.storage import materialize_with_cleanup


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or dissimilar to those labelled good."""
    return filter_by_quality(
        docs, fit_log_ratios(docs, Corpus(spark, sf_dir).trusted_ids)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings after their first occurrence and recompute ``n_chars``."""
    return deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(
        docs, split_benchmark_items(Corpus(spark, sf_dir).benchmark)
    )


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, verifying that they decode back to the original."""
    return encode(docs, load_vocabulary(), verify=True).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a corpus directory.

    Each stage's output is written as Parquet to shared storage and read back by the next stage. It
    is deleted once the next output is written, so at most two copies of the corpus exist.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return Corpus(spark, sf_dir).documents
        *upstream, (_, stage) = stages
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and save its result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    add_common_flags(parser)
    run_and_save(run, **vars(parser.parse_args(argv)))


if __name__ == "__main__":
    main()
