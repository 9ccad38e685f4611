"""Readers for the tables in a corpus directory."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the fixed 25% holdout excluded from classifier training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


@dataclass(frozen=True)
class Corpus:
    """A directory with one ``<table>.parquet`` per table, on any file system Spark supports."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: ``doc_id`` and ``quality`` (1 = good, 0 = poor)."""
        return self._read("labels").select("doc_id", "quality")

    @property
    def trusted_ids(self) -> DataFrame:
        """The ``doc_id`` of each document labelled good."""
        return self.labels.where(col("quality") == 1).select("doc_id")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """The web pages table: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    @property
    def files(self) -> DataFrame:
        """Documents sourced from directory trees: ``doc_id``, ``path`` and ``text``."""
        return self._read("files")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
