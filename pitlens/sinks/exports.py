"""Exports for downstream systems: broker message folders and roster load files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from pitlens.operators.skew import compute_range_boundaries
from pitlens.operators.windows import pane_index
from pitlens.session import TRANSFER_DEFAULTS, defaults_applied
from pitlens.storage import materialize

_MESSAGE_ORDER = ["topic", "msg_key", "event_us", "event_id"]

# Each task sorts about 300 bytes per message. The task count grows beyond the default if needed.
MESSAGES_PER_TASK = 750_000


def iter_publish_batches(messages_df: DataFrame) -> Iterator[DataFrame]:
    """Yield batches of encoded messages in publish order.

    Each batch covers one slide interval of the detector window, so no gaming table advances the
    watermark far enough to close another table's window. Within a batch, each table's messages are
    in a single partition, sorted by event time.
    """
    sorted_df = materialize(
        messages_df.dropna(subset=["msg_value"]).orderBy("event_us", "event_id")
    )
    event_us = col("event_us")
    bounds_df = sorted_df.groupBy(pane_index(event_us).alias("pane")).agg(
        F.min(event_us), F.max(event_us)
    )
    for _, first_us, last_us in bounds_df.orderBy("pane").toLocalIterator():
        batch_df = sorted_df.where(event_us.between(first_us, last_us)).repartition(
            "msg_key"
        )
        yield batch_df.sortWithinPartitions("event_us", "event_id")


def write_topic_folders(
    messages_df: DataFrame, folder: str, like: DataFrame | None = None
) -> DataFrame:
    """Write deduplicated messages to ``status=published/topic=...`` and read the output back.

    Each gaming table's messages are contiguous and sorted by event time. The output is
    range-partitioned rather than hash-partitioned, so a high-volume table spans consecutive files.
    Events that failed to encode go under ``status=refused``. Ordering and deduplication share a
    single shuffle and sort.

    Args:
        like: a DataFrame with the same topics, keys, times and IDs that is cheaper to scan than
            ``messages_df``. Used only to compute the range boundaries.
    """
    status = when(col("msg_value").isNotNull(), "published").otherwise("refused")
    labelled_df = messages_df.withColumn("status", status)
    boundaries = compute_range_boundaries(
        messages_df if like is None else like, _MESSAGE_ORDER, MESSAGES_PER_TASK
    )
    partitioned_df = labelled_df.withColumn(
        "range", boundaries.passed()
    ).repartitionById(boundaries.count + 1, "range")

    sort_cols = ["status", *_MESSAGE_ORDER]
    dedup_window = Window.partitionBy(
        *sort_cols, *partitioned_df.drop(*sort_cols).columns
    ).orderBy(lit(0))
    deduped_df = partitioned_df.withColumn(
        "nth", row_number().over(dedup_window)
    ).where("nth = 1")
    with defaults_applied(messages_df.sparkSession, TRANSFER_DEFAULTS):
        sorted_df = deduped_df.select(labelled_df.columns).sortWithinPartitions(
            *sort_cols
        )
        # Use zstd: messages are largely hexadecimal IDs, which Snappy cannot compress.
        sorted_df.write.partitionBy("status", "topic").parquet(
            folder, compression="zstd"
        )
    written_df = messages_df.sparkSession.read.schema(labelled_df.schema).parquet(
        folder
    )
    return written_df.select(messages_df.columns)


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write ``line_text`` as UTF-8 text files with LF line endings and no header."""
    lines_df.select("line_text").write.option("lineSep", "\n").text(folder)
