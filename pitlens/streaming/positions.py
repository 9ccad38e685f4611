"""A consumer that starts from the latest offsets and tracks consumed and missing offsets."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    when,
)

from pitlens.operators.relational import union_all
from pitlens.operators.skew import skew_join
from pitlens.sinks.table import TableSpec
from pitlens.sinks.warehouse import Warehouse
from pitlens.streaming.job import Inputs, StreamJob

_PARTITION_FIELDS = {"topic": "string", "partition_no": "int"}

# A Spark bitmap holds 2^15 bit positions.
_BLOCK_BITS = 15

START_OFFSETS = TableSpec(
    "start_offsets",
    _PARTITION_FIELDS | {"start_offset": "bigint"},
    (*_PARTITION_FIELDS,),
)

_READ_OFFSET_BLOCKS = TableSpec(
    "read_offsets",
    _PARTITION_FIELDS
    | dict.fromkeys(["block", "messages", "first_offset", "last_offset"], "bigint"),
    (*_PARTITION_FIELDS, "block"),
)


def get_latest_offsets(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``start_offset`` per topic partition for a consumer first connecting at ``as_of``."""
    last_skipped_offset = F.max(when(col("arrived_at") < lit(as_of), col("msg_offset")))
    start_offset = coalesce(last_skipped_offset + 1, F.min("msg_offset"))
    return messages.groupBy(*_PARTITION_FIELDS).agg(start_offset.alias("start_offset"))


def build_consumer_job(warehouse: Warehouse, start_offsets: DataFrame) -> StreamJob:
    """Build a job that consumes messages starting from ``start_offsets``.

    ``start_offsets`` is persisted on the first run; later runs ignore the argument.

    Consumed offsets are tracked in bitmaps, which counts each offset once using one bit of state per
    message and spreads a hot partition across many keys. Partitions added later are read in full.
    """
    start_offsets_table = warehouse.table(START_OFFSETS, seed=start_offsets)

    def build_plan(inputs: Inputs) -> DataFrame:
        offset = col("msg_offset")
        offset_bitmap = bitmap_construct_agg(pmod(offset, lit(2**_BLOCK_BITS)))
        messages = inputs.table("wire_messages").select(*_PARTITION_FIELDS, offset)
        return (
            skew_join(messages, start_offsets_table.read(), [*_PARTITION_FIELDS])
            .where(col("start_offset").isNull() | (offset >= col("start_offset")))
            .groupBy(*_PARTITION_FIELDS, shiftright(offset, _BLOCK_BITS).alias("block"))
            .agg(
                bitmap_count(offset_bitmap).alias("messages"),
                F.min(offset).alias("first_offset"),
                F.max(offset).alias("last_offset"),
            )
        )

    return StreamJob(
        "consumer", build_plan, warehouse.table(_READ_OFFSET_BLOCKS).upsert, "update"
    )


def get_consumer_positions(warehouse: Warehouse) -> DataFrame:
    """Return the start offset, next offset, and read and missing counts per topic partition."""
    blocks = union_all(
        warehouse.table(START_OFFSETS).read(),
        warehouse.table(_READ_OFFSET_BLOCKS).read(),
    )
    start_offset = coalesce(F.max("start_offset"), F.min("first_offset"))
    next_offset = coalesce(F.max("last_offset") + 1, start_offset)
    messages_read = coalesce(F.sum("messages"), lit(0))
    return blocks.groupBy(*_PARTITION_FIELDS).agg(
        start_offset.alias("start_offset"),
        next_offset.alias("next_offset"),
        messages_read.alias("messages_read"),
        (next_offset - start_offset - messages_read).alias("missing_offsets"),
    )
