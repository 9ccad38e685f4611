"""Streaming jobs that write each event once, as a feed entry or as a full archive record.

Events are deduplicated against the target table instead of streaming state. This catches duplicates
however late they arrive and avoids state growth.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from pitlens.functions.time import FULL_DATETIME_RANGE, event_time
from pitlens.operators import wire
from pitlens.operators.feed import FEED_FIELDS, HIGH_VOLUME_TYPES, render_feed
from pitlens.schemas import EVENT_FIELDS, TABLE_TOPICS
from pitlens.sinks.specs import EVENT_ARCHIVES, GAME_EVENTS, QUARANTINE
from pitlens.sinks.warehouse import Warehouse
from pitlens.sources.broker import WireSource
from pitlens.storage import materialize
from pitlens.streaming.job import StreamJob


def build_feed_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that populates the feed table from the four event streams."""
    feed_table = warehouse.table(GAME_EVENTS)
    return StreamJob(
        "game_feed",
        lambda inputs: render_feed(inputs.events()),
        lambda batch_df: feed_table.insert_new(batch_df.distinct()),
    )


def build_broker_feed_job(broker: WireSource, warehouse: Warehouse) -> StreamJob:
    """Build a job that decodes raw broker messages into the feed table."""
    feed_table = warehouse.table(GAME_EVENTS)

    def write_events(events: DataFrame) -> None:
        feed_table.insert_new(render_feed(wire.deduplicate_by_arrival(events)))

    event_filter = ~col("event_type").isin(*HIGH_VOLUME_TYPES)
    return _build_decoding_job(
        "wire_feed", broker, warehouse, FEED_FIELDS, event_filter, write_events
    )


def build_broker_archive_job(broker: WireSource, warehouse: Warehouse) -> StreamJob:
    """Build a job that decodes raw broker messages into the four event tables for batch jobs."""
    archives = {
        TABLE_TOPICS[name]: warehouse.table(spec)
        for name, spec in EVENT_ARCHIVES.items()
    }

    def write_events(events: DataFrame) -> None:
        for topic, archive in archives.items():
            topic_events = wire.deduplicate_by_arrival(
                events.where(wire.topic_for_event_type() == topic)
            )
            archive.insert_new(topic_events.withColumn("event_time", event_time()))

    return _build_decoding_job(
        "wire_archive", broker, warehouse, EVENT_FIELDS, lit(True), write_events
    )


def _build_decoding_job(
    name: str,
    broker: WireSource,
    warehouse: Warehouse,
    fields: Iterable[str],
    event_filter: Column,
    write_events: Callable[[DataFrame], None],
) -> StreamJob:
    """Build a job that decodes all topics, quarantines invalid messages and writes matching events.

    The schema registry is reloaded for each micro-batch, so a new schema version needs no restart.
    """
    quarantine = warehouse.table(QUARANTINE)
    has_valid_timestamp = FULL_DATETIME_RANGE.contains_micros(col("event_us"))
    is_invalid_event = (
        col("event_id").isNull() | col("event_type").isNull() | ~has_valid_timestamp
    )
    reason = coalesce("reason", when(is_invalid_event, "not_an_event"))
    error_columns = {
        "reason": reason,
        "msg_value": when(reason.isNotNull(), col("msg_value")),
    }

    def write_batch(messages: DataFrame) -> None:
        decoded = wire.decode_messages(
            messages, broker.registry(), fields, keep_bytes=True
        )
        filtered = materialize(
            decoded.where(reason.isNotNull() | event_filter).withColumns(error_columns)
        )
        quarantine.insert_new(wire.get_failed_messages(filtered))
        write_events(wire.filter_decoded_events(filtered))

    return StreamJob(name, lambda inputs: inputs.table("wire_messages"), write_batch)
