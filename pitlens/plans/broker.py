"""Jobs that consume or produce broker messages."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from pitlens.operators import wire
from pitlens.operators.relational import union_all
from pitlens.operators.skew import deduplicate_hot_key_rows
from pitlens.plans.defaults import AS_OF
from pitlens.rules import DETECTOR_RULES, DetectorRules
from pitlens.schemas import EVENT_FIELDS, MESSAGE_KEY
from pitlens.sinks.exports import iter_publish_batches, write_topic_folders
from pitlens.sinks.specs import EVENT_ARCHIVES, GAME_EVENTS, QUARANTINE
from pitlens.sinks.warehouse import Output, Warehouse
from pitlens.sources.broker import KafkaBroker, RecordedBroker
from pitlens.sources.catalog import Catalog
from pitlens.streaming import positions
from pitlens.streaming.feed import build_broker_archive_job, build_broker_feed_job
from pitlens.streaming.job import BACKLOG, StreamOptions
from pitlens.streaming.mirror import TopicMirror
from pitlens.streaming.runner import StreamRunner
from pitlens.streaming.service import SurveillanceService


def wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages of every event type and schema version into one typed table."""
    catalog = Catalog(spark, data_dir)
    messages = (
        catalog.read("wire_messages").select(*MESSAGE_KEY, "msg_value").distinct()
    )
    return wire.filter_decoded_events(
        wire.decode_messages(messages, catalog.read("wire_schemas"))
    )


def wire_rejects(
    spark: SparkSession, data_dir: str, *, output: Output = None
) -> DataFrame:
    """Quarantine messages that cannot be decoded and return them with the failure reason."""
    catalog = Catalog(spark, data_dir)
    quarantine = Warehouse.at(spark, output).table(QUARANTINE)
    decoded = wire.decode_messages(
        catalog.read("wire_messages"), catalog.read("wire_schemas"), []
    )
    quarantine.insert_new(wire.get_failed_messages(decoded))
    value_bytes = coalesce(length("msg_value"), lit(0)).alias("value_bytes")
    return quarantine.read().select(*MESSAGE_KEY, "reason", "schema_id", value_bytes)


def wire_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
) -> DataFrame:
    """Stream framed messages into the game feed, quarantining invalid ones without failing."""
    broker = RecordedBroker(Catalog(spark, data_dir))
    warehouse = Warehouse.at(spark, output)
    StreamRunner(broker, warehouse, options).run(
        build_broker_feed_job(broker, warehouse)
    )
    return warehouse.table(GAME_EVENTS).read()


def wire_archive_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    broker: KafkaBroker | None = None,
) -> DataFrame:
    """Archive messages to the four event tables so batch jobs can run on live data.

    Without a ``broker``, reads the recorded messages in ``data_dir``. Returns all archived events.
    """
    source = broker or RecordedBroker(Catalog(spark, data_dir))
    warehouse = Warehouse.at(spark, output)
    StreamRunner(source, warehouse, options).run(
        build_broker_archive_job(source, warehouse)
    )
    archived = union_all(
        *(warehouse.table(spec).read() for spec in EVENT_ARCHIVES.values())
    )
    return archived.select(*EVENT_FIELDS, "arrived_at")


def wire_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    first_start: datetime = AS_OF - timedelta(hours=3),
) -> DataFrame:
    """Start a consumer at the latest offsets and report messages read and missing offsets."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    start_offsets = positions.get_latest_offsets(
        catalog.read("wire_messages"), first_start
    )
    StreamRunner(catalog, warehouse, options).run(
        positions.build_consumer_job(warehouse, start_offsets)
    )
    return positions.get_consumer_positions(warehouse)


def event_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    broker: KafkaBroker | None = None,
) -> DataFrame:
    """Encode stored events as messages and write them to one directory per topic.

    With a ``broker``, also publishes the messages, using the schemas and ids from its registry.
    """
    catalog = Catalog(spark, data_dir)
    registry = (broker or RecordedBroker(catalog)).registry()
    events = deduplicate_hot_key_rows(catalog.events.drop("arrived_at"), ["event_id"])
    messages = wire.encode_events(events, registry)
    outbox = Warehouse.at(spark, output).export_folder("outbox")
    written = write_topic_folders(
        messages, outbox, like=events.select(*wire.routing_columns())
    )
    if broker:
        for batch in iter_publish_batches(written):
            broker.publish(batch)
    return written.drop("event_us")


def wire_mirror_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    broker: KafkaBroker | None = None,
) -> DataFrame:
    """Mirror the recorded topics, remapping schema ids to the destination's registry.

    Writes to one directory per topic in the warehouse, and to the ``broker`` if provided.
    """
    source = RecordedBroker(Catalog(spark, data_dir))
    warehouse = Warehouse.at(spark, output)
    mirror = TopicMirror(source, warehouse, broker)
    StreamRunner(source, warehouse, options).run(mirror.job())
    return mirror.published().drop("arrived_at")


def live_broker_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    options: StreamOptions = BACKLOG,
    broker: KafkaBroker | None = None,
    rules: DetectorRules = DETECTOR_RULES,
) -> DataFrame:
    """Run the detector, feed and team jobs on broker messages, writing to the dashboard tables.

    In live mode, with a ``broker`` and a database-backed warehouse, this is the production
    service. Without a broker, replays the recorded messages in ``data_dir``. On termination,
    returns the tables' row counts by kind.
    """
    catalog = Catalog(spark, data_dir)
    source = broker or RecordedBroker(catalog)
    service = SurveillanceService(
        source, catalog, Warehouse.at(spark, output), options, rules
    )
    service.run()
    return service.inventory()
