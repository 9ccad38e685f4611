"""Streaming sources for framed broker messages, read from Kafka or replayed from files."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pitlens.operators.wire import decode_messages, filter_decoded_events
from pitlens.schemas import (
    EVENT_FIELDS,
    EVENT_TABLES,
    TABLE_TOPICS,
    WIRE_SCHEMAS,
    to_ddl,
)
from pitlens.sources.catalog import Catalog

# Kafka client settings: consumers use long timeouts; producers batch and wait for all replica acks.
CONSUMER_OPTIONS = {
    "kafka.request.timeout.ms": "60000",
    "kafka.session.timeout.ms": "45000",
    "kafka.heartbeat.interval.ms": "3000",
}
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.linger.ms": "10",
    "kafka.compression.type": "snappy",
}

# Maps producer field names to event table column names where they differ.
FIELD_NAMES = {
    "timestamp": "event_us",
    "result": "hand_result",
    "action": "player_action",
}


class WireSource(ABC):
    """Base class for streaming sources that decode messages into event tables usable by any job."""

    repeats_offsets: ClassVar[bool] = False

    @abstractmethod
    def messages(self, topics: Sequence[str], files_per_batch: int | None) -> DataFrame:
        """Return the raw messages from ``topics`` as a single streaming DataFrame."""

    @abstractmethod
    def registry(self) -> DataFrame:
        """Return the currently registered schemas."""

    def registry_state(self) -> object:
        """Return a registry fingerprint that changes whenever a schema is registered."""
        return self.registry().coalesce(1).agg(count("*"), F.sum("schema_id")).first()

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        if table == "wire_messages":
            return self.messages(list(TABLE_TOPICS.values()), files_per_batch)
        messages_df = self.messages([TABLE_TOPICS[table]], files_per_batch).drop(
            "msg_key"
        )
        fields = [name for name in EVENT_TABLES[table] if name in EVENT_FIELDS]
        return filter_decoded_events(
            decode_messages(messages_df, self.registry(), fields)
        )


@dataclass(frozen=True)
class RecordedBroker(WireSource):
    """A source that replays the messages and schemas stored in a data folder."""

    catalog: Catalog
    repeats_offsets: ClassVar[bool] = True

    def messages(self, topics: Sequence[str], files_per_batch: int | None) -> DataFrame:
        messages_df = self.catalog.stream("wire_messages", files_per_batch)
        reads_all_topics = set(topics) == set(TABLE_TOPICS.values())
        return (
            messages_df
            if reads_all_topics
            else messages_df.where(col("topic").isin(*topics))
        )

    def registry(self) -> DataFrame:
        return self.catalog.read("wire_schemas")


@dataclass(frozen=True)
class KafkaBroker(WireSource):
    """A Kafka cluster and its schema registry. Requires the ``spark-sql-kafka`` package.

    Attributes:
        topic_names: overrides that map default topic names to the names used on the cluster.
        options: additional options for Spark's Kafka connector, such as ``maxOffsetsPerTrigger``.
        connector: the Spark data source format used to connect to the cluster.
    """

    spark: SparkSession
    servers: str
    registry_url: str
    topic_names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def consumer_options(self, topics: Sequence[str]) -> dict[str, str]:
        """Build the Kafka source options. Jobs without a checkpoint start at the latest offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(
                self.topic_names.get(topic, topic) for topic in topics
            ),
            "startingOffsets": "latest",
            "groupIdPrefix": "pitlens",
            **CONSUMER_OPTIONS,
            **self.options,
        }

    def messages(self, topics: Sequence[str], files_per_batch: int | None) -> DataFrame:
        reader = self.spark.readStream.format(self.connector)
        return _from_kafka_records(
            reader.options(**self.consumer_options(topics)).load()
        )

    def registry(self) -> DataFrame:
        entries = self._ask_registry("schemas")
        # Deduplicate by ID, since a schema can be registered under multiple subjects.
        avro_by_id = {
            entry["id"]: entry
            for entry in entries
            if entry.get("schemaType", "AVRO") == "AVRO"
        }
        rows = [
            (schema_id, entry["subject"], entry["version"], schema_text)
            for schema_id, entry in avro_by_id.items()
            if (schema_text := _rename_schema_fields(entry["schema"]))
        ]
        return self.spark.createDataFrame(rows, to_ddl(WIRE_SCHEMAS))

    def registry_state(self) -> object:
        return {entry["id"] for entry in self._ask_registry("schemas")}

    def register(self, subject: str, schema_text: str) -> int:
        """Register a schema under ``subject`` if not already registered, and return its ID."""
        path = f"subjects/{quote(subject, safe='')}/versions"
        return self._ask_registry(path, json.dumps({"schema": schema_text}).encode())[
            "id"
        ]

    def publish(self, messages_df: DataFrame) -> None:
        """Publish framed messages, preserving their order within each Spark partition."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            **PRODUCER_OPTIONS,
            **self.options,
        }
        records_df = _to_kafka_records(messages_df, self.topic_names)
        records_df.write.format(self.connector).options(**options).mode("append").save()

    def _ask_registry(self, path: str, body: bytes | None = None):
        headers = {"Content-Type": "application/vnd.schemaregistry.v1+json"}
        request = Request(f"{self.registry_url.rstrip('/')}/{path}", body, headers)
        with urlopen(request, timeout=60) as response:
            return json.load(response)


def _rename_schema_fields(schema_text: str) -> str | None:
    """Apply ``FIELD_NAMES`` to an Avro record schema, or return None for a non-record schema.

    Renaming fields does not affect the binary encoding.
    """
    schema = json.loads(schema_text)
    if not isinstance(schema, dict) or "fields" not in schema:
        return None
    for avro_field in schema["fields"]:
        avro_field["name"] = FIELD_NAMES.get(avro_field["name"], avro_field["name"])
    return json.dumps(schema)


def _from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``wire_messages`` schema."""
    return records_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def _to_kafka_records(
    messages_df: DataFrame, topic_names: Mapping[str, str]
) -> DataFrame:
    """Convert messages with a non-null value to the Kafka sink schema."""
    records_df = messages_df.where(col("msg_value").isNotNull()).select(
        "topic",
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").alias("value"),
    )
    return records_df.replace(dict(topic_names), subset=["topic"])
