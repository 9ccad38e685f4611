"""Topic mirroring to a destination whose schema registry assigns different schema IDs."""

from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, substr

from pitlens import schemas
from pitlens.operators import wire
from pitlens.operators.relational import union_all
from pitlens.operators.skew import skew_join
from pitlens.sinks.specs import QUARANTINE
from pitlens.sinks.table import Table, TableSpec
from pitlens.sinks.warehouse import Warehouse
from pitlens.sources.broker import KafkaBroker, WireSource
from pitlens.storage import SharedPath, materialize
from pitlens.streaming.job import StreamJob

DESTINATION_SCHEMAS = TableSpec(
    "destination_schemas", schemas.WIRE_SCHEMAS, ("subject", "schema_id")
)

_MIRRORED_TOPICS = TableSpec(
    "mirrored_topics",
    {
        "topic": "string",
        "partition_no": "int",
        "msg_offset": "bigint",
        "source_schema_id": "bigint",
        "target_schema_id": "bigint",
        "msg_key": "binary",
        "msg_value": "binary",
        "arrived_at": "timestamp",
    },
    schemas.MESSAGE_KEY,
    dated_by="arrived_at",
    date_column="arrival_date",
    is_sorted=True,
)


class TopicMirror:
    """Republishes every decodable message, rewriting only its schema ID.

    Each topic is stored in its own table, which also tracks what has been published. Messages are
    sent to the optional ``destination`` broker before the table write, so delivery is at-least-once:
    a crash in between can cause duplicates on that broker but no data loss. Messages that fail to
    decode are quarantined.
    """

    def __init__(
        self,
        source: WireSource,
        warehouse: Warehouse,
        destination: KafkaBroker | None = None,
    ):
        self._spark = warehouse.spark
        self._source = source
        self._destination = destination
        self._topics = (
            SharedPath(warehouse.spark, warehouse.folder) / _MIRRORED_TOPICS.name
        )
        self._schemas = warehouse.table(DESTINATION_SCHEMAS)
        self._quarantine = warehouse.table(QUARANTINE)

    def job(self) -> StreamJob:
        self._register(self._source.registry())
        return StreamJob(
            "wire_mirror", lambda inputs: inputs.table("wire_messages"), self._copy
        )

    def published(self) -> DataFrame:
        """Return the mirrored messages from all topics."""
        return union_all(
            *(self._topic(name).read() for name in self._topics.child_names() or [""])
        )

    def _copy(self, messages: DataFrame) -> None:
        registry = self._source.registry()
        decoded = materialize(
            wire.decode_messages(messages, registry, [], keep_bytes=True)
        )
        self._quarantine.insert_new(wire.get_failed_messages(decoded))

        payload = substr("msg_value", lit(wire.HEADER_BYTES + 1))
        valid_messages = decoded.where(col("reason").isNull())
        reframed = (
            skew_join(valid_messages, self._register(registry), "schema_id")
            .withColumn(
                "msg_value", wire.frame_payload(col("target_schema_id"), payload)
            )
            .withColumnRenamed("schema_id", "source_schema_id")
        )
        for (topic,) in valid_messages.select("topic").distinct().toLocalIterator():
            table = self._topic(f"topic={quote(topic, safe='')}")
            new_messages = table.not_stored(
                reframed.where(col("topic") == topic)
            ).distinct()
            if self._destination:
                sorted_messages = new_messages.repartition(
                    "partition_no"
                ).sortWithinPartitions("msg_offset")
                self._destination.publish(sorted_messages)
            table.append(new_messages)

    def _register(self, registry: DataFrame) -> DataFrame:
        """Register missing source schemas and return the ``schema_id`` to ``target_schema_id`` mapping."""
        registered = self._schemas.read()
        join_keys = ["subject", "schema_text"]
        missing = registry.join(registered, join_keys, "left_anti")
        if not missing.isEmpty():
            new_entries = missing.groupBy(join_keys).agg(
                F.min("schema_id").alias("turn")
            )
            latest_versions = registered.groupBy("subject").agg(
                F.max("schema_version").alias("last_version")
            )
            row_number = F.row_number().over(
                Window.partitionBy("subject").orderBy("turn")
            )
            self._schemas.append(
                self._with_ids(new_entries, registered)
                .join(latest_versions, "subject", "left")
                .withColumn("schema_version", nvl("last_version", lit(0)) + row_number)
            )
        target_schemas = self._schemas.read().selectExpr(
            "schema_text", "schema_id AS target_schema_id"
        )
        matched = registry.join(target_schemas.distinct(), "schema_text")
        return materialize(matched.select("schema_id", "target_schema_id"))

    def _with_ids(self, new_entries: DataFrame, registered: DataFrame) -> DataFrame:
        """Add the destination ``schema_id`` for each schema text, assigning IDs in ``turn`` order."""
        if self._destination:
            registrations = [
                (
                    subject,
                    schema_text,
                    source_id,
                    self._destination.register(subject, schema_text),
                )
                for subject, schema_text, source_id in new_entries.orderBy(
                    "turn"
                ).toLocalIterator()
            ]
            result_schema = (
                "subject string, schema_text string, turn bigint, schema_id bigint"
            )
            return self._spark.createDataFrame(registrations, result_schema)
        max_schema_id = registered.agg(F.max("schema_id")).first()[0] or 0
        row_number = F.row_number().over(Window.orderBy("turn")).cast("bigint")
        existing_schemas = registered.select("schema_text", "schema_id").distinct()
        new_schemas = (
            new_entries.join(existing_schemas, "schema_text", "left_anti")
            .groupBy("schema_text")
            .agg(F.min("turn").alias("turn"))
            .select("schema_text", max_schema_id + row_number)
        )
        return new_entries.join(existing_schemas.union(new_schemas), "schema_text")

    def _topic(self, folder_name: str) -> Table:
        return Table(self._spark, str(self._topics / folder_name), _MIRRORED_TOPICS)
