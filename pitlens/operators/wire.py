"""Broker messages: framing, schema lookup, routing and keys.

A message value is a zero magic byte, a 4-byte big-endian schema id and one Avro record. Framing and
routing are handled in Spark SQL; only the record itself is processed in an Arrow stage.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    get_json_object,
    initcap,
    length,
    lit,
    lpad,
    min_by,
    rank,
    replace,
    struct,
    substring,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitlens.functions import avro
from pitlens.functions.text import case_when
from pitlens.operators.skew import skew_join
from pitlens.schemas import EVENT_FIELDS, MESSAGE_KEY

# Serialize the codec with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro)

MAGIC_BYTE = b"\0"
HEADER_BYTES = 5

# Event types with a dedicated topic; all others go to the shared topic.
TOPIC_BY_EVENT_TYPE = {
    "bet": "bet_events",
    "outcome": "outcome_events",
    "seat": "seat_events",
}
SHARED_TOPIC = "blackjack"

# A registry up to this size is sent in the task closure; a larger one is joined to the messages.
MAX_BROADCAST_SCHEMAS = 1000

# Concatenate Spark's small batches to this size to amortize the codec's per-call, per-schema cost.
_BYTES_PER_CHUNK = 16 * 2**20

BatchConverter = Callable[[pa.RecordBatch, str | None], dict[str, pa.Array]]


def _map_per_schema(
    df: DataFrame, registry: DataFrame, converter: BatchConverter, result: StructType
) -> DataFrame:
    """Group each Arrow batch by ``schema_id`` and call ``converter(group, schema_text)``.

    The schema text is None for a null or unknown id. Columns that ``converter`` omits are null.
    """
    registry = registry.select("schema_id", "schema_text")
    schemas_by_id = dict(registry.take(MAX_BROADCAST_SCHEMAS + 1))
    if len(schemas_by_id) <= MAX_BROADCAST_SCHEMAS:
        df = df.withColumn("schema_text", lit(None).cast("string"))
    else:
        df = skew_join(df, registry, "schema_id")
    arrow_schema = to_arrow_schema(result)

    def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if (
                sum(part.get_total_buffer_size() for part in pending)
                >= _BYTES_PER_CHUNK
            ):
                yield pa.concat_batches(pending)
                pending = []
        if pending:
            yield pa.concat_batches(pending)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            schema_ids = batch["schema_id"].fill_null(-1)
            for schema_id in schema_ids.unique().to_pylist():
                group = batch.filter(pc.equal(schema_ids, schema_id))
                columns = converter(
                    group, schemas_by_id.get(schema_id, group["schema_text"][0].as_py())
                )
                arrays = [
                    columns.get(field.name, pa.nulls(len(group)))
                    for field in arrow_schema
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(map_batches, result)


def decode_messages(
    messages: DataFrame,
    registry: DataFrame,
    fields: Iterable[str] = EVENT_FIELDS,
    keep_bytes: bool = False,
) -> DataFrame:
    """Decode batch or streaming messages using each message's writer schema.

    Adds ``schema_id``, the requested event ``fields`` and a failure ``reason`` that is null on
    success. Unless ``keep_bytes`` is set, only failed messages retain their ``msg_value``.
    Malformed messages never fail the job.
    """
    value = col("msg_value")
    framing_error = (
        when(value.isNull() | (length(value) == 0), "empty")
        .when(substring(value, 1, 1) != lit(MAGIC_BYTE), "bad_magic")
        .when(length(value) < HEADER_BYTES, "short_header")
    )
    schema_id = conv(F.hex(substring(value, 2, 4)), 16, 10).cast("bigint")
    validated = messages.withColumns(
        {"reason": framing_error, "schema_id": when(framing_error.isNull(), schema_id)}
    )
    placeholder_cols = {name: lit(None).cast(EVENT_FIELDS[name]) for name in fields}
    output_schema = validated.withColumns(placeholder_cols).schema
    field_types = {
        field.name: field.type
        for field in to_arrow_schema(output_schema)
        if field.name in placeholder_cols
    }

    def decode_batch(
        group: pa.RecordBatch, schema_text: str | None
    ) -> dict[str, pa.Array]:
        columns = dict(zip(group.schema.names, group.columns))
        if schema_text is None:
            return columns | {"reason": group["reason"].fill_null("unknown_schema")}
        values = group["msg_value"]
        payloads = pc.binary_replace_slice(values, 0, HEADER_BYTES, b"")
        decoded, is_valid = avro.decode(payloads, schema_text, field_types)
        columns["reason"] = pc.if_else(is_valid, None, "bad_payload")
        columns["msg_value"] = (
            values if keep_bytes else pc.if_else(is_valid, None, values)
        )
        return columns | {
            name: pc.if_else(is_valid, field, None) for name, field in decoded.items()
        }

    return _map_per_schema(validated, registry, decode_batch, output_schema)


def filter_decoded_events(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded rows from ``decode_messages``."""
    return decoded.where(col("reason").isNull()).drop("reason", "msg_value")


def get_failed_messages(decoded: DataFrame) -> DataFrame:
    """Return the distinct failed messages from ``decode_messages``, with their original bytes."""
    return decoded.where(col("reason").isNotNull()).drop(*EVENT_FIELDS).distinct()


def deduplicate_by_arrival(events: DataFrame) -> DataFrame:
    """Deduplicate decoded events by id and event time, keeping the earliest arrival."""
    key_cols = ["event_id", "event_us"]
    detail_cols = [
        name for name in events.columns if name in EVENT_FIELDS and name not in key_cols
    ]
    earliest = min_by(
        struct(*detail_cols, "arrived_at"), struct("arrived_at", *MESSAGE_KEY)
    )
    return (
        events.groupBy(*key_cols)
        .agg(earliest.alias("first"))
        .select(*key_cols, "first.*")
    )


def get_initial_schemas(registry: DataFrame) -> DataFrame:
    """Return the lowest schema version of each subject in the registry."""
    version_rank = rank().over(Window.partitionBy("subject").orderBy("schema_version"))
    return registry.withColumn("age", version_rank).where(col("age") == 1).drop("age")


def topic_for_event_type() -> Column:
    """Return the destination topic for an event's type."""
    return case_when(col("event_type"), TOPIC_BY_EVENT_TYPE, SHARED_TOPIC)


def routing_columns() -> list[Column | str]:
    """Return the ``event_id``, ``event_us``, ``topic`` and ``msg_key`` columns for an event."""
    topic = topic_for_event_type().alias("topic")
    key = col("table_id").alias("msg_key")
    return ["event_id", "event_us", topic, key]


def frame_payload(schema_id: Column, payload: Column) -> Column:
    """Build a message value by prefixing the Avro payload with the magic byte and schema id."""
    return concat(lit(MAGIC_BYTE), unhex(lpad(F.hex(schema_id), 8, "0")), payload)


def _record_name_for_event_type() -> Column:
    """Return the Avro ``record`` name for an event's type, e.g. CardDealtEvent for card_dealt."""
    title_cased = initcap(replace("event_type", lit("_"), lit(" ")))
    name = concat(replace(title_cased, lit(" ")), lit("Event"))
    return when(~col("event_type").contains(" "), name).alias("record")


def _get_oldest_schema_ids(registry: DataFrame) -> DataFrame:
    """Return the lowest ``schema_id`` for each ``record`` name."""
    record_name = substring_index(get_json_object("schema_text", "$.name"), ".", -1)
    return registry.groupBy(record_name.alias("record")).agg(
        F.min("schema_id").alias("schema_id")
    )


def encode_events(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Encode events as messages with ``topic``, ``msg_key``, ``schema_id`` and ``msg_value``.

    Messages are keyed by gaming table, so a table's events stay in one broker partition. Each event
    uses the oldest schema named after its type. ``msg_value`` is null if no such schema exists or
    the event does not conform to it. ``event_id`` and ``event_us`` are passed through.
    """
    fields = [name for name in EVENT_FIELDS if name in events.columns]
    with_schema_id = skew_join(
        events.select(*fields, _record_name_for_event_type()),
        _get_oldest_schema_ids(registry),
        "record",
    )
    passthrough_cols = ["event_id", "event_us", "event_type", "table_id", "schema_id"]

    def encode_batch(
        group: pa.RecordBatch, schema_text: str | None
    ) -> dict[str, pa.Array]:
        columns = {name: group[name] for name in passthrough_cols}
        return columns | (
            {"payload": avro.encode(group, schema_text)} if schema_text else {}
        )

    output_schema = with_schema_id.select(
        *passthrough_cols, lit(None).cast("binary").alias("payload")
    ).schema
    return _map_per_schema(
        with_schema_id, registry, encode_batch, output_schema
    ).select(
        *routing_columns(),
        "schema_id",
        frame_payload(col("schema_id"), col("payload")).alias("msg_value"),
    )
