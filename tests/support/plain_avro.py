"""Reference Avro encoder and decoder that follow the specification, one value at a time."""

import io
import json
import struct

from pitlens.functions.time import from_epoch_micros
from pitlens.schemas import EVENT_FIELDS
from tests.support.rows import at

_AVRO_TYPES = {"bigint": "long", "array<string>": {"type": "array", "items": "string"}}
_FLOAT_FORMATS = {"float": "<f", "double": "<d"}


def make_record_schema(name: str, extra_fields: str) -> dict:
    """Build an event schema. Fields ending in "?" are nullable; unknown fields are strings."""
    fields = []
    for (
        field_spec
    ) in f"event_id event_us table_id round_id event_type {extra_fields}".split():
        sql_type = EVENT_FIELDS.get(field_spec.rstrip("?"), "string")
        avro_type = _AVRO_TYPES.get(sql_type, sql_type)
        nullable = field_spec.endswith("?")
        fields.append(
            {
                "name": field_spec.rstrip("?"),
                "type": ["null", avro_type] if nullable else avro_type,
            }
        )
    return {"type": "record", "name": name, "namespace": "test", "fields": fields}


_BET_FIELDS = "bet_amount bankroll_after true_count cards_remaining is_shuffle"
SCHEMAS = {
    1: make_record_schema("BetEvent", f"player_id team_id? {_BET_FIELDS}"),
    2: make_record_schema(
        "OutcomeEvent", "player_id hand_result payout player_hand_value? bankroll_after"
    ),
    3: make_record_schema("SeatEvent", "player_id team_id? true_count cards_remaining"),
    4: make_record_schema("RoundStartEvent", "round_number active_player_ids"),
    5: make_record_schema(
        "CardDealtEvent", "recipient_id card_rank is_hidden? cards_remaining"
    ),
    2**32 - 1: make_record_schema("BetEvent", f"note? {_BET_FIELDS} player_id"),
}
SCHEMA_IDS = {"bet": 1, "outcome": 2, "seat": 3, "round_start": 4, "card_dealt": 5}
TOPICS = {"bet": "bet_events", "outcome": "outcome_events", "seat": "seat_events"}

REGISTRY = [
    {
        "schema_id": schema_id,
        "subject": "test",
        "schema_version": 1,
        "schema_text": json.dumps(schema),
    }
    for schema_id, schema in SCHEMAS.items()
]


def write_long(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    encoded = b""
    while zigzag > 0x7F:
        encoded += bytes([zigzag & 0x7F | 0x80])
        zigzag >>= 7
    return encoded + bytes([zigzag])


def write(schema, value) -> bytes:
    """Encode a value as Avro. Raise ValueError for a null in a non-nullable type."""
    if isinstance(schema, list):
        index = next(
            i
            for i, branch in enumerate(schema)
            if (branch == "null") == (value is None)
        )
        return write_long(index) + write(schema[index], value)
    avro_type = schema["type"] if isinstance(schema, dict) else schema
    if (avro_type == "null") != (value is None):
        raise ValueError(f"{value} is no {avro_type}")
    match avro_type:
        case "null":
            return b""
        case "record":
            return b"".join(
                write(f["type"], value.get(f["name"])) for f in schema["fields"]
            )
        case "array":
            items = b"".join(write(schema["items"], item) for item in value)
            return (write_long(len(value)) + items if value else b"") + b"\0"
        case "string":
            return write_long(len(value.encode())) + value.encode()
        case "enum":
            return write_long(schema["symbols"].index(value))
        case "float" | "double":
            return struct.pack(_FLOAT_FORMATS[avro_type], value)
        case "boolean":
            return bytes([value])
    return write_long(value)


def _read_exact(stream: io.BytesIO, size: int) -> bytes:
    data = stream.read(max(size, 0))
    if len(data) != size:
        raise ValueError("cut short")
    return data


def _read_long(stream: io.BytesIO) -> int:
    zigzag = 0
    for shift in range(0, 70, 7):
        (byte,) = _read_exact(stream, 1)
        zigzag = (zigzag | (byte & 0x7F) << shift) % 2**64
        if byte < 0x80:
            return zigzag >> 1 ^ -(zigzag & 1)
    raise ValueError("endless number")


def _select_by_index(options, index: int):
    if not 0 <= index < len(options):
        raise ValueError("out of range")
    return options[index]


def read(schema, stream: io.BytesIO):
    """Decode the next Avro value. Raise ValueError if it is truncated or invalid for the schema."""
    if isinstance(schema, list):
        return read(_select_by_index(schema, _read_long(stream)), stream)
    match avro_type := schema["type"] if isinstance(schema, dict) else schema:
        case "null":
            return None
        case "record":
            return {
                field["name"]: read(field["type"], stream) for field in schema["fields"]
            }
        case "array":
            items = []
            while count := _read_long(stream):
                if count < 0:
                    _read_long(stream)
                items += [read(schema["items"], stream) for _ in range(abs(count))]
            return items
        case "string":
            return _read_exact(stream, _read_long(stream)).decode()
        case "enum":
            return _select_by_index(schema["symbols"], _read_long(stream))
        case "float" | "double":
            float_struct = struct.Struct(_FLOAT_FORMATS[avro_type])
            return float_struct.unpack(_read_exact(stream, float_struct.size))[0]
        case "boolean":
            return _select_by_index([False, True], _read_exact(stream, 1)[0])
        case "int":
            return _select_by_index(range(-(2**31), 2**31), _read_long(stream) + 2**31)
    return _read_long(stream)


def encode_frame(
    event: dict, schema_id: int | None = None, schemas: dict = SCHEMAS
) -> bytes:
    schema_id = schema_id or SCHEMA_IDS[event["event_type"]]
    return b"\0" + schema_id.to_bytes(4) + write(schemas[schema_id], event)


def make_message(
    value: bytes | None, offset: int, topic: str = "bet_events", seconds: float = 0
) -> dict:
    return {
        "topic": topic,
        "partition_no": offset % 2,
        "msg_offset": offset,
        "arrived_at": from_epoch_micros(at(seconds)),
        "msg_value": value,
    }


def decode_frame(value: bytes | None, schemas: dict) -> tuple[int | None, dict | str]:
    """Return a message's schema ID and either the decoded event or the rejection reason."""
    if not value:
        return None, "empty"
    if value[0] != 0:
        return None, "bad_magic"
    if len(value) < 5:
        return None, "short_header"
    schema_id = int.from_bytes(value[1:5])
    if schema_id not in schemas:
        return schema_id, "unknown_schema"
    try:
        return schema_id, read(schemas[schema_id], io.BytesIO(value[5:]))
    except ValueError:
        return schema_id, "bad_payload"
