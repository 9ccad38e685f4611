"""Tests for the broker jobs against a pure-Python reference decoder."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from pitlens.operators import wire
from pitlens.plans import broker, detection
from pitlens.schemas import EVENT_FIELDS, MESSAGE_KEY, TABLE_TOPICS
from pitlens.sinks import exports
from pitlens.sinks.specs import QUARANTINE
from pitlens.sinks.warehouse import Warehouse
from tests.support import plain_avro
from tests.support.compare import query_duckdb, collect_records, values
from tests.support.jobs import CATCH_UP, run
from tests.support.plain_avro import REGISTRY, encode_frame, make_message
from tests.support.rows import make_bet, make_seat, write_tables


def load_schemas(data_dir: str) -> dict[int, dict]:
    registry_rows = query_duckdb(data_dir, "FROM wire_schemas ORDER BY schema_id")
    return {row["schema_id"]: json.loads(row["schema_text"]) for row in registry_rows}


class DecodedMessages:
    """Reference-decoded messages of a data directory, also saved as tables under ``as_events``."""

    def __init__(self, data_dir: str, temp_dir: Path):
        self.data_dir = data_dir
        self.decoded = []
        self.failed = []
        schemas = load_schemas(data_dir)
        for row in query_duckdb(data_dir, "SELECT DISTINCT * FROM wire_messages"):
            schema_id, result = plain_avro.decode_frame(row["msg_value"], schemas)
            metadata = {name: row[name] for name in MESSAGE_KEY} | {
                "schema_id": schema_id
            }
            if isinstance(result, str):
                self.failed.append(
                    metadata | {"reason": result, "msg_value": row["msg_value"]}
                )
            else:
                self.decoded.append(
                    metadata | {name: result.get(name) for name in EVENT_FIELDS}
                )
        tables = {
            table: [row for row in self.decoded if row["topic"] == topic]
            for table, topic in TABLE_TOPICS.items()
        }
        self.as_events = write_tables(temp_dir, **tables)


@pytest.fixture(scope="module", params=["small_night", "awkward_night"])
def recording(request, tmp_path_factory):
    return DecodedMessages(
        request.getfixturevalue(request.param), tmp_path_factory.mktemp("decoded")
    )


def read_quarantined_records(spark, output) -> list[dict]:
    quarantine_df = Warehouse(spark, output).table(QUARANTINE).read()
    return collect_records(quarantine_df.drop("arrived_at", "msg_key"))


def test_ingest_keeps_first_message_per_event_and_loads_new_schemas(
    spark, catalog_of, output
):
    original = make_bet("A", 0, 10.0)
    duplicates = [
        encode_frame(original | {"bet_amount": amount}) for amount in (20.0, 30.0)
    ]
    messages = [
        make_message(duplicates[0], 1, seconds=5),
        make_message(encode_frame(original), 2, seconds=4),
    ]
    data_dir = catalog_of(wire_messages=messages, wire_schemas=REGISTRY[:1]).folder
    run(broker.wire_feed_ingest, spark, data_dir, output=output, options=CATCH_UP)

    new_schema_frame = encode_frame(make_bet("B", 1, 40.0), REGISTRY[-1]["schema_id"])
    write_tables(
        data_dir,
        wire_messages=[
            make_message(duplicates[1], 3),
            make_message(new_schema_frame, 4),
        ],
        wire_schemas=REGISTRY[-1:],
    )
    feed_df = run(
        broker.wire_feed_ingest, spark, data_dir, output=output, options=CATCH_UP
    )
    assert [summary[:7] for summary in values(feed_df, "summary")] == [
        "Bet $10",
        "Bet $40",
    ]


def test_ingest_tolerates_out_of_range_values_in_valid_records(
    spark, catalog_of, output
):
    events = [
        make_bet("A", 0, float("inf")),
        make_seat("B", 0, float("nan")),
        make_bet("C", 0, event_us=2**63 - 1),
    ]
    messages = [
        make_message(encode_frame(event), offset) for offset, event in enumerate(events)
    ]
    data_dir = catalog_of(wire_messages=messages, wire_schemas=REGISTRY).folder
    feed_df = run(broker.wire_feed_ingest, spark, data_dir, output=output)
    assert values(feed_df, "player_id") == ["A", "B"]
    quarantined = [
        (row["reason"], row["msg_value"])
        for row in read_quarantined_records(spark, output)
    ]
    assert quarantined == [("not_an_event", messages[2]["msg_value"])]


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of every Spark Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def test_messages_are_shuffled_and_sorted_once(spark, catalog_of, written_plans):
    bets = [make_bet("A", n) for n in range(5)]
    conflicting_bets = [bets[0] | {"bet_amount": 12.5}, bets[0] | {"bet_amount": None}]
    data_dir = catalog_of(
        bet_events=(bets + conflicting_bets) * 2, wire_schemas=REGISTRY
    ).folder
    published_df = broker.event_publish(spark, data_dir)
    assert values(published_df, "event_id") == sorted(
        row["event_id"] for row in bets + conflicting_bets
    )
    (plan,) = written_plans
    post_encoding_plan = plan.partition("MapInArrow")[0]
    assert (
        post_encoding_plan.count("Exchange "),
        post_encoding_plan.count("Sort "),
    ) == (1, 1)


def test_publish_splits_skewed_key_into_bounded_files(
    spark, catalog_of, output, monkeypatch, written_plans
):
    monkeypatch.setattr(exports, "MESSAGES_PER_TASK", 20)
    bets = [
        make_bet("A", n * 37 % 600, table_id=f"T{min(n % 8, 2)}") for n in range(200)
    ]
    data_dir = catalog_of(bet_events=bets + bets[::3], wire_schemas=REGISTRY).folder
    broker.event_publish(spark, data_dir, output=output)
    files = [
        pq.ParquetFile(file).read() for file in sorted(Path(output).rglob("*.parquet"))
    ]
    assert max(map(len, files)) <= 21
    sort_keys = [
        (row["msg_key"], row["event_us"]) for file in files for row in file.to_pylist()
    ]
    assert sort_keys == sorted((row["table_id"], row["event_us"]) for row in bets)
    assert written_plans[0].partition("MapInArrow")[0].count("Exchange ") == 1


def test_heavily_duplicated_event_is_encoded_once(
    spark, catalog_of, as_if_large, monkeypatch
):
    input_counts = []
    original_encode = wire.encode_events

    def count_and_encode(events, registry):
        input_counts.append(events.count())
        return original_encode(events, registry)

    monkeypatch.setattr(wire, "encode_events", count_and_encode)
    bets = [make_bet("A", n) for n in range(20)]
    data_dir = catalog_of(
        bet_events=bets + bets[:1] * 500, wire_schemas=REGISTRY
    ).folder
    published_df = broker.event_publish(spark, data_dir)
    assert values(published_df, "event_id") == sorted(row["event_id"] for row in bets)
    assert input_counts == [20]


@pytest.mark.parametrize(
    "job",
    [
        broker.wire_decode,
        broker.wire_rejects,
        broker.wire_archive_stream,
        broker.wire_mirror_stream,
        broker.event_publish,
        detection.schema_upgrade_recovery,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_night, job):
    assert run(job, spark, empty_night).isEmpty()
