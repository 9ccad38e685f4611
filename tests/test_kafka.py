"""Tests for the Kafka integration, using a fake connector that stores each topic in a file."""

import io
import json
import pickle
import sys
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import datasource

from pitlens.plans import broker
from pitlens.session import defaults_applied
from pitlens.sources import broker as broker_source
from pitlens.sources.broker import KafkaBroker
from tests.support.compare import collect_records, values
from tests.support.jobs import CATCH_UP
from tests.support.plain_avro import (
    REGISTRY,
    SCHEMAS,
    encode_frame,
    make_message,
    decode_frame,
)
from tests.support.rows import at, make_bet, make_card, make_outcome, make_seat

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeTopicStore:
    def __init__(self, options):
        self.options = dict(options)

    def file(self, topic: str) -> Path:
        return Path(self.options["kafka.bootstrap.servers"], topic)

    def load(self, topic: str) -> list:
        return (
            pickle.loads(self.file(topic).read_bytes())
            if self.file(topic).exists()
            else []
        )


class FakeCommitMessage(list, datasource.WriterCommitMessage):
    pass


class FakeKafkaWriter(FakeTopicStore, datasource.DataSourceWriter):
    def write(self, rows):
        return FakeCommitMessage(
            (row.topic, bytes(row.key), bytes(row.value)) for row in rows
        )

    def commit(self, messages):
        """Append records in reverse task order, since parallel tasks can finish in any order."""
        for topic, key, value in (
            record for task_records in reversed(messages) for record in task_records
        ):
            self.file(topic).write_bytes(
                pickle.dumps([*self.load(topic), (key, value)])
            )


class FakeKafkaReader(FakeTopicStore, datasource.DataSourceStreamReader):
    def initialOffset(self):
        assert self.options["startingoffsets"] == "latest"
        return self.latestOffset()

    def latestOffset(self):
        return {
            topic: len(self.load(topic))
            for topic in self.options["subscribe"].split(",")
        }

    def partitions(self, start, end):
        return [
            datasource.InputPartition((topic, start[topic], end[topic]))
            for topic in end
        ]

    def read(self, partition):
        topic, start, end = partition.value
        for offset, (key, value) in enumerate(self.load(topic)[start:end], start):
            yield key, value, topic, 0, offset, datetime.now(UTC)


class StandIn(datasource.DataSource):
    def schema(self):
        position_ddl = "topic string, partition int, offset long"
        return f"key binary, value binary, {position_ddl}, timestamp timestamp"

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(self.options)

    def streamReader(self, schema):
        return FakeKafkaReader(self.options)


@pytest.fixture
def kafka(spark, tmp_path):
    registry_response = [
        {
            "id": row["schema_id"],
            "subject": "test",
            "version": 1,
            "schema": row["schema_text"],
        }
        for row in REGISTRY
    ]
    (tmp_path / "schemas").write_text(json.dumps(registry_response))
    spark.dataSource.register(StandIn)
    return KafkaBroker(
        spark,
        str(tmp_path),
        tmp_path.as_uri(),
        {"bet_events": "stakes"},
        connector="StandIn",
    )


def test_service_consumes_only_events_published_after_first_start(
    spark, kafka, catalog_of, empty_night, output
):
    def publish(**events) -> None:
        broker.event_publish(spark, catalog_of(**events).folder, broker=kafka)

    def consume() -> list[tuple]:
        row_counts_df = broker.live_broker_to_database(
            spark, empty_night, output=output, options=CATCH_UP, broker=kafka
        )
        return values(row_counts_df, "kind", "stored_rows")

    publish(outcome_events=[make_outcome("too early", 0)])
    assert consume() == []
    publish(
        bet_events=[make_bet("A", 1)],
        seat_events=[make_seat("A", 2, 3.0)],
        play_events=[make_card("ACE", 3)],
    )
    assert consume() == [("BET", 1), ("WONGED IN", 1), ("WONGING_ENTRY_ANOMALY", 1)]
    assert Path(kafka.servers, "stakes").exists()


def read_topic_messages(kafka: KafkaBroker, topic: str) -> list[tuple]:
    return FakeTopicStore({"kafka.bootstrap.servers": kafka.servers}).load(topic)


def test_events_are_published_in_time_order_with_broker_schema_ids(
    spark, kafka, catalog_of
):
    bets = [
        make_bet("A", n * 37 % 600, table_id=f"T{min(n % 8, 4)}") for n in range(200)
    ]
    local_schemas = [
        row | {"schema_id": row["schema_id"] + 100} for row in REGISTRY[:-1]
    ]
    data_dir = catalog_of(bet_events=bets, wire_schemas=local_schemas).folder
    with defaults_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        broker.event_publish(spark, data_dir, broker=kafka)

    schema_ids, events = zip(
        *(
            decode_frame(value, SCHEMAS)
            for _, value in read_topic_messages(kafka, "stakes")
        )
    )
    assert schema_ids == (1,) * 200
    in_second_pane = [event["event_us"] >= at(300) for event in events]
    assert in_second_pane == sorted(in_second_pane)
    for table_id in {event["table_id"] for event in events}:
        event_times = [
            event["event_us"] for event in events if event["table_id"] == table_id
        ]
        assert event_times == sorted(event_times)


def test_mirror_uses_schema_ids_from_destination_registry(
    spark, kafka, catalog_of, monkeypatch
):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(
            (
                request.full_url.removeprefix(kafka.registry_url),
                json.loads(request.data),
            )
        )
        return io.BytesIO(b'{"id": 258}')

    monkeypatch.setattr(broker_source, "urlopen", fake_urlopen)
    frames = {offset: encode_frame(make_bet("A", offset)) for offset in (4, 0, 2)}
    messages = [
        make_message(value, offset) | {"msg_key": b"T1"}
        for offset, value in frames.items()
    ]
    data_dir = catalog_of(wire_messages=messages, wire_schemas=REGISTRY[:1]).folder
    broker.wire_mirror_stream(spark, data_dir, options=CATCH_UP, broker=kafka)
    assert requests == [
        ("/subjects/test/versions", {"schema": REGISTRY[0]["schema_text"]})
    ]
    assert read_topic_messages(kafka, "stakes") == [
        (b"T1", b"\0\0\0\1\2" + frames[n][5:]) for n in (0, 2, 4)
    ]


def test_registry_maps_schema_fields_to_table_column_names(spark, tmp_path):
    record_schema = json.dumps(
        {"type": "record", "fields": [{"name": "timestamp", "type": "long"}]}
    )
    registry_response = [
        {"id": 7, "subject": "a", "version": 1, "schema": record_schema},
        {"id": 7, "subject": "b", "version": 1, "schema": record_schema},
        {"id": 8, "subject": "key", "version": 1, "schema": '"string"'},
        {
            "id": 9,
            "subject": "c",
            "version": 1,
            "schema": "message C {}",
            "schemaType": "PROTOBUF",
        },
    ]
    (tmp_path / "schemas").write_text(json.dumps(registry_response))
    (row,) = collect_records(KafkaBroker(spark, "unused", tmp_path.as_uri()).registry())
    assert row["schema_id"] == 7
    assert json.loads(row["schema_text"])["fields"][0]["name"] == "event_us"
