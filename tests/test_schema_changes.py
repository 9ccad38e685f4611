"""Tests for schema evolution and cross-registry mirroring. Malformed messages are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from pitlens.plans import broker, detection
from pitlens.sinks.specs import ALERTS, QUARANTINE
from pitlens.sinks.warehouse import Warehouse
from pitlens.sources.broker import RecordedBroker
from pitlens.streaming.mirror import DESTINATION_SCHEMAS
from pitlens.streaming.recovery import (
    HELD_MESSAGES,
    REVISED_ALERTS,
    RecoveringDetectors,
)
from pitlens.streaming.runner import StreamRunner
from tests.support.compare import assert_same_rows, collect_records, values
from tests.support.jobs import CATCH_UP, run, running_live, wait_until
from tests.support.plain_avro import REGISTRY, SCHEMAS, encode_frame, make_message
from tests.support.rows import at, make_bet, make_seat, write_tables

UPGRADED_SCHEMA = REGISTRY[-1] | {"schema_version": 2}
UPGRADED_SCHEMA_ID = UPGRADED_SCHEMA["schema_id"]


def make_bet_messages(
    bets: list[dict], first_offset: int, schema_id: int = 1
) -> list[dict]:
    return [
        make_message(encode_frame(row, schema_id), offset)
        for offset, row in enumerate(bets, first_offset)
    ]


def make_flat_bets(player_id: str) -> list[dict]:
    return [make_bet(player_id, second) for second in range(4)]


def test_detectors_use_schema_registered_while_running(spark, catalog_of, output):
    initial_messages = [
        *make_bet_messages(make_flat_bets("A"), 0),
        make_message(encode_frame(make_seat("S", 0, 2.0)), 0, "seat_events"),
    ]
    data_dir = catalog_of(
        wire_messages=initial_messages, wire_schemas=REGISTRY[:-1]
    ).folder
    alerts_table = Warehouse(spark, output).table(ALERTS)
    with running_live(detection.wire_detectors_stream, spark, data_dir, output=output):
        wait_until(lambda: values(alerts_table.read(), "player_id") == ["S"])
        write_tables(data_dir, wire_schemas=[UPGRADED_SCHEMA])
        write_tables(
            data_dir,
            wire_messages=make_bet_messages(
                [make_bet("A", 5, 500.0), make_bet("B", 305)], 4, UPGRADED_SCHEMA_ID
            ),
        )
    assert values(alerts_table.read(), "player_id", "score") == [
        ("A", 20.0),
        ("S", 2.0),
    ]


def test_late_messages_are_deduplicated_and_update_only_open_windows(
    spark, catalog_of, output
):
    initial_messages = make_bet_messages(
        [*make_flat_bets("A"), *make_flat_bets("B")[:3], make_bet("C", 610)], 0
    )
    data_dir = catalog_of(wire_messages=initial_messages, wire_schemas=REGISTRY).folder
    run(
        detection.wire_detectors_stream,
        spark,
        data_dir,
        output=output,
        options=CATCH_UP,
    )
    write_tables(
        data_dir,
        wire_messages=initial_messages
        + make_bet_messages([make_bet("A", 5, 500.0), make_bet("B", 5, 500.0)], 10) * 2,
    )
    alerts_df = run(detection.wire_detectors_stream, spark, data_dir, output=output)
    expected = [("A", at(300 * i)) for i in range(3, 7)]
    assert values(alerts_df, "player_id", "anomaly_detected_at") == expected


def test_recovered_messages_raise_update_and_withdraw_alerts(spark, catalog_of, output):
    v1_bets = [row for name in "ABC" for row in make_flat_bets(name)] + [
        make_bet(n, 5, 200.0) for n in "BC"
    ]
    v2_bets = [make_bet("A", 6, 250.0), make_bet("B", 6, 400.0), make_bet("C", 6, 0.0)]
    unknown_schema_message = make_message(b"\0\0\0\0\x63payload", 99)
    messages = [
        *make_bet_messages(v1_bets, 0),
        *make_bet_messages(v2_bets, 50, UPGRADED_SCHEMA_ID),
        unknown_schema_message,
        make_message(b"", 98),
    ]
    data_dir = catalog_of(
        wire_messages=messages * 2, wire_schemas=[*REGISTRY[:-1], UPGRADED_SCHEMA]
    ).folder
    warehouse = Warehouse(spark, output)
    expected = [
        ("A", None, 10, "raised"),
        ("B", 8, 16, "kept"),
        ("C", 8, None, "withdrawn"),
    ]
    for _ in range(2):
        report_df = run(
            detection.schema_upgrade_recovery, spark, data_dir, output=output
        )
        actual = values(report_df, "player_id", "score_before", "score_after", "effect")
        assert actual == [row for row in expected for _ in range(6)]
        write_tables(data_dir, wire_messages=messages)
    assert (
        values(warehouse.table(REVISED_ALERTS).read(), "score") == [10] * 6 + [16] * 6
    )
    assert values(warehouse.table(HELD_MESSAGES).read(), "msg_value") == [
        unknown_schema_message["msg_value"]
    ]


def test_held_message_is_recovered_regardless_of_age(spark, catalog_of, output):
    messages = make_bet_messages([*make_flat_bets("A"), make_bet("A", 500_000)], 0)
    messages += make_bet_messages([make_bet("A", 299, 500.0)], 9, UPGRADED_SCHEMA_ID)
    source = RecordedBroker(
        catalog_of(wire_messages=messages, wire_schemas=REGISTRY[:-1])
    )
    warehouse = Warehouse(spark, output)
    detectors = RecoveringDetectors(warehouse, source.registry)
    StreamRunner(source, warehouse, CATCH_UP).run(detectors.message_job())
    write_tables(source.catalog.folder, wire_schemas=[UPGRADED_SCHEMA])
    detectors.recover()
    assert values(detectors.effects(), "effect") == ["raised"] * 6


def test_recovered_alerts_match_run_with_full_registry(spark, large_night, output):
    report_df = run(
        detection.schema_upgrade_recovery, spark, large_night, output=output
    )
    assert {"raised", "kept"} <= set(values(report_df, "effect"))
    stored_df = Warehouse(spark, output).table(REVISED_ALERTS).read()
    expected_df = run(detection.wire_detectors_stream, spark, large_night)
    assert_same_rows(collect_records(stored_df), collect_records(expected_df))


def test_mirror_rewrites_only_schema_ids_and_deduplicates_messages(
    spark, catalog_of, output
):
    def make_registry_entry(schema_id: int, subject: str, template_id: int) -> dict:
        schema_text = json.dumps(SCHEMAS[template_id])
        return {
            "schema_id": schema_id,
            "subject": subject,
            "schema_version": 1,
            "schema_text": schema_text,
        }

    bet_frame = encode_frame(make_bet("A", 0), UPGRADED_SCHEMA_ID) + b"trailing"
    seat_frame = encode_frame(make_seat("A", 0, 1.0))
    messages = [make_message(bet_frame, offset) for offset in (8, 2, 6, 2)]
    messages += [
        make_message(seat_frame, 1, "odd/topic"),
        make_message(bet_frame[:9], 4),
    ]
    registry = [
        make_registry_entry(UPGRADED_SCHEMA_ID, "b", UPGRADED_SCHEMA_ID),
        make_registry_entry(7, "c", 3),
        make_registry_entry(3, "a", 3),
    ]
    data_dir = catalog_of(wire_messages=messages, wire_schemas=registry).folder
    run(broker.wire_mirror_stream, spark, data_dir, output=output, options=CATCH_UP)
    files = sorted(Path(output).glob("mirrored_topics/topic=bet_events/**/*.parquet"))
    offsets = [pq.ParquetFile(file).read()["msg_offset"].to_pylist() for file in files]
    assert sum(offsets, []) == [2, 6, 8]

    old_schema_frame = encode_frame(make_bet("A", 0))
    write_tables(
        data_dir,
        wire_messages=[*messages, make_message(old_schema_frame, 10)],
        wire_schemas=[make_registry_entry(1, "b", 1)],
    )
    mirrored_df = run(broker.wire_mirror_stream, spark, data_dir, output=output)
    assert values(
        mirrored_df, "msg_offset", "source_schema_id", "target_schema_id", "msg_value"
    ) == [
        (1, 3, 1, b"\0\0\0\0\1" + seat_frame[5:]),
        *(
            (offset, UPGRADED_SCHEMA_ID, 2, b"\0\0\0\0\2" + bet_frame[5:])
            for offset in (2, 6, 8)
        ),
        (10, 1, 3, b"\0\0\0\0\3" + old_schema_frame[5:]),
    ]
    warehouse = Warehouse(spark, output)
    registry_entries = values(
        warehouse.table(DESTINATION_SCHEMAS).read().drop("schema_text"), "*"
    )
    assert registry_entries == [(1, "a", 1), (1, "c", 1), (2, "b", 1), (3, "b", 2)]
    assert values(warehouse.table(QUARANTINE).read(), "msg_offset") == [4]
