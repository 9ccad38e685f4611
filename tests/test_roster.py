from pathlib import Path

from pitlens.plans import roster
from pitlens.schemas import PLAYER_FIELDS
from pitlens.sinks.specs import GAMING_TABLES
from pitlens.sinks.warehouse import Warehouse
from tests.support.compare import values
from tests.support.rows import player


def make_roster_lines(target_table: str, *lines: str) -> list[dict]:
    return [
        {"line_id": n, "target_table": target_table, "line_text": line}
        for n, line in enumerate(lines)
    ]


def test_load_overwrites_table_and_quarantines_rejected_lines(
    spark, catalog_of, output
):
    settings = "\t25\t500\t6\t0.65"
    old_catalog = catalog_of(
        roster_lines=make_roster_lines("gaming_tables", f"OLD{settings}")
    )
    lines = [
        "T\t25\t500\tsix\t0.65",
        f"T{settings}",
        f"T{settings}",
        f"\\N{settings}",
        "T",
    ]
    new_catalog = catalog_of(roster_lines=make_roster_lines("gaming_tables", *lines))
    roster.roster_load_tables(spark, old_catalog.folder, output=output)
    assert values(
        roster.roster_load_tables(spark, new_catalog.folder, output=output), "table_id"
    ) == ["T"]

    rejected_df = (
        Warehouse(spark, output).table(roster.rejected_lines_spec(GAMING_TABLES)).read()
    )
    expected = [
        (0, "bad_value"),
        (2, "repeated_key"),
        (3, "missing_value"),
        (4, "field_count"),
    ]
    assert values(rejected_df, "line_id", "reason") == expected


def test_file_load_preserves_line_order_across_splits(spark, empty_night, tmp_path):
    tsv_path = tmp_path / "tables.tsv"
    tsv_path.write_bytes(
        "".join(f"T\r{n // 7}\t{n}\t500\t6\t0.65\n" for n in range(700)).encode()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    loaded_df = roster.roster_load_tables(session, empty_night, load_file=str(tsv_path))
    assert values(loaded_df, "table_min") == list(range(0, 700, 7))


def test_profile_load_parses_ramps_and_reports_invalid_players(
    spark, catalog_of, output
):
    players = [
        player("good", bet_spread='{"10": 1, "-2": "2.5", "010": 3}'),
        player("wordy", bet_spread='{"high": 4}'),
        player("broke", bankroll="0"),
    ]
    profiles_df = roster.player_profiles_load(
        spark, catalog_of(players=players).folder, output=output
    )
    assert values(profiles_df, "ramp_counts", "ramp_units") == [([-2, 10], [2.5, 3.0])]
    invalid_df = Warehouse(spark, output).table(roster.INVALID_PROFILES).read()
    assert values(invalid_df, "player_id", "reason") == [
        ("broke", "no_bankroll"),
        ("wordy", "bad_ramp"),
    ]


def test_rejected_lines_report_first_matching_reason(spark, catalog_of):
    valid_line = "T1\t25\t5000\t6\t0.65"
    lines = [
        valid_line,
        valid_line + "\t",
        "\\N\tx\t5000\t6\t0.65",
        "T1\tx\t5000\t6\t0.65",
        valid_line,
    ]
    unknown_target_row = {
        "line_id": 9,
        "target_table": "Players",
        "line_text": valid_line,
    }
    data_dir = catalog_of(
        roster_lines=[*make_roster_lines("gaming_tables", *lines), unknown_target_row]
    ).folder
    assert dict(
        values(roster.roster_rejects(spark, data_dir), "line_id", "reason")
    ) == {
        1: "field_count",
        2: "missing_value",
        3: "bad_value",
        4: "repeated_key",
        9: "unknown_target",
    }
