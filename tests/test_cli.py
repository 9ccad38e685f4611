from pathlib import Path

import pytest

from pitlens import cli
from tests.support.compare import values
from tests.support.rows import alert, make_seat


def test_every_job_is_documented_in_readme():
    readme = (Path(cli.__file__).parent.parent / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []


def test_job_rejects_unsupported_flags():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["house_pnl", "--data", "unused", "--mode", "live"]
        )


def test_time_range_flags_filter_query(spark, catalog_of, tmp_path):
    data_dir = catalog_of(
        stored_anomalies=[alert("A", seconds) for seconds in (-1, 0, 60, 61)]
    ).folder
    time_args = ["--from", "2025-03-15T02:00", "--to", "2025-03-15T03:01+01:00"]
    argv = [
        "total_anomalies",
        "--data",
        data_dir,
        "--save",
        str(tmp_path / "result"),
        *time_args,
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert values(spark.read.parquet(str(tmp_path / "result")), "total_anomalies") == [
        2
    ]


def test_streaming_job_applies_threshold_override(spark, catalog_of, output, capsys):
    data_dir = catalog_of(seat_events=[make_seat("P_42", 0, 0.6)]).folder
    argv = [
        "wonging_stream",
        "--data",
        data_dir,
        "--output",
        output,
        "--mode",
        "catch-up",
    ]
    argv += ["--rule", "favourable_count=0.5"]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert "P_42" in capsys.readouterr().out
    assert Path(output, "checkpoints", "wonging").is_dir()
