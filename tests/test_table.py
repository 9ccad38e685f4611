from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, date, datetime
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from pitlens import storage
from pitlens.functions.time import TimeRange
from pitlens.operators.relational import get_covering_time_ranges
from pitlens.sinks.table import (
    LAYERS_PER_COMPACTION,
    Table,
    TableSpec,
    merging_in,
    first_written,
)
from tests.support.compare import values

SPEC = TableSpec(
    "notes",
    {"id": "int", "at": "timestamp", "text": "string", "author": "string"},
    ("id", "at"),
    dated_by="at",
    merge=lambda: {"author": first_written("author")},
)


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month, 23, 59, tzinfo=UTC)


@pytest.fixture
def notes(spark):
    def make_notes(*rows):
        records = [
            (key, day(day_of_month), text, text) for key, day_of_month, text in rows
        ]
        return spark.createDataFrame(
            records, "id int, at timestamp, text string, author string"
        )

    return make_notes


@pytest.fixture
def table(spark, output):
    return Table(spark, output, SPEC)


def test_new_table_is_empty_with_expected_schema(table):
    assert not table.exists()
    assert table.read().dtypes == list(SPEC.layout.items())
    assert table.read().isEmpty()


def test_upsert_applies_merge_rules_including_nulls(table, notes):
    table.upsert(notes((1, 1, "a"), (2, 1, None), (3, 2, "c")))
    table.upsert(notes((1, 1, None), (2, 1, "B"), (4, 3, "D")))
    expected = [(1, None, "a"), (2, "B", None), (3, "c", "c"), (4, "D", "D")]
    assert values(table.read(), "id", "text", "author") == expected


def test_insert_new_does_not_update_existing_rows(table, notes):
    table.insert_new(notes((1, 1, "a")))
    assert values(table.insert_new(notes((1, 1, "again"), (1, 2, "b"))), "text") == [
        "b"
    ]
    assert table.insert_new(notes((1, 2, "again"))).isEmpty()
    assert table.insert_new(notes()).isEmpty()
    assert values(table.read(), "text") == ["a", "b"]


def test_time_range_read_prunes_date_partitions(table, notes):
    table.append(notes((1, 1, "a"), (2, 2, "b"), (3, 3, "c")))
    second_day_df = table.read(TimeRange(day(2), day(2)))
    assert values(second_day_df, "text") == ["b"]
    assert all("event_date=2025-01-02" in path for path in second_day_df.inputFiles())


def test_replace_dates_preserves_other_partitions(table, notes):
    table.append(notes((1, 1, "a"), (2, 2, "b"), (3, 3, "c")))
    table.replace_dates(notes((9, 2, "new")), [date(2025, 1, 3)])
    assert values(table.read(), "text") == ["a", "new"]


def test_writes_are_atomic_and_readers_keep_their_snapshot(table, notes):
    table.replace_all(notes((1, 1, "a")))
    snapshot_df = table.read()
    failing_expr = when(col("id") == 3, raise_error(lit("made to fail"))).otherwise("b")
    with pytest.raises(PySparkException):
        table.replace_all(
            notes((2, 1, "b"), (3, 2, "b")).withColumn("text", failing_expr)
        )
    assert values(table.read(), "text") == ["a"]

    table.replace_all(notes((4, 4, "d")))
    assert values(table.read(), "text") == ["d"]
    assert values(snapshot_df, "text") == ["a"]
    assert any(
        folder in snapshot_df.inputFiles()[0] for folder in table.unused_folders()
    )


def test_retried_tasks_write_each_row_exactly_once(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor made up for the test")

    df = spark.range(0, 100, 1, 4).mapInArrow(fail_on_first_attempt, "id long")
    table.insert_new(storage.materialize(df).withColumn("at", lit(day(1))))
    table.append(df.withColumn("at", lit(day(2))))
    assert values(table.read(), "id") == sorted(list(range(100)) * 2)


@pytest.mark.parametrize("dated_by", ["at", None])
def test_concurrent_small_upserts_are_preserved_and_compacted(
    spark, output, notes, dated_by
):
    spec = replace(SPEC, dated_by=dated_by)
    table = Table(spark, output, spec)
    table.upsert(notes((0, 1, "first")))

    def upsert_notes(key: int) -> None:
        Table(spark, output, spec).upsert(
            notes((0, 1, "later"), (key, 1, "own")).coalesce(1)
        )

    keys = range(1, LAYERS_PER_COMPACTION + 4)
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(upsert_notes, keys))
    expected = [(0, "later", "first")] + [(key, "own", "own") for key in keys]
    assert values(table.read(), "id", "text", "author") == expected
    assert len(table.read().inputFiles()) < LAYERS_PER_COMPACTION


def test_compaction_can_be_deferred_to_pool_and_skips_other_partitions(table, notes):
    table.append(notes((0, 1, "old"), (0, 9, "new")))
    old_files = table.read(TimeRange(end=day(1))).inputFiles()
    pool = Mock()
    with merging_in(pool):
        for key in range(1, LAYERS_PER_COMPACTION):
            table.append(notes((key, 9, "new")))
    assert len(table.read().inputFiles()) == LAYERS_PER_COMPACTION + 1

    compact, *args = pool.submit.call_args.args
    compact(*args)
    assert len(table.read().inputFiles()) == 2 and set(old_files) < set(
        table.read().inputFiles()
    )
    assert len(table.unused_folders()) == LAYERS_PER_COMPACTION


def test_detects_late_duplicate_without_scanning_intervening_partitions(table, notes):
    table.append(notes(*((0, day_of_month, "stored") for day_of_month in range(1, 6))))
    batch_df = notes((0, 1, "late copy"), (1, 5, "new"))
    assert get_covering_time_ranges(batch_df, "at") == [
        TimeRange(day(1), day(1)),
        TimeRange(day(5), day(5)),
    ]
    assert get_covering_time_ranges(batch_df, "at", at_most=1) == [
        TimeRange(day(1), day(5))
    ]
    assert len(table.not_stored(batch_df).inputFiles()) == 2
    assert values(table.insert_new(batch_df), "text") == ["new"]


def test_concurrent_inserts_do_not_duplicate_key(spark, output, notes, table):
    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(
                lambda _: Table(spark, output, SPEC).insert_new(notes((1, 1, "a"))),
                range(3),
            )
        )
    assert values(table.read(), "text") == ["a"]


def test_row_failing_presence_condition_is_retracted(spark, output, notes):
    table = Table(spark, output, replace(SPEC, present_if="text IS NOT NULL"))
    table.upsert(notes((1, 1, "a"), (2, 1, "b")))
    table.upsert(notes((1, 1, None)))
    assert values(table.read(), "id") == [2]
