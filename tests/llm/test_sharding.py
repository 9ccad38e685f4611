import zlib
from collections import Counter, defaultdict

import pytest

from pitlens.llm import jobs
from pitlens.llm.sharding import (
    SlotMapStore,
    assign_shards,
    balance_shards,
    with_size_and_hash,
    write_shards,
)
from tests.llm.texts import query_corpus
from tests.support.compare import collect_records, values


@pytest.fixture
def store(spark, output):
    return SlotMapStore(spark, output)


def make_numbered_docs(
    spark, n_docs: int, text_expr: str = "repeat(string(id), id % 9 + 1)"
):
    return with_size_and_hash(
        spark.range(n_docs).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )


def assert_valid_shards(
    rows: list[dict], n_shards: int, position_col: str = "position"
) -> None:
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row["shard"]] += row["size"]
        positions_by_shard[row["shard"]].append(row[position_col])
    assert sorted(shard_sizes) == list(range(n_shards))
    assert max(shard_sizes.values()) <= 1.02 * min(shard_sizes.values())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_and_duplicates_are_colocated(spark, small_corpus):
    sharded_df = jobs.document_shards(spark, small_corpus)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    rows = sorted(collect_records(sharded_df), key=lambda row: row["doc_id"])
    assert_valid_shards(rows, 16, "slot")
    docs = query_corpus(small_corpus, "FROM documents ORDER BY doc_id")
    texts = [doc["text"].encode() for doc in docs]
    expected = [(len(text) + 1, zlib.crc32(text), "bytes", None) for text in texts]
    assert [
        (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) for r in rows
    ] == expected
    assert (
        len({(text, row["shard"]) for text, row in zip(texts, rows)})
        == len(set(texts))
        < 1000
    )


def test_rebalancing_moves_few_records_and_keeps_every_version(spark, store):
    docs = make_numbered_docs(spark, 20_000)
    initial = balance_shards(docs, store, 8)
    assert balance_shards(docs, store, 8) == initial
    scaled_up = balance_shards(docs, store, 9)
    scaled_down = balance_shards(docs, store, 3)
    assert [store.read(version) for version in store.versions()] == [
        initial,
        scaled_up,
        scaled_down,
    ]
    with pytest.raises(FileExistsError):
        store.publish(scaled_up)

    assignments = []
    for slot_map in (initial, scaled_up, scaled_down):
        rows = collect_records(assign_shards(docs, slot_map))
        assert_valid_shards(rows, slot_map.shards)
        assignments.append(
            {(row["doc_id"], row["virtual_slot"], row["shard"]) for row in rows}
        )
    assert len(assignments[1] - assignments[0]) < 0.18 * 20_000


def test_hot_key_is_distributed_across_shards(spark, store):
    balance_shards(make_numbered_docs(spark, 9000), store, 8)
    docs = make_numbered_docs(spark, 9000, "if(id % 3 = 0, 'same', string(id))")
    slot_map = balance_shards(docs, store, 8)
    assert (slot_map.version, len(slot_map.spread_texts)) == (2, 1)
    assert_valid_shards(collect_records(assign_shards(docs, slot_map)), 8)


def test_assigns_and_writes_all_edge_case_rows(spark, docs_of, store, tmp_path):
    texts = [None, "", "é", "é", "x" * 3_000_000]
    ids = [0, None, 2, 2, 4]
    docs = with_size_and_hash(
        docs_of(texts, ids, **dict.fromkeys(["shard", "count", "size"], ["mine"] * 5))
    )
    write_shards(
        assign_shards(docs, balance_shards(docs, store, 2)), f"{tmp_path}/shards"
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert values(written_df, "shard", "size") == [
        (0, 3_000_001),
        (1, 1),
        (1, 1),
        (1, 3),
        (1, 3),
    ]
    assert values(written_df, "position", "count") == [
        (n, "mine") for n in (0, 0, 1, 2, 3)
    ]


def test_assigns_slots_round_robin_for_empty_input(docs_of, store):
    empty_df = with_size_and_hash(docs_of([]))
    slot_map = balance_shards(empty_df, store, 3, slots=7)
    assert slot_map.shard_of_slot == [0, 1, 2, 0, 1, 2, 0]
    assert assign_shards(empty_df, slot_map).isEmpty()
