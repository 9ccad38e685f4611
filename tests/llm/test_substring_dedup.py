import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from pitlens.llm import jobs, substring_dedup
from pitlens.llm.arrays import Lists
from pitlens.llm.substring_dedup import (
    Chunks,
    gear_hashes,
    remove_repeats,
    deduplicate_substrings,
)
from tests.llm.texts import EDGE_CASE_TEXTS, query_corpus, generate_text
from tests.support.compare import collect_records, values

TEXTS = st.lists(st.text("abé \n", max_size=120), min_size=1, max_size=5)


def make_chunks(*texts: str) -> Chunks:
    return Chunks(pa.array(texts, pa.string()), 10)


@given(TEXTS)
def test_gear_hashes_match_bytewise_rolling_hash(texts):
    expected = []
    for text in texts:
        rolling_hash = 0
        for byte in text.encode():
            expected.append(rolling_hash)
            rolling_hash = (
                (rolling_hash << 1) + int(substring_dedup._GEAR_TABLE[byte])
            ) % 2**16
    text_bytes = Lists.of_utf8(pa.array(texts))
    all_offsets = Lists(np.arange(len(text_bytes.values)), text_bytes.bounds)
    assert gear_hashes(text_bytes, all_offsets).tolist() == expected


@given(TEXTS)
def test_chunks_cover_each_text_and_are_independent_of_other_rows(texts):
    chunks = make_chunks(*texts)
    chunk_bytes = [
        chunks.texts.values[a:b].tobytes() for a, b in zip(chunks.starts, chunks.stops)
    ]
    assert b"".join(chunk_bytes).decode() == "".join(
        text for text in texts if text.split()
    )
    assert [len(chunk.split()) for chunk in chunk_bytes] == chunks.n_words.tolist()
    assert all(1 <= count <= 10 for count in chunks.n_words)
    for row, text in enumerate(texts):
        assert np.array_equal(chunks.digests[row], make_chunks(text).digests[0])


def test_insertion_changes_only_nearby_chunks():
    head = generate_text(500, "head")
    tail = generate_text(500, "tail")
    digests = make_chunks(f"{head} {tail}", f"{head} three more words {tail}").digests
    assert len(digests[0]) > 150
    assert len(set(digests[0]) - set(digests[1])) <= 4


def test_removes_duplicate_51_word_passages_from_later_document_only(docs_of):
    passages = [generate_text(51, seed) for seed in range(150)]
    passages += [" ".join(word[0] for word in passage.split()) for passage in passages]
    contexts = [
        (generate_text(30, ("left", n)), generate_text(30, ("right", n)))
        for n in range(600)
    ]
    texts = [
        f"{prefix} {passage} {suffix}"
        for passage, (prefix, suffix) in zip(passages * 2, contexts)
    ]
    cleaned_texts = [
        text for _, text in values(remove_repeats(docs_of(texts)), "doc_id", "text")
    ]
    assert cleaned_texts[:300] == texts[:300]
    for text, (prefix, suffix) in zip(cleaned_texts[300:], contexts[300:]):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(text.split()) <= 30 + 27 + 30


def test_keeps_short_repeats_and_removes_intra_document_repeats(docs_of):
    phrase = generate_text(23, "phrase")
    passage = generate_text(200, "passage")
    texts = [
        f"{phrase} {generate_text(40, 1)}",
        f"{phrase} {generate_text(40, 2)}",
        f"{passage}\n{passage}",
    ]
    removed_words = dict(
        values(remove_repeats(docs_of(texts)), "doc_id", "removed_words")
    )
    assert removed_words[0] == removed_words[1] == 0
    assert 173 <= removed_words[2] <= 200


def test_corpus_deduplication_matches_single_pass_reference(spark, small_corpus):
    seen, expected = set(), {}
    for doc in query_corpus(small_corpus, "FROM documents ORDER BY doc_id"):
        chunks, runs = make_chunks(doc["text"]), [[]]
        for digest, *chunk in zip(
            chunks.digests[0], chunks.starts, chunks.stops, chunks.n_words
        ):
            runs[-1].append(chunk) if digest in seen else runs.append([])
            seen.add(digest)
        spans = [
            (run[0][0], run[-1][1])
            for run in runs
            if sum(chunk[2] for chunk in run) >= 24
        ]
        remaining = bytearray(doc["text"].encode())
        for start, stop in reversed(spans):
            del remaining[start:stop]
        expected[doc["doc_id"]] = (
            remaining.decode(),
            [{"start": a, "stop": b} for a, b in spans],
        )
    rows = collect_records(jobs.texts_without_repeats(spark, small_corpus))
    assert {
        row["doc_id"]: (row["text"], row["removed_spans"]) for row in rows
    } == expected
    assert 100 < sum(row["removed_bytes"] > 0 for row in rows) < 300


def test_handles_duplicate_texts_duplicate_rows_and_null_ids(docs_of):
    text = generate_text(150_000, "long")
    cleaned_df = remove_repeats(docs_of([text] * 5, ids=[7, 3, 3, 7, None]))
    assert values(cleaned_df, "doc_id", "text") == [(3, text)] * 2 + [(7, "")] * 2 + [
        (None, text)
    ]


def test_preserves_edge_case_texts_and_extra_columns(docs_of):
    conflicting_columns = dict.fromkeys(
        ["digest", "KEY_0", "repeats_0", "n_chunks"], ["mine"] * 14
    )
    docs = docs_of(EDGE_CASE_TEXTS * 2, **conflicting_columns)
    assert values(deduplicate_substrings(docs), "*") == values(docs, "*")
    assert set(values(remove_repeats(docs), "n_chunks")) == {0, 1}
    assert remove_repeats(docs_of([])).isEmpty()
    assert values(remove_repeats(docs_of([None])), "text", "removed_bytes") == [
        (None, 0)
    ]


@pytest.mark.parametrize("hot_id", ["NULL", "-1"])
def test_skewed_doc_id_is_distributed_across_partitions(spark, hot_id):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(0, 9000, 1, 12).select(
        expr(f"if(id % 3 = 0, {hot_id}, id) AS doc_id"),
        lit(generate_text(30, 0)).alias("text"),
    )
    by_partition = deduplicate_substrings(docs).groupBy(
        spark_partition_id().alias("task")
    )
    partition_stats = collect_records(
        by_partition.agg(
            F.count("*").alias("rows"), expr("count_if(text > '') AS whole")
        )
    )
    assert sum(stats["whole"] for stats in partition_stats) == (
        3001 if hot_id == "NULL" else 3000
    )
    assert max(stats["rows"] for stats in partition_stats) < 1800
