import math
from collections import Counter

import numpy as np
import pytest

from pitlens.llm import bm25, jobs
from pitlens.llm.arrays import Lists, counts_to_offsets
from pitlens.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    split_benchmark_items,
)
from tests.llm.texts import EDGE_CASE_TEXTS, query_corpus, replace_words, generate_text
from tests.support.compare import collect_records, values

ITEM_SCHEMA = "item_id string, question string, answer string"
QUESTION = generate_text(30, "question")
ANSWER = generate_text(12, "answer")


def make_lists(rows: list) -> Lists:
    return Lists(
        np.concatenate(rows).astype(np.uint64),
        counts_to_offsets([len(row) for row in rows]),
    )


@pytest.mark.parametrize("block_entries", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.07, 0.43, 0.91])
def test_block_max_wand_matches_exhaustive_scoring(
    block_entries, threshold, monkeypatch
):
    monkeypatch.setattr(bm25, "_MAXIMA_PER_STEP", 2000)
    rng = np.random.default_rng(5)
    entries = [rng.zipf(1.4, rng.integers(0, 20)) % 300 for _ in range(70)]
    queries = [rng.zipf(1.4, rng.integers(0, 80)) % 400 for _ in range(60)] + entries[
        :9
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])

    def bm25_score(query, entry) -> float:
        norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        return sum(
            math.log(1 + (70.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * tf
            * 2.2
            / (tf + norm)
            for term, tf in Counter(entry).items()
            if term in query
        )

    expected = {
        (q, e): score
        for q, query in enumerate(map(set, queries))
        for e, entry in enumerate(entries)
        if len(entry)
        and (score := bm25_score(query, entry) / bm25_score(set(entry), entry))
        >= threshold
    }
    index = bm25.Bm25Index(make_lists(entries), block_entries=block_entries)
    query_lists = make_lists(queries)
    hits = list(
        index.search(
            Lists(index.terms(query_lists.values), query_lists.bounds), threshold
        )
    )
    assert len(hits) == len(expected) > 0
    assert {(q, e): score for q, e, score in hits} == pytest.approx(expected)


def test_benchmark_leaks_match_items_quoted_in_corpus(spark, small_corpus):
    quoted_items_sql = """SELECT doc_id, item_id FROM documents d, benchmark b
                WHERE contains(replace(upper(d.text), 'ẞ', 'SS'),
                               replace(upper(b.text), 'ẞ', 'SS'))"""
    expected = {
        (row["doc_id"], row["item_id"])
        for row in query_corpus(small_corpus, quoted_items_sql)
    }
    rows = collect_records(jobs.benchmark_leaks(spark, small_corpus))
    assert {
        (row["doc_id"], leak["item_id"]) for row in rows for leak in row["leaks"]
    } == expected
    assert {row["doc_id"] for row in rows if row["contaminated"]} == {
        doc_id for doc_id, _ in expected
    }
    assert len(rows) == 1000 and expected


def test_contamination_criteria_for_exact_edited_and_partial_matches(spark, docs_of):
    item_text = f"{QUESTION} {ANSWER}"
    cases = {
        item_text: True,
        item_text.upper().replace(" ", ",\n"): True,
        replace_words(item_text, [4, 14, 24, 35], 0): True,
        QUESTION: True,
        replace_words(QUESTION, [4, 14, 24], 0): False,
        ANSWER: False,
        " ".join(sorted(item_text.split())): False,
    }
    texts = [
        f"{generate_text(100, 1)} {case} {generate_text(100, 2)}" for case in cases
    ]
    result_df = find_contamination(
        docs_of(texts), spark.createDataFrame([("q1", QUESTION, ANSWER)], ITEM_SCHEMA)
    )
    leaks = [leaks for _, leaks in values(result_df, "doc_id", "leaks")]
    assert list(map(bool, leaks)) == list(cases.values())
    full_match = {
        "item_id": "q1",
        "score": pytest.approx(1),
        "question_overlap": 1,
        "answer_overlap": 1,
    }
    assert leaks[0] == [full_match] and leaks[3][0]["answer_overlap"] == 0


def test_detects_items_across_lengths_offsets_and_index_passes(spark, docs_of):
    items = [(str(size), generate_text(size, size), None) for size in (5, 64, 65, 700)]
    offsets = [*range(0, 135, 3), 150_000]
    texts = [
        f"{generate_text(offset, 'pad')} {text}"
        for offset in offsets
        for _, text, _ in items
    ]
    multi_pass_config = ContaminationConfig(index_bytes=2000)
    result_df = find_contamination(
        docs_of(texts), spark.createDataFrame(items * 2, ITEM_SCHEMA), multi_pass_config
    )
    expected = [[item_id] for _ in offsets for item_id, _, _ in items]
    assert [
        item_ids for _, item_ids in values(result_df, "doc_id", "leaks.item_id")
    ] == expected


def test_handles_edge_case_items_and_documents(spark, docs_of):
    items = [("none", None, None), ("short", "1 2", "3"), (None, None, ANSWER)]
    docs = docs_of(
        [*EDGE_CASE_TEXTS, ANSWER, ANSWER], ids=[*range(7), 9, 9], leaks=["mine"] * 9
    )
    assert (
        collect_records(
            drop_contaminated(docs, spark.createDataFrame(items, ITEM_SCHEMA))
        )
        == collect_records(docs)[:7]
    )
    assert drop_contaminated(docs, spark.createDataFrame([], ITEM_SCHEMA)).count() == 9
    assert find_contamination(
        docs_of([]), spark.createDataFrame(items, ITEM_SCHEMA)
    ).isEmpty()


def test_splits_item_text_into_question_and_answer(spark):
    texts = ["Who? And why?\nNo one", "a b c d e f", "Why?", "", None]
    split_df = split_benchmark_items(
        spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    )
    expected = [
        (0, "Who? And why?", "No one"),
        (1, "a b c d", "e f"),
        (2, "Why?", ""),
        (3, "", ""),
    ]
    assert values(split_df, "*") == expected
