import math
from collections import Counter

import pytest

from pitlens.llm import jobs, jobs_sql
from pitlens.llm.corpus import Corpus
from pitlens.llm.quality_rules import (
    LogRatios,
    QualityThresholds,
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.texts import query_corpus, generate_text
from tests.support.compare import assert_same_rows, collect_records, values

NEUTRAL_LOG_RATIOS = LogRatios((0,))
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_metrics_match_sql_reference_and_low_quality_docs_are_rejected(
    spark, small_corpus
):
    result_df = jobs.quality_verdicts(spark, small_corpus)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    expected = query_corpus(small_corpus, jobs_sql.BASE_QUALITY_METRICS_SQL)
    assert_same_rows(collect_records(result_df.drop("log_ratio", "kept")), expected)

    labelled_df = result_df.join(Corpus(spark, small_corpus).labels, "doc_id")
    counts = Counter(values(labelled_df, "base_failed", "quality", "kept"))
    assert not counts[True, 0, True] and not counts[True, 1, True]
    assert counts[False, 1, False] <= 0.01 * counts[False, 1, True]
    assert counts[False, 0, True] <= 0.1 * counts[False, 0, False]


def test_metrics_match_hand_computed_values(docs_of):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n \n": (0, 0, 0, 0, 0),
        "𝄞é x\x0b#<a>\x0c|": (3, 9, 4, 0, 0),
        "a b\na b\n\n\na b\r\na b": (8, 8, 0, 2, 8),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c d x a b c d y A b c": (13, 13, 0, 0, 8),
        "la " * 200_000: (200_000, 400_000, 0, 0, 200_000),
    }
    metrics = values(
        evaluate_quality(docs_of(list(cases)), NEUTRAL_LOG_RATIOS),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert [row[1:] for row in metrics] == list(cases.values())


def test_thresholds_are_inclusive(docs_of):
    def make_text_with_repeat(length: int) -> str:
        return f"{generate_text(length, 1)} {generate_text(100 - 2 * length, 2)} {generate_text(length, 1)}"

    docs = docs_of(
        [
            generate_text(49, 0),
            generate_text(50, 0),
            make_text_with_repeat(25),
            make_text_with_repeat(26),
        ]
    )
    assert values(
        filter_by_quality(docs, NEUTRAL_LOG_RATIOS, QualityThresholds(min_log_ratio=0)),
        "doc_id",
    ) == [1, 2]
    assert filter_by_quality(
        docs, LogRatios((-1,)), QualityThresholds(min_log_ratio=0)
    ).isEmpty()


def test_log_ratio_matches_exact_ngram_count_reference(spark, docs_of):
    def extract_ngrams(text: str) -> list:
        words = text.split()
        return [*words, *zip(words, [*words[1:], None])]

    texts = ["a b a b c", "a b c", "x x x a", "x x x a"]
    target, raw = (
        Counter(n for text in subset for n in extract_ngrams(text))
        for subset in (texts[:2], texts)
    )
    scale = target.total() / raw.total()
    ratios = [
        [(target[n] + 0.5) / (raw[n] * scale + 0.5) for n in extract_ngrams(text)]
        for text in texts
    ]
    expected = [
        sum(map(math.log, doc_ratios)) / len(doc_ratios) for doc_ratios in ratios
    ]

    docs = docs_of([*texts, None], ids=[0, 1, 2, 2, None])
    trusted_ids_df = spark.createDataFrame(
        [(0,), (1,), (1,), (9,), (None,)], "doc_id long"
    )
    result_df = evaluate_quality(
        docs, fit_log_ratios(docs, trusted_ids_df, smoothing=0.5)
    )
    actual = [ratio for _, ratio in values(result_df, "doc_id", "log_ratio")]
    assert actual == pytest.approx([*expected, 0], abs=1e-4)


def test_falls_back_to_base_rules_without_trusted_docs_and_preserves_columns(docs_of):
    docs = docs_of(
        [generate_text(60, 0), "short"],
        kept=["x", "y"],
        words=["x", "y"],
        is_trusted=["x", "y"],
    )
    ratios = fit_log_ratios(docs, docs_of([]), buckets=64)
    assert collect_records(filter_by_quality(docs, ratios)) == collect_records(docs)[:1]
    assert values(evaluate_quality(docs, ratios), "words", "kept") == [
        ("x", True),
        ("y", False),
    ]
    assert evaluate_quality(
        docs_of([]), fit_log_ratios(docs_of([]), docs, buckets=64)
    ).isEmpty()
