"""Detect benchmark contamination in training documents.

Benchmark items are loaded into a BM25 index, which is queried with every passage of every document.
Each candidate item is verified by the n-gram overlap of its question and answer with the text
around that passage. The index is shipped to the executors, so the documents are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat,
    lit,
    nvl,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pitlens.llm.arrays import Lists, counts_to_offsets, concat_ranges
from pitlens.llm.batches import map_texts, sanitize_utf8, make_struct_array
from pitlens.llm.bm25 import Bm25Index
from pitlens.llm.columns import expand_struct
from pitlens.llm.words import Words
from pitlens.operators.relational import unique_column_name
from pitlens.storage import materialize

_METRIC_FIELDS = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection. Word matching ignores case and punctuation.

    Attributes:
        stride: number of words between passage starts; passages are twice this long. Longer items
            are indexed in chunks of this size, so each copied chunk fits entirely in some passage.
        min_score: fraction of its maximum BM25 score that an item must reach to be retrieved.
        ngram_words: n-gram size in words. Overlap is the fraction of distinct n-grams matched.
        min_overlap: flag an item if both its question and its answer reach this overlap.
        min_question_alone: also flag an item if its question alone reaches this overlap.
        min_item_words: shorter items are skipped, since common phrases do not show contamination.
        index_bytes: bytes of item text per index. A larger benchmark takes multiple passes.
    """

    stride: int = 64
    min_score: float = 0.5
    ngram_words: int = 3
    min_overlap: float = 0.5
    min_question_alone: float = 0.8
    min_item_words: int = 5
    index_bytes: int = 2**24


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The question ends at the last question mark. A text without one is treated as a completion
    task, with its last third as the answer.
    """
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    words_to_qmark = regexp_count(regexp_extract("text", r"(?s)^.*\?", 0), lit(r"\S+"))
    question_len = (
        when(words_to_qmark > 0, words_to_qmark)
        .otherwise(ceil(size(words) * 2 / 3))
        .cast("int")
    )
    return benchmark.where(col("text").isNotNull()).select(
        "item_id",
        array_join(F.slice(words, 1, question_len), " ").alias("question"),
        array_join(F.slice(words, question_len + 1, size(words)), " ").alias("answer"),
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add an array column of the benchmark ``items`` found in each row's full ``text``.

    Items have ``item_id``, ``question`` and ``answer``. The array in ``output_col`` is sorted by
    ``item_id`` and includes the ``score``, ``question_overlap`` and ``answer_overlap`` of each
    item's best-matching passage. It is empty if the text is null or empty, or there are no items.
    Duplicate items are reported once; duplicate documents each get a result. If an item is missing
    its question or its answer, the other field is used for both.
    """
    text_cols = [
        sanitize_utf8(nvl(name, lit(""))).alias(name) for name in ("question", "answer")
    ]
    items = items.select("item_id", *text_cols).distinct()
    total_bytes = items.agg(F.sum(octet_length(concat("question", "answer")))).first()[
        0
    ]
    n_passes = math.ceil((total_bytes or 1) / rules.index_bytes)
    fields = [
        f"item_id {items.dtypes[0][1]}",
        *(f"{name} double" for name in _METRIC_FIELDS),
    ]

    for pass_idx in range(n_passes):
        pass_items = items.where(
            pmod(xxhash64(*items.columns), lit(n_passes)) == pass_idx
        )
        detector = _ContaminationDetector(pass_items.toArrow(), rules)
        matches = map_texts(
            "text", detector.leaks, f"array<struct<{', '.join(fields)}>>"
        )
        if pass_idx:
            # Materialize between passes so an executor holds only one index at a time.
            docs = materialize(docs)
            matches = concat(output_col, matches)
        docs = expand_struct(docs, struct(sort_array(matches).alias(output_col)))
    return docs


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the columns unchanged."""
    matches_col = unique_column_name(docs)
    return (
        find_contamination(docs, items, rules, matches_col)
        .where(size(matches_col) == 0)
        .drop(matches_col)
    )


class _ContaminationDetector:
    """A BM25 index of benchmark items, plus their word hashes for verifying candidates."""

    def __init__(self, items: pa.Table, rules: ContaminationConfig):
        self._rules = rules
        self._ids = items["item_id"].combine_chunks()
        self._questions = Words.folded(items["question"].combine_chunks()).hashes()
        self._answers = Words.folded(items["answer"].combine_chunks()).hashes()
        self._lengths = self._questions.counts + self._answers.counts

        chunks, self._item_of_part = [], []
        for item_idx in np.flatnonzero(
            self._lengths >= max(rules.min_item_words, 1)
        ).tolist():
            words = np.concatenate([self._questions[item_idx], self._answers[item_idx]])
            item_chunks = np.array_split(words, math.ceil(len(words) / rules.stride))
            chunks += item_chunks
            self._item_of_part += [item_idx] * len(item_chunks)
        word_hashes = np.concatenate([np.zeros(0, np.uint64), *chunks])
        self._index = Bm25Index(
            Lists(word_hashes, counts_to_offsets([len(chunk) for chunk in chunks]))
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of verified item matches for each text."""
        rules = self._rules
        words = Words.folded(texts).hashes()
        n_passages = np.maximum(-(-words.counts // rules.stride) - 1, 1)
        doc_indices = np.repeat(np.arange(len(texts)), n_passages)
        starts = concat_ranges(0, n_passages) * rules.stride
        lengths = np.minimum(words.counts[doc_indices] - starts, 2 * rules.stride)
        terms = self._index.terms(words.values)[
            concat_ranges(words.bounds[doc_indices] + starts, lengths)
        ]
        passages = Lists(terms, counts_to_offsets(lengths))

        best_metrics: dict[tuple[int, int], tuple[float, float, float]] = {}
        for passage_idx, chunk_idx, score in self._index.search(
            passages, rules.min_score
        ):
            doc_idx = doc_indices[passage_idx]
            item_idx = self._item_of_part[chunk_idx]
            start = starts[passage_idx]
            margin = self._lengths[item_idx]
            context = words[doc_idx][
                max(start - margin, 0) : start + lengths[passage_idx] + margin
            ]
            if overlaps := self._verified_overlaps(item_idx, context.tolist()):
                best_metrics[doc_idx, item_idx] = max(
                    best_metrics.get((doc_idx, item_idx), ()), (score, *overlaps)
                )

        pairs = sorted(best_metrics)
        matched_docs, matched_items = np.array(pairs, np.int64).reshape(-1, 2).T
        metrics = (
            np.array([best_metrics[pair] for pair in pairs])
            .reshape(-1, len(_METRIC_FIELDS))
            .T
        )
        matches = make_struct_array(
            item_id=self._ids.take(matched_items), **dict(zip(_METRIC_FIELDS, metrics))
        )
        return Lists(
            matches, counts_to_offsets(np.bincount(matched_docs, minlength=len(texts)))
        ).to_arrow()

    def _verified_overlaps(
        self, item_idx: int, context: list[int]
    ) -> tuple[float, float] | None:
        """Return the question and answer overlaps if they meet the thresholds, otherwise None."""
        rules = self._rules
        question = self._questions[item_idx].tolist()
        answer = self._answers[item_idx].tolist()
        q_overlap = _ngram_overlap(question or answer, context, rules.ngram_words)
        a_overlap = _ngram_overlap(answer or question, context, rules.ngram_words)
        is_match = (
            min(q_overlap, a_overlap) >= rules.min_overlap
            or q_overlap >= rules.min_question_alone
        )
        return (q_overlap, a_overlap) if is_match else None


def _ngram_overlap(reference: list[int], words: list[int], ngram_words: int) -> float:
    """Return the fraction of distinct ``reference`` n-grams that occur in ``words``.

    A reference shorter than ``ngram_words`` is treated as a single n-gram.
    """

    def ngrams(sequence: list[int]) -> set[tuple[int, ...]]:
        return set(
            zip(
                *(sequence[shift:] for shift in range(min(ngram_words, len(reference))))
            )
        )

    reference_ngrams = ngrams(reference)
    return len(reference_ngrams & ngrams(words)) / len(reference_ngrams)
