"""Rule-based quality filtering using only Spark built-in functions.

Two base rules reject texts that are too short or too repetitive. The rest are scored by a
likelihood ratio (Xie et al., 2023): unigrams and bigrams are hashed into a fixed number of buckets,
and one multinomial over the buckets is fitted to trusted documents and another to the whole corpus.
A text is dropped if its n-grams are, on average, clearly less likely under the trusted model.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    nvl,
    pmod,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from pitlens.llm.columns import broadcast_if_small, expand_struct

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"

# Log ratios are stored as integer multiples of this, so their sum and the filter result are exact.
_NATS_PER_UNIT = 1e-4


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter.

    Attributes:
        min_words: minimum word count.
        max_repeat_percent: maximum percentage of words covered by repeated trigrams.
        min_log_ratio: minimum mean log ratio per n-gram, in nats. The default is negative because
            in a clean corpus the two multinomials agree and every text scores about zero.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.1


@dataclass(frozen=True)
class LogRatios:
    """Log ratio of trusted to raw probability for each hash bucket, in fixed-point units."""

    units: tuple[int, ...]

    def mean(self, ngrams: Column) -> Column:
        """Return the mean log ratio of an array of n-gram hashes in nats, or 0 if it is empty."""
        # Spark constant-folds this into one array, which is much faster than building from a list.
        lookup_table = from_json(lit(json.dumps(self.units)), "array<int>")
        total = aggregate(
            ngrams,
            lit(0).cast("long"),
            lambda acc, ngram: acc + lookup_table[_bucket(ngram, len(self.units))],
        )
        return total * _NATS_PER_UNIT / greatest(size(ngrams), lit(1))


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 2**16,
    smoothing: float = 10.0,
) -> LogRatios:
    """Fit n-gram log ratios of documents with a ``doc_id`` in ``trusted_ids`` against all ``docs``.

    Raw counts are scaled to the trusted total before ``smoothing`` is added to every bucket of both
    distributions, so rare buckets stay neutral. Duplicate documents are counted each time, while
    duplicate or null trusted ids are ignored. Without trusted words, all log ratios are zero and
    only the base rules apply.
    """
    trusted = broadcast_if_small(trusted_ids.select("doc_id").distinct())
    texts = docs.select("doc_id", "text").join(
        trusted.withColumn("is_trusted", lit(True)), "doc_id", "left"
    )
    word = xxhash64("word")
    next_word = xxhash64(get("words", col("place") + 1))
    counts = (
        texts.select("is_trusted", _split_words(col("text")).alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .where(col("word").isNotNull())
        .select(
            "is_trusted", stack(lit(2), word, xxhash64(word, next_word)).alias("ngram")
        )
        .groupBy(_bucket(col("ngram"), buckets))
        .agg(F.count("is_trusted").alias("target"), F.count("*").alias("raw"))
        .collect()
    )
    scale = sum(row.target for row in counts) / max(sum(row.raw for row in counts), 1)
    units = [0] * buckets
    for bucket, trusted_count, raw_count in counts:
        ratio = (trusted_count + smoothing) / (raw_count * scale + smoothing)
        units[bucket] = round(math.log(ratio) / _NATS_PER_UNIT)
    return LogRatios(tuple(units))


def evaluate_quality(
    docs: DataFrame,
    ratios: LogRatios,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over each row's full ``text``.

    Words are split on ASCII whitespace. The new columns overwrite any with the same name:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of characters in ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by repeated trigrams;
    - ``log_ratio``: the mean log likelihood ratio of the unigrams and bigrams;
    - ``base_failed`` and ``kept``: the filter results. A text exactly at a threshold passes.

    A null or blank text scores zero on every metric and fails. Identical texts get the same result.
    """
    return expand_struct(docs, _build_quality_report(col("text"), ratios, thresholds))


def filter_by_quality(
    docs: DataFrame,
    ratios: LogRatios,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with their columns unchanged."""
    return docs.where(_build_quality_report(col("text"), ratios, thresholds)["kept"])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return transform(array(value), body)[0]


def _split_words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), _SPACE), "")


def _bucket(ngram: Column, buckets: int) -> Column:
    return pmod(ngram, lit(buckets)).cast("int")


def _extend_ngram_hashes(hashes: Column, words: Column, offset: int) -> Column:
    """Combine each hash with the word ``offset`` positions ahead, or an end-of-text sentinel."""
    end_of_text = xxhash64(lit(None).cast("string"))
    shifted = F.slice(words, offset + 1, size(words))
    return zip_with(
        hashes, shifted, lambda prefix, word: xxhash64(prefix, nvl(word, end_of_text))
    )


def _build_quality_report(
    text: Column, ratios: LogRatios, thresholds: QualityThresholds
) -> Column:
    text = coalesce(text, lit(""))

    def build_metrics_struct(words: Column, bigrams: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(regexp_replace(text, _SPACE, "")),
            "n_symbols": length(regexp_replace(text, f"[^{_SYMBOLS}]+", "")),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_trigram_words(
                _extend_ngram_hashes(bigrams, words, 2)
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            _let(concat(words, bigrams), ratios.mean).alias("log_ratio"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > thresholds.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < thresholds.min_words) | is_repetitive
        passed = ~base_failed & (metrics["log_ratio"] >= thresholds.min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    def compute_metrics(words: Column) -> Column:
        return _let(
            _extend_ngram_hashes(words, words, 1),
            lambda bigrams: build_metrics_struct(words, bigrams),
        )

    word_hashes = transform(_split_words(text), lambda word: xxhash64(word))
    return _let(_let(word_hashes, compute_metrics), apply_thresholds)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))
    return _let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_trigram_words(trigram_hashes: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting makes duplicate trigrams adjacent, which keeps this fast on long, repetitive texts.
    """
    indexed = transform(
        trigram_hashes, lambda key, pos: struct(key.alias("key"), pos.alias("at"))
    )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, idx: Column) -> Column:
            before = get(trigrams, idx - 1)
            after = get(trigrams, idx + 1)
            return (trigram["key"] == before["key"]) | (trigram["key"] == after["key"])

        positions = transform(
            F.filter(trigrams, is_duplicate)["at"], lambda pos: sequence(pos, pos + 2)
        )
        return size(array_distinct(flatten(positions)))

    return _let(sort_array(indexed), count_covered_words)
