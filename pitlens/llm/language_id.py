"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known character 5-grams, backing off to 4-grams
if there are none, and so on down to unigrams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from pitlens.llm.arrays import (
    Lists,
    counts_to_offsets,
    hash_spans,
    concat_ranges,
    run_start_mask,
)
from pitlens.llm.batches import (
    limit_arrow_batch_bytes,
    map_texts,
    sanitize_utf8,
    iter_slices,
    make_struct_array,
)
from pitlens.llm.columns import expand_struct
from pitlens.llm.words import Words
from pitlens.operators.skew import skew_join
from pitlens.storage import materialize, scratch_scope

UNDETERMINED = "und"

_WHOLE_WORD = 0
_BACKOFF_ORDER = (_WHOLE_WORD, 5, 4, 3, 2, 1)

# Each distinct word is processed once per slice, so larger slices reduce repeated work.
_SLICE_BYTES = 2**22


@dataclass
class LanguageModel:
    """A vocabulary of word and n-gram features with sparse per-language weights.

    Attributes:
        languages: sorted by training word count, descending. Tied scores go to the earlier one.
        features: distinct hashes of the words and n-grams in the vocabulary.
        speakers: for each feature, the indices into ``languages`` of those that include it.
        gains: for each ``speakers`` entry, the log frequency minus that of an unseen feature.
    """

    languages: list[str]
    features: np.ndarray
    speakers: Lists
    gains: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        labels = pa.array([*self.languages, UNDETERMINED])
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.array(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            logits = self.evidence(texts)[has_letter]
            label_indices[has_letter] = logits.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(logits.T - logits.max(axis=1)).sum(axis=0)
        return make_struct_array(lang_pred=labels.take(label_indices), score=scores)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the sum of word gains for each text and language."""
        words = Words.of_letters(texts)
        encoded = pc.dictionary_encode(words.strings())
        word_ids = Lists(encoded.indices.to_numpy(), words.bounds)
        gains_by_language = self._word_gains(encoded.dictionary)
        return np.column_stack(
            [word_ids.sums(gains[word_ids.values]) for gains in gains_by_language]
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(self.languages), len(words)), np.float32)
        unscored = np.arange(len(words))
        for ngram_size in _BACKOFF_ORDER:
            features = _hash_features(words.take(unscored), ngram_size)
            feature_indices = self._places.get_indexer(features.values)
            known_features = Lists(feature_indices, features.bounds).where(
                feature_indices >= 0
            )
            language_counts = self.speakers.counts[known_features.values]
            entry_indices = concat_ranges(
                self.speakers.bounds[known_features.values], language_counts
            )
            word_indices = np.repeat(known_features.owners, language_counts)
            flat_indices = (
                self.speakers.values[entry_indices].astype(np.int64) * len(words)
                + unscored[word_indices]
            )
            contributions = (
                self.gains[entry_indices] / known_features.counts[word_indices]
            )
            np.add.at(gains.reshape(-1), flat_indices, contributions.astype(np.float32))
            unscored = unscored[known_features.counts == 0]
        return gains

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.features)


def fit_language_model(
    examples: DataFrame, min_frequency: float = 5e-6, max_entries: int = 20_000_000
) -> LanguageModel:
    """Fit a model on the full ``text`` of all ``examples`` with a non-null ``lang``.

    Each language keeps the words and n-grams whose relative frequency exceeds ``min_frequency``,
    and uses that frequency for all others. This bounds the model at ``6 / min_frequency`` entries
    per language, regardless of corpus size. Duplicate rows are counted each time, and languages
    whose texts contain no letters are omitted.

    Raises:
        ValueError: if there are so many languages that the model would exceed ``max_entries``.
    """
    limit_arrow_batch_bytes()
    labelled = examples.where(col("lang").isNotNull())
    sum_counts = F.sum("uses").alias("uses")
    with scratch_scope():
        counts = materialize(
            labelled.select(
                sanitize_utf8("lang").alias("lang"), sanitize_utf8("text").alias("text")
            )
            .mapInArrow(_count_words, "lang string, word string, uses long")
            .groupBy("lang", "word")
            .agg(sum_counts)
            .mapInArrow(
                _count_features, "lang string, length long, feature long, uses long"
            )
            .groupBy("lang", "length", "feature")
            .agg(sum_counts)
        )
        totals = materialize(
            counts.groupBy("lang", "length").agg(F.sum("uses").alias("total"))
        )
        gain = log(col("uses") / col("total") / min_frequency).cast("float")
        feature_gains = skew_join(counts, totals, ["lang", "length"]).withColumn(
            "gain", gain
        )
        vocabulary = feature_gains.where(col("gain") > 0).select(
            "lang", "feature", "gain"
        )
        if (n_entries := vocabulary.count()) > max_entries:
            raise ValueError(
                f"the model would have {n_entries} entries; raise min_frequency"
            )
        language_sort_keys = totals.where(col("length") == _WHOLE_WORD).select(
            -col("total"), "lang"
        )
        languages = [language for _, language in sorted(language_sort_keys.collect())]
        table = vocabulary.toArrow().sort_by("feature")

    features = table["feature"].to_numpy()
    run_starts = np.flatnonzero(run_start_mask(features))
    language_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    languages_by_feature = Lists(language_indices, np.append(run_starts, len(features)))
    return LanguageModel(
        languages, features[run_starts], languages_by_feature, table["gain"].to_numpy()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each row's full ``text``, and its ``score``.

    The score is that language's probability among the model's languages. A null text, a text with
    no letters, or a model with no languages yields ``und`` and 0. A text with only unseen letters
    gets the most common language, with uniform probability. Both columns overwrite any existing
    columns with the same names.
    """
    prediction = map_texts(
        "text", model.predict, "lang_pred string, score double", _SLICE_BYTES
    )
    return expand_struct(docs, prediction)


def _hash_features(words: pa.Array, ngram_size: int) -> Lists:
    """Hash each word or its character n-grams. For n > 1, spaces mark the word boundaries."""
    if ngram_size > 1:
        space = pa.scalar(" ", words.type)
        separator = pa.scalar("", words.type)
        words = pc.binary_join_element_wise(space, words, space, separator)
    word_bytes = Lists.of_utf8(words)
    if ngram_size == _WHOLE_WORD:
        counts = np.ones(len(words), int)
        starts = word_bytes.bounds[:-1]
        stops = word_bytes.bounds[1:]
    else:
        char_offsets = np.append(
            np.flatnonzero(word_bytes.values & 0xC0 != 0x80), len(word_bytes.values)
        )
        word_bounds = np.searchsorted(char_offsets, word_bytes.bounds)
        counts = np.maximum(np.diff(word_bounds) - ngram_size + 1, 0)
        ngram_starts = concat_ranges(word_bounds[:-1], counts)
        starts = char_offsets[ngram_starts]
        stops = char_offsets[ngram_starts + ngram_size]
    hashes = hash_spans(word_bytes.values, starts, stops) + ngram_size
    return Lists(hashes.view(np.int64), counts_to_offsets(counts))


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            words, counts = (
                Words.of_letters(batch["text"][row_slice])
                .strings()
                .value_counts()
                .flatten()
            )
            languages = pa.repeat(language, len(words))
            words = words.cast(language.type)
            yield pa.record_batch({"lang": languages, "word": words, "uses": counts})


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for ngram_size in _BACKOFF_ORDER:
            features = _hash_features(batch["word"], ngram_size)
            codes, unique_features = pd.factorize(features.values)
            counts = np.bincount(codes, batch["uses"].to_numpy()[features.owners])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(unique_features)),
                    "length": np.full(len(unique_features), ngram_size),
                    "feature": unique_features,
                    "uses": counts.astype(np.int64),
                }
            )
