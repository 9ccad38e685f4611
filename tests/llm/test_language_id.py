import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from pitlens.llm import jobs
from pitlens.llm.corpus import Corpus, is_held_out
from pitlens.llm.language_id import fit_language_model, identify_languages
from tests.support.compare import values

SAMPLES = {
    "en": "The cat sat on the mat, and the other cat was thinking of the weather in winter.",
    "de": "Die Katze saß auf der Matte und dachte an das schöne Wetter im Winter.",
}


@pytest.fixture
def samples(docs_of):
    return docs_of(
        [*SAMPLES.values(), "zzz", "42", None], lang=[*SAMPLES, None, "xx", "en"]
    )


def test_predicts_held_out_languages_without_label_leakage(
    spark, small_corpus, tmp_path
):
    docs = Corpus(spark, small_corpus).documents
    masked_df = docs.withColumn(
        "lang", when(is_held_out(), "wrong").otherwise(col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = jobs.document_languages(spark, str(tmp_path)).where("held_out")
    pairs = values(predictions_df.join(docs, "doc_id"), "lang", "lang_pred")
    assert (
        sum(label == prediction for label, prediction in pairs)
        > 0.99 * len(pairs)
        > 200
    )


def test_evidence_matches_per_word_backoff_reference(samples):
    def extract_features(word: str, length: int) -> list[str]:
        padded = f" {word} " if length > 1 else word
        ngrams = [padded[i : i + length] for i in range(len(padded) - length + 1)]
        return ngrams if length else [word]

    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W\d_]+", text.lower())

    min_frequency, weights = 0.025, defaultdict(dict)
    for language, text in SAMPLES.items():
        for length in range(6):
            counts = Counter(
                f for word in tokenize(text) for f in extract_features(word, length)
            )
            for feature, count in counts.items():
                if count / counts.total() > min_frequency:
                    weights[length, feature][language] = math.log(
                        count / counts.total() / min_frequency
                    )

    def score_word(word: str, language: str) -> float:
        for length in (0, 5, 4, 3, 2, 1):
            if matches := [
                weights[length, f]
                for f in extract_features(word, length)
                if (length, f) in weights
            ]:
                return np.mean(
                    [lang_weights.get(language, 0) for lang_weights in matches]
                )
        return 0

    texts = [
        "THE winter",
        "Katzen denken",
        "mother's thoughts",
        "größer, x9q",
        "qqq",
        "",
    ]
    expected = [
        [sum(score_word(w, lang) for w in tokenize(text)) for lang in SAMPLES]
        for text in texts
    ]
    model = fit_language_model(samples, min_frequency=min_frequency)
    assert model.languages == ["en", "de"]
    assert model.evidence(pa.array(texts)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_handles_non_alphabetic_texts_ties_and_long_texts(samples, docs_of):
    text_with_german_suffix = "the cat " * 100_000 + "die Katze saß " * 200_000
    texts = [None, "", "12 !?", "́", "中文", "中文", text_with_german_suffix]
    docs = docs_of(texts, score=["mine"] * 7, spare_0=["mine"] * 7)
    result_df = identify_languages(docs, fit_language_model(samples))
    expected = [("und", 0.0)] * 4 + [("en", 0.5)] * 2 + [("de", 1.0)]
    assert [
        row[1:] for row in values(result_df, "doc_id", "lang_pred", "score")
    ] == expected
    assert set(values(result_df, "spare_0")) == {"mine"}


def test_model_fit_on_empty_input_predicts_undetermined(docs_of):
    model = fit_language_model(docs_of([], lang=[]))
    assert values(
        identify_languages(docs_of(["cat"]), model), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_languages(docs_of([]), model).isEmpty()


def test_fit_raises_when_model_exceeds_max_entries(samples):
    with pytest.raises(ValueError, match="min_frequency"):
        fit_language_model(samples, max_entries=10)
