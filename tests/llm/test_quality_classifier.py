import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pitlens.llm import jobs
from pitlens.llm.corpus import Corpus, is_held_out
from pitlens.llm.quality_classifier import (
    FEATURE_NAMES,
    fit_classifier,
    extract_text_features,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import collect_records, values

EXAMPLE_SCHEMA = "id long, statistics array<double>, label int"


def test_held_out_recall_is_high_for_both_classes(spark, large_corpus):
    scored_df = jobs.quality_scores(spark, large_corpus)
    rows = collect_records(
        scored_df.join(Corpus(spark, large_corpus).labels, "doc_id", "left")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and row["quality"] == label
        ]
        assert predictions.count(label) > 0.97 * len(predictions)


def test_held_out_labels_do_not_affect_scores(spark, small_corpus, tmp_path):
    corpus = Corpus(spark, small_corpus)
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    corpus.labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corpus.documents.select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        dict(values(jobs.quality_scores(spark, corpus_dir), "doc_id", "score"))
        for corpus_dir in (small_corpus, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_scores_match_regularized_discriminant_analysis_reference(spark):
    rng = np.random.default_rng(1)
    n_features = len(FEATURE_NAMES)
    class_samples = [
        rng.normal(0.3, 1.4, (60, n_features)),
        rng.normal(0, 1, (140, n_features)),
    ]
    features = np.concatenate(class_samples)
    labels = [0] * 60 + [1] * 140
    rows = [
        *zip(range(200), features.tolist(), labels),
        (200, [9.0] * n_features, None),
    ]
    train_df = spark.createDataFrame(rows, EXAMPLE_SCHEMA)
    classifier = fit_classifier(train_df, pooling=0.5, ridge=0.2)

    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = 0.3 * class_covs[0] + 0.7 * class_covs[1]
    densities = []
    for samples, class_cov in zip(class_samples, class_covs):
        shrunk_cov = 0.8 * (class_cov + pooled_cov) / 2 + 0.2 * np.diag(
            features.var(axis=0)
        )
        centered = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )
    scored_df = train_df.dropna().withColumn("score", classifier.score("statistics"))
    expected = densities[1] / sum(densities)
    assert [score for _, score in values(scored_df, "id", "score")] == pytest.approx(
        expected
    )


def test_text_features_match_hand_computed_values(docs_of):
    [actual] = values(
        docs_of(["Go go go go\n42$$ stop."]).select(extract_text_features("text")), "*"
    )
    ratios = [4 / 6, 1 / 6, 4 / 6, 0, 1 / 17, 2 / 17, 2 / 17]
    log_sizes = [math.log1p(size) for size in (6, 17 / 6, 3)]
    assert actual == pytest.approx(
        log_sizes + [math.asin(ratio**0.5) for ratio in ratios]
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([None, 7], 0.5), ([1, 1, 1], 0.8), ([0, 1, 0, 1], 0.5)],
)
def test_scores_equal_prior_when_training_data_is_uninformative(
    spark, docs_of, labels, expected
):
    rows = [(0, [1.0] * len(FEATURE_NAMES), label) for label in labels]
    classifier = fit_classifier(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    texts = [*EDGE_CASE_TEXTS, generate_text(200_000, "long")]
    scores = values(
        docs_of(texts).select(classifier.score(extract_text_features("text"))), "*"
    )
    assert scores == pytest.approx([expected] * len(texts))
