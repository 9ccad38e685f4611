"""Classify document quality with regularized quadratic discriminant analysis (Friedman, 1989).

Good and poor documents are each modeled as a Gaussian over language-independent text features.
Good prose forms a tight cluster with low-quality text scattered around it, which per-class
covariances can capture but a linear decision boundary cannot.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    col,
    flatten,
    posexplode,
    transform,
)

from pitlens.llm.arrays import Lists
from pitlens.llm.batches import map_texts
from pitlens.llm.words import Words, byte_class

FEATURE_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    "short_words",
    "clause_ends",
    "distinct_words",
    "repeated_phrases",
    "capitals",
    "digits",
    "symbols",
)

_CLAUSE_ENDS = byte_class(".,;:?")
_SYMBOLS = byte_class(string.punctuation) & ~byte_class(".,;:?'\"-()")
_UPPERCASE = byte_class(string.ascii_uppercase)
_DIGITS = byte_class(string.digits)
_LINE_ENDS = byte_class("\n")
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3


def extract_text_features(text: Column | str) -> Column:
    """Extract the ``FEATURE_NAMES`` features of the full text, transformed to be roughly Gaussian.

    Sizes are log-transformed and proportions use the arcsine square root transform. A null or
    empty text yields zeros.
    """
    return map_texts(text, _compute_features, "array<double>")


def _compute_features(texts: pa.Array) -> pa.Array:
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    data = words.texts.values
    lengths = words.stops - words.starts
    n_words = hashes.counts
    word_bytes = hashes.sums(lengths)
    phrases = hashes.shingles(_PHRASE_WORDS)

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return words.texts.where(byte_mask[data]).counts

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    features = {
        "words": np.log1p(n_words),
        "word_length": np.log1p(word_bytes / np.maximum(n_words, 1)),
        "words_per_line": np.log1p(n_words / (count_bytes(_LINE_ENDS) + 1)),
        "short_words": arcsine_ratio(
            hashes.sums(lengths <= _SHORT_WORD_BYTES), n_words
        ),
        "clause_ends": arcsine_ratio(
            hashes.sums(_CLAUSE_ENDS[data[words.stops - 1]]), n_words
        ),
        "distinct_words": arcsine_ratio(hashes.distinct().counts, n_words),
        "repeated_phrases": arcsine_ratio(
            phrases.counts - phrases.distinct().counts, phrases.counts
        ),
        "capitals": arcsine_ratio(count_bytes(_UPPERCASE), word_bytes),
        "digits": arcsine_ratio(count_bytes(_DIGITS), word_bytes),
        "symbols": arcsine_ratio(count_bytes(_SYMBOLS), word_bytes),
    }
    matrix = np.column_stack([features[name] for name in FEATURE_NAMES])
    return Lists(
        matrix.ravel(), np.arange(len(texts) + 1) * len(FEATURE_NAMES)
    ).to_arrow()


class Gaussian:
    """Multivariate normal distribution with a Cholesky factor precomputed for repeated scoring."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray):
        self.mean = mean
        self.cholesky = np.linalg.cholesky(covariance)
        self._whitening = np.linalg.inv(self.cholesky).T
        self._half_log_determinant = np.log(np.diag(self.cholesky)).sum()

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all distributions."""
        squared_mahalanobis = (((points - self.mean) @ self._whitening) ** 2).sum(
            axis=1
        )
        return -squared_mahalanobis / 2 - self._half_log_determinant


@dataclass(frozen=True)
class QualityClassifier:
    """Class distributions for poor and good documents, and the prior log odds of the good class."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    def score(self, features: Column | str) -> Column:
        """Return the probability that a document is good, from ``extract_text_features`` output."""

        def predict_proba(vectors: pa.Array) -> pa.Array:
            points = Lists.of_arrow(vectors).values.reshape(
                len(vectors), len(FEATURE_NAMES)
            )
            log_likelihood_ratio = self.good.log_density(
                points
            ) - self.poor.log_density(points)
            return pa.array(
                np.exp(-np.logaddexp(0, -log_likelihood_ratio - self.prior_log_odds))
            )

        return arrow_udf(predict_proba, "double")(features)


def fit_classifier(
    examples: DataFrame, pooling: float = 0.25, ridge: float = 0.1
) -> QualityClassifier:
    """Fit on all ``examples``, which must have ``statistics`` and a ``label`` (1 good, 0 poor).

    Rows with a null or any other label are ignored, and duplicate rows are counted each time. If
    either class is missing, every text scores the smoothed fraction of good examples, or 0.5 if
    there are no examples.

    Args:
        pooling: shrinkage of each class covariance towards the pooled covariance.
        ridge: further shrinkage towards the diagonal matrix of overall variances.
    """
    moments = _compute_moments(examples)
    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = Gaussian(
            np.zeros(len(FEATURE_NAMES)), np.eye(len(FEATURE_NAMES))
        )
        return QualityClassifier(standard_normal, standard_normal, prior_log_odds)

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    _, overall_cov = _mean_and_covariance(moments.sum(axis=0))
    # The variance floor keeps the matrix positive definite when a feature is constant.
    diagonal = np.diag(np.maximum(np.diag(overall_cov), 1e-4))
    poor, good = (
        Gaussian(
            mean,
            (1 - ridge) * ((1 - pooling) * cov + pooling * pooled_cov)
            + ridge * diagonal,
        )
        for mean, cov in zip(means, covariances)
    )
    return QualityClassifier(poor, good, prior_log_odds)


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of ``[1, *statistics]`` with itself for each label."""
    augmented = array_prepend("statistics", 1.0)
    outer_product = transform("point", lambda a: transform("point", lambda b: a * b))
    sums = (
        examples.where(col("label").isin(0, 1))
        .select(col("label").cast("int"), augmented.alias("point"))
        .select("label", posexplode(flatten(outer_product)).alias("cell", "product"))
        .groupBy("label", "cell")
        .sum("product")
    )
    dim = len(FEATURE_NAMES) + 1
    moments = np.zeros((2, dim * dim))
    for label, cell, total in sums.collect():
        moments[label, cell] = total
    return moments.reshape(2, dim, dim)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    normalized = moments / moments[0, 0]
    mean = normalized[0, 1:]
    return mean, normalized[1:, 1:] - np.outer(mean, mean)
