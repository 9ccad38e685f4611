"""Unsupervised models for betting-style clustering and outlier detection."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    count,
    covar_pop,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from pitlens.functions.stats import has_multiple_values
from pitlens.storage import SharedPath, materialize


def assign_clusters(
    df: DataFrame, feature_cols: Sequence[str], k: int, model_dir: str
) -> DataFrame:
    """Fit k-means on the standardised features and add a ``cluster_id`` column.

    Saves the scaling parameters and the centres, in original feature units, to ``centres.json``.
    """
    df = materialize(df)
    row_count, means, scales = df.agg(
        count("*"),
        array(*(avg(name) for name in feature_cols)),
        array(
            *(
                when(has_multiple_values(name), stddev_pop(name)).otherwise(1.0)
                for name in feature_cols
            )
        ),
    ).first()
    if not row_count:
        return df.withColumn("cluster_id", lit(0))

    standardised_cols = (
        (F.col(name) - mean) / scale
        for name, mean, scale in zip(feature_cols, means, scales)
    )
    features_df = df.withColumn("features", array_to_vector(array(*standardised_cols)))
    model = KMeans(k=k, seed=21, maxIter=50, tol=1e-2, predictionCol="cluster_id").fit(
        features_df
    )
    centres = [(centre * scales + means).tolist() for centre in model.clusterCenters()]
    model_params = {
        "features": list(feature_cols),
        "means": means,
        "scales": scales,
        "centres": centres,
    }
    SharedPath(df.sparkSession, model_dir).publish_json("centres.json", model_params)
    return model.transform(features_df).drop("features")


def score_outliers(
    df: DataFrame,
    feature_cols: Sequence[str],
    model_dir: str,
    outlier_fraction: float = 0.01,
) -> DataFrame:
    """Score each row by its Mahalanobis distance from the fitted feature distribution.

    This also detects unusual combinations of individually normal values. The mean and covariance
    are refitted without the most distant rows, so extreme outliers cannot inflate the covariance
    and mask others. Adds ``outlier_score``, ``is_outlier`` (the top ``outlier_fraction`` of scores)
    and ``main_reason`` (the feature with the largest absolute z-score). Saves the fitted parameters
    to ``usual.json``.
    """
    df = materialize(df)
    initial_score = _mahalanobis_distance(
        feature_cols, *_mean_and_covariance(df, feature_cols)
    )
    means, covariance = _mean_and_covariance(
        df.where(initial_score <= _approx_quantile(df, initial_score, 0.975)),
        feature_cols,
    )
    score = _mahalanobis_distance(feature_cols, means, covariance)
    threshold = _approx_quantile(df, score, 1 - outlier_fraction)

    model_params = {
        "features": list(feature_cols),
        "means": means.tolist(),
        "covariance": covariance.tolist(),
        "threshold": threshold,
    }
    SharedPath(df.sparkSession, model_dir).publish_json("usual.json", model_params)
    z_scores = (
        struct(
            (F.abs(F.col(name) - mean) / scale).alias("z"), lit(name).alias("feature")
        )
        for name, mean, scale in zip(
            feature_cols, means.tolist(), np.sqrt(np.diag(covariance)).tolist()
        )
    )
    return df.withColumn("outlier_score", score).withColumns(
        {
            "is_outlier": F.col("outlier_score") > threshold,
            "main_reason": array_max(array(*z_scores))["feature"],
        }
    )


def _mean_and_covariance(
    df: DataFrame, feature_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and covariance matrix, ridge-regularised to keep it invertible."""
    feature_pairs = combinations_with_replacement(feature_cols, 2)
    stats = df.agg(
        array(*(avg(name) for name in feature_cols)),
        array(*(covar_pop(*pair) for pair in feature_pairs)),
    ).first()
    means, upper_triangle = (np.nan_to_num(np.array(values, float)) for values in stats)
    covariance = np.zeros((len(feature_cols), len(feature_cols)))
    covariance[np.triu_indices(len(feature_cols))] = upper_triangle
    ridge = np.diag(1e-4 + 1e-9 * np.diag(covariance))
    return means, covariance + np.triu(covariance, 1).T + ridge


def _mahalanobis_distance(
    feature_cols: Sequence[str], means: np.ndarray, covariance: np.ndarray
) -> Column:
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    centred_cols = [
        F.col(name) - mean for name, mean in zip(feature_cols, means.tolist())
    ]
    whitened_cols = (
        sum(value * weight for value, weight in zip(centred_cols[: i + 1], row))
        for i, row in enumerate(whitening_matrix)
    )
    return sqrt(sum(col**2 for col in whitened_cols))


def _approx_quantile(df: DataFrame, value: Column, probability: float) -> float:
    return df.agg(percentile_approx(value, probability)).first()[0] or 0.0
