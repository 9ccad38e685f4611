"""Classifiers trained on the roster's known roles and teams.

Some labelled rows are held out: their labels are used only for evaluation, never for training.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    substring,
)

from pitlens.operators.coplay import join_player_columns
from pitlens.rules import CASUAL_ROLE
from pitlens.schemas import PLAYER_PAIR_KEY
from pitlens.storage import SharedPath, materialize

log = logging.getLogger(__name__)

# Players whose id ends in one of these characters are held out.
HELD_OUT_ID_SUFFIXES = ("0", "5")

MAX_ROLES = 1000


def _is_held_out(player_id_col: str) -> Column:
    return substring(player_id_col, -1, 1).isin(*HELD_OUT_ID_SUFFIXES).alias("held_out")


def score_card_counters(
    behaviour: DataFrame, players: DataFrame, model_folder: str
) -> DataFrame:
    """Score each registered player in ``behaviour`` with the probability of a non-casual role."""
    label = (col("player_role") != CASUAL_ROLE).alias("is_counter")
    labels = players.select("player_id", _is_held_out("player_id"), label)
    return _score_binary(
        behaviour.join(labels, "player_id"), ["player_id"], "is_counter", model_folder
    )


def score_teammates(
    behaviour: DataFrame, players: DataFrame, model_folder: str
) -> DataFrame:
    """Score each registered pair in ``behaviour`` with the probability of being teammates."""
    label = (col("team_id_1") == col("team_id_2")).eqNullSafe(True).alias("same_team")
    examples = join_player_columns(
        behaviour, players.select("player_id", "team_id")
    ).select(*behaviour.columns, _is_held_out("player_id_1"), label)
    return _score_binary(examples, PLAYER_PAIR_KEY, "same_team", model_folder)


def predict_roles(
    behaviour: DataFrame,
    players: DataFrame,
    model_folder: str,
    max_roles: int = MAX_ROLES,
) -> DataFrame:
    """Predict a role for each registered player in ``behaviour``, from those seen in training.

    Raises:
        ValueError: if there are more than ``max_roles`` roles, as the model stores weights for each.
    """
    labels = players.select("player_id", _is_held_out("player_id"), "player_role")
    examples = behaviour.join(labels, "player_id")
    scored, roles = _fit_and_score(
        examples, ["player_id"], "player_role", model_folder, max_roles
    )
    predicted_index = array_position("beliefs", array_max("beliefs")) - 1
    role = get(lit(roles).cast("array<string>"), predicted_index).alias(
        "predicted_role"
    )
    predictions = scored.select("player_id", "held_out", "player_role", role)
    _report_metrics(
        predictions, col("predicted_role") == col("player_role"), model_folder
    )
    return predictions


def _score_binary(
    examples: DataFrame, key_cols: Sequence[str], label_col: str, model_folder: str
) -> DataFrame:
    scored, classes = _fit_and_score(
        examples, key_cols, label_col, model_folder, max_classes=2
    )
    if True in classes:
        score = get("beliefs", classes.index(True))
    else:
        score = lit(0.0 if classes else 0.5)
    scored = scored.select(*key_cols, "held_out", label_col, score.alias("score"))
    _report_metrics(
        scored,
        (col("score") > 0.5) == col(label_col),
        model_folder,
        ranked_label=label_col,
    )
    return scored


def _fit_and_score(
    examples: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    model_folder: str,
    max_classes: int,
) -> tuple[DataFrame, list]:
    """Train and save a model, then score all examples with the saved copy.

    Every column except the keys, the label and ``held_out`` is a feature. Returns the examples with
    class probabilities in ``beliefs``, and the class list. With fewer than two classes, training
    is skipped and the saved class list serves as the model.
    """
    feature_cols = [
        name
        for name in examples.columns
        if name not in (*key_cols, label_col, "held_out")
    ]
    examples = materialize(examples).withColumn(
        "features", array_to_vector(array(*feature_cols))
    )
    training = examples.where(~col("held_out"))
    classes = _collect_classes(training, label_col, max_classes)
    metadata = {"features": feature_cols, "classes": classes}
    SharedPath(examples.sparkSession, model_folder).publish_json(
        "inputs.json", metadata
    )
    if len(classes) < 2:
        return examples.withColumn("beliefs", array(lit(1.0))), classes

    class_index = array_position(lit(classes), col(label_col)) - 1
    estimator = LogisticRegression(regParam=0.01, maxIter=40, tol=1e-4)
    model = estimator.fit(training.select("features", class_index.alias("label")))
    model.save(f"{model_folder}/model")
    scored = LogisticRegressionModel.load(f"{model_folder}/model").transform(examples)
    return scored.withColumn("beliefs", vector_to_array(col("probability"))), classes


def _collect_classes(training: DataFrame, label_col: str, max_classes: int) -> list:
    classes = sorted(
        row[0] for row in training.select(label_col).distinct().take(max_classes + 1)
    )
    if len(classes) > max_classes:
        raise ValueError(
            f"{label_col} has more than {max_classes} values, so it is not a class label"
        )
    return classes


def _report_metrics(
    scored: DataFrame,
    is_correct: Column,
    model_folder: str,
    ranked_label: str | None = None,
) -> None:
    """Log metrics for the held-out rows and save them next to the model as ``quality.json``."""
    held_out = scored.where("held_out")
    num_rows, accuracy, num_positives = held_out.agg(
        count("*"), avg(is_correct.cast("int")), count_if(ranked_label or lit(False))
    ).first()
    metrics = {"held_out_rows": num_rows, "accuracy": accuracy}
    if 0 < num_positives < num_rows:
        scores_and_labels = held_out.select(
            "score", col(ranked_label).cast("double").alias("label")
        )
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        metrics["roc_auc"] = evaluator.evaluate(scores_and_labels)
    log.info("%s: %s", model_folder, metrics)
    SharedPath(scored.sparkSession, model_folder).publish_json("quality.json", metrics)
