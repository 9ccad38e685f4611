"""Specs for the result tables shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from pitlens import schemas
from pitlens.operators.detectors import ALERT_KEY
from pitlens.rules import METRIC_COLUMNS
from pitlens.sinks.database import MirrorSpec
from pitlens.sinks.table import TableSpec, first_written, write_order

# Unrounded alerts. Each key keeps its maximum confidence and score, regardless of write order.
ALERTS = TableSpec(
    "alerts",
    {
        "player_id": "string",
        "anomaly_type": "string",
        "anomaly_detected_at": "timestamp",
        "anomaly_confidence": "double",
        "score": "double",
    },
    ALERT_KEY,
    dated_by="anomaly_detected_at",
    date_column="detection_date",
    merge=lambda: {
        "anomaly_confidence": F.max("anomaly_confidence"),
        "score": F.max("score"),
    },
)


def _anomaly_merge_rules() -> dict[str, Column]:
    """Return the per-column merge rules for player anomalies.

    The score, the confidence and the detector's own metrics come from the highest-scoring version.
    Other columns keep their first written value. Imported rows have no ``score``, so any detector
    result takes precedence over them, even one with lower confidence.
    """
    priority = struct("score", write_order())
    rules = {
        name: first_written(name) for name in schemas.ANOMALIES if name not in ALERT_KEY
    }
    for anomaly_type, metric_cols in METRIC_COLUMNS.items():
        for name in metric_cols:
            matches_type = col("anomaly_type") == anomaly_type
            rules[name] = when(matches_type, max_by(name, priority)).otherwise(
                rules[name]
            )
    rules["anomaly_confidence"] = max_by("anomaly_confidence", priority)
    return rules | {"score": F.max("score")}


# Rounded alerts with one column per metric, read by the dashboard and the team job.
PLAYER_ANOMALIES = TableSpec(
    "player_anomalies",
    schemas.ANOMALIES | {"score": "double"},
    ALERT_KEY,
    dated_by="anomaly_detected_at",
    date_column="detection_date",
    merge=_anomaly_merge_rules,
)

GAME_EVENTS = TableSpec(
    "game_events",
    {
        "event_id": "string",
        "event_time": "timestamp",
        "table_id": "string",
        "round_id": "string",
        "event_type": "string",
        "player_id": "string",
        "summary": "string",
        "bankroll_after": "decimal(12,2)",
    },
    ("event_id", "event_time"),
    dated_by="event_time",
)

# Investigators can rename teams, so upserts preserve the existing name.
DETECTED_TEAMS = TableSpec(
    "detected_teams",
    schemas.TEAMS,
    ("detected_team_id",),
    merge=lambda: {"team_name": first_written("team_name")},
)

QUARANTINE = TableSpec(
    "quarantine",
    schemas.WIRE_MESSAGES | {"reason": "string", "schema_id": "bigint"},
    schemas.MESSAGE_KEY,
    dated_by="arrived_at",
    date_column="arrival_date",
)

EVENT_ARCHIVES = {
    name: TableSpec(
        name, layout | {"event_time": "timestamp"}, GAME_EVENTS.key, "event_time"
    )
    for name, layout in schemas.EVENT_TABLES.items()
}

PLAYERS = TableSpec("players", schemas.PLAYERS, ("player_id",))
GAMING_TABLES = TableSpec("gaming_tables", schemas.GAMING_TABLES, ("table_id",))


def _build_overwrite_mirror(spec: TableSpec, *preserved_cols: str) -> MirrorSpec:
    update_cols = (
        name for name in spec.layout if name not in (*spec.key, *preserved_cols)
    )
    return MirrorSpec(spec.layout, {name: f"excluded.{name}" for name in update_cols})


def _build_anomaly_mirror() -> MirrorSpec:
    """Build the mirror spec for the dashboard's anomaly columns.

    Upserts update only the confidence and the metrics for the row's anomaly type.
    """
    updates = {
        name: f"CASE WHEN excluded.anomaly_type = '{anomaly_type}' "
        f"THEN excluded.{name} ELSE {PLAYER_ANOMALIES.name}.{name} END"
        for anomaly_type, metric_cols in METRIC_COLUMNS.items()
        for name in metric_cols
    }
    updates["anomaly_confidence"] = "excluded.anomaly_confidence"
    return MirrorSpec(schemas.ANOMALIES, updates)


# Tables mirrored to the dashboard database.
MIRROR_SPECS = {
    PLAYER_ANOMALIES.name: _build_anomaly_mirror(),
    DETECTED_TEAMS.name: _build_overwrite_mirror(DETECTED_TEAMS, "team_name"),
    GAME_EVENTS.name: _build_overwrite_mirror(GAME_EVENTS),
    PLAYERS.name: _build_overwrite_mirror(PLAYERS),
    GAMING_TABLES.name: _build_overwrite_mirror(GAMING_TABLES),
}
