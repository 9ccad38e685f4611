"""DuckDB reference queries for the dashboard."""

from pitlens.plans.common_sql import (
    AS_OF_US,
    FEED_EVENTS,
    HOUR_US,
    STORED_ALERTS,
    exact_ratio,
    in_last_day,
    round_half_up,
)
from pitlens.plans.detection_sql import ALERTS
from pitlens.plans.feed_sql import GAME_FEED

_RECENT_ALERTS = f"(SELECT * FROM {STORED_ALERTS} WHERE {in_last_day('detected_us')})"

HEADLINE_FIGURES = f"""
SELECT count(*) AS total_anomalies, count(DISTINCT player_id) AS unique_players,
       count(*) FILTER (anomaly_confidence > 0.8) AS high_confidence,
       100 * avg(anomaly_confidence) AS avg_confidence,
       count(*) FILTER (anomaly_type = 'CARD_COUNTING') AS card_counting,
       count(*) FILTER (anomaly_type = 'HIGH_BET_SPREAD') AS high_bet_spread,
       count(*) FILTER (anomaly_type = 'WONGING_ENTRY_ANOMALY') AS wonging_entry
FROM {_RECENT_ALERTS}"""

TOTAL_ANOMALIES = f"SELECT total_anomalies FROM ({HEADLINE_FIGURES})"
UNIQUE_FLAGGED_PLAYERS = f"SELECT unique_players FROM ({HEADLINE_FIGURES})"
HIGH_CONFIDENCE_ALERTS = f"SELECT high_confidence FROM ({HEADLINE_FIGURES})"
AVG_CONFIDENCE = f"SELECT avg_confidence FROM ({HEADLINE_FIGURES})"
ANOMALIES_BY_TYPE = f"""
SELECT card_counting, high_bet_spread, wonging_entry FROM ({HEADLINE_FIGURES})"""


def _accuracy(anomaly_type: str, *roles: str) -> str:
    alert_count = f"count(*) FILTER (anomaly_type = '{anomaly_type}')"
    true_positives = (
        f"count(*) FILTER (anomaly_type = '{anomaly_type}' AND player_role IN {roles})"
    )
    return exact_ratio(f"100 * {true_positives}", alert_count, 5, 2)


DETECTION_ACCURACY = f"""
SELECT {_accuracy("CARD_COUNTING", "advantage", "back_counter", "spotter", "big_player")}
           AS card_counting,
       {_accuracy("HIGH_BET_SPREAD", "advantage", "back_counter")} AS high_bet_spread,
       {_accuracy("WONGING_ENTRY_ANOMALY", "advantage", "big_player", "back_counter")}
           AS wonging_entry
FROM {_RECENT_ALERTS} LEFT JOIN players USING (player_id)"""

TABLE_FEED = f"""
SELECT event_id, event_time, event_type AS event_label,
       if(player_id = 'HOUSE', 'DEALER', coalesce(player_name, player_id, '')) AS player,
       summary AS details
FROM ({GAME_FEED}) LEFT JOIN players USING (player_id)
WHERE table_id = 'TABLE_000001' AND {in_last_day("epoch_us(event_time)")}
ORDER BY event_time DESC"""

ACTIVE_TABLES = f"""
SELECT table_id FROM {FEED_EVENTS}
GROUP BY table_id HAVING max(event_us) >= {AS_OF_US - HOUR_US} ORDER BY table_id"""


def _array_to_string(column: str) -> str:
    return f"if({column} IS NULL, NULL, coalesce(list_aggregate({column}, 'string_agg', ', '), ''))"


TEAMS_PANEL = f"""
SELECT detected_team_id, team_detection_accuracy, member_count, team_correlation,
       {_array_to_string("actual_team_names")} AS actual_team_names, {_array_to_string("player_ids")} AS members
FROM stored_teams WHERE {in_last_day("epoch_us(detected_at)")}"""


def _threat_ranking(alerts: str, player_events: str, bankroll: str) -> str:
    return f"""
WITH raised AS (
    SELECT player_id,
           array_to_string(list_sort(list(DISTINCT anomaly_type)), ', ') AS anomaly_types,
           count(*) AS anomaly_count,
           max({round_half_up("anomaly_confidence", "DECIMAL(3,2)")}) AS highest_confidence
    FROM {alerts} GROUP BY player_id),
last_seen AS (
    SELECT player_id, table_id, {round_half_up(bankroll)} AS holds FROM {player_events}
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY event_us DESC, event_id DESC) = 1)
SELECT player_id, player_name, table_id AS current_table, anomaly_types, anomaly_count,
       highest_confidence, TRY_CAST(holds - initial_bankroll AS DECIMAL(13,2)) AS net_profit,
       log10(greatest(highest_confidence * anomaly_count * net_profit::DOUBLE, 1))::DECIMAL(5,2)
           AS threat_score
FROM raised JOIN players USING (player_id) LEFT JOIN last_seen USING (player_id)
ORDER BY threat_score DESC"""


PRIORITY_BLACKLIST = _threat_ranking(
    _RECENT_ALERTS, FEED_EVENTS, "if(event_type = 'bet', bankroll_after, NULL)"
)
WATCHLIST = _threat_ranking(
    f"({ALERTS})",
    "(FROM bet_events UNION ALL BY NAME FROM outcome_events)",
    "bankroll_after",
)
