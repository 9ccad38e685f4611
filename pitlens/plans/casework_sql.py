"""DuckDB reference queries for the casework jobs."""

from pitlens.plans.common_sql import (
    BETS,
    HOUR_US,
    OUTCOMES,
    SEATS,
    STORED_ALERTS,
    WINDOW_US,
    exceeds,
    total,
)
from pitlens.plans.detection_sql import ALERTS, BET_WINDOW_STATS
from pitlens.plans.teams_sql import MEMBERSHIPS

ALERT_EPISODES = f"""
WITH pauses AS (
    SELECT *, detected_us - lag(detected_us) OVER (
        PARTITION BY player_id, anomaly_type ORDER BY detected_us) AS pause
    FROM {STORED_ALERTS}),
numbered AS (
    SELECT *, count(*) FILTER (pause > {WINDOW_US}) OVER (
        PARTITION BY player_id, anomaly_type ORDER BY detected_us) AS episode
    FROM pauses)
SELECT player_id, anomaly_type, make_timestamp(min(detected_us)) AS first_alert_at,
       make_timestamp(max(detected_us)) AS last_alert_at, count(*) AS alerts,
       max(anomaly_confidence) AS peak_confidence,
       make_timestamp(first(detected_us ORDER BY anomaly_confidence DESC, detected_us)) AS peak_at
FROM numbered GROUP BY player_id, anomaly_type, episode"""

_BETS_AND_SEATS = "(FROM bet_events UNION ALL BY NAME FROM seat_events)"

TIME_TO_FIRST_ALERT = f"""
WITH firsts AS (
    SELECT player_id AS caught, anomaly_type, epoch_us(anomaly_detected_at) AS caught_us
    FROM ({ALERTS})
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY caught_us, anomaly_type) = 1)
SELECT caught AS player_id,
       (SELECT make_timestamp(min(event_us)) FROM {_BETS_AND_SEATS} WHERE player_id = caught)
           AS first_seen_at,
       make_timestamp(caught_us) AS first_alert_at, anomaly_type AS first_alert_type,
       (SELECT count(*) FROM {BETS} WHERE player_id = caught AND event_us < caught_us)
           AS bets_before,
       (SELECT {total("payout")} FROM {OUTCOMES} WHERE player_id = caught AND event_us < caught_us)
           AS won_before,
       (SELECT {total("payout")} FROM {OUTCOMES} WHERE player_id = caught AND event_us >= caught_us)
           AS won_after
FROM firsts"""

EXACT_FLAGGED_PLAYERS = f"""
WITH hours AS (SELECT DISTINCT detected_us // {HOUR_US} + 1 AS nth, player_id FROM {STORED_ALERTS})
SELECT make_timestamp(h.nth * {HOUR_US}) AS hour_end, count(*) AS players_in_hour,
       (SELECT count(DISTINCT player_id) FROM hours WHERE nth BETWEEN h.nth - 23 AND h.nth)
           AS players_in_day
FROM hours h GROUP BY h.nth"""

ENTRY_WARNINGS = f"""
SELECT event_id, player_id, player_name, table_id, make_timestamp(event_us) AS seated_at,
       true_count, count(*) AS prior_alerts, max(anomaly_confidence) AS highest_confidence,
       make_timestamp(max(detected_us)) AS last_alert_at
FROM {SEATS} JOIN {STORED_ALERTS} USING (player_id) LEFT JOIN players USING (player_id)
WHERE event_us - detected_us BETWEEN 1 AND {2 * HOUR_US} GROUP BY ALL"""

DETECTOR_RECALL = f"""
WITH population AS (
    SELECT player_id, coalesce(player_role, 'unknown') AS player_role,
           unnest(['CARD_COUNTING', 'HIGH_BET_SPREAD', 'WONGING_ENTRY_ANOMALY']) AS anomaly_type
    FROM (SELECT DISTINCT player_id FROM {_BETS_AND_SEATS}) LEFT JOIN players USING (player_id))
SELECT anomaly_type, player_role, count(DISTINCT player_id) AS players,
       count(DISTINCT player_id) FILTER (score IS NOT NULL) AS flagged_players,
       count(score) AS alerts, flagged_players / players AS flag_rate
FROM population LEFT JOIN ({ALERTS}) USING (player_id, anomaly_type)
GROUP BY anomaly_type, player_role"""

COUNTING_THRESHOLD_SWEEP = f"""
WITH grid AS (
    SELECT min_hands, threshold_pct::INTEGER AS threshold_pct
    FROM unnest([10, 20, 40]) AS hands(min_hands), range(30, 91, 5) AS levels(threshold_pct)),
caught AS (
    SELECT DISTINCT grid.*, player_id, true AS is_caught FROM grid JOIN ({BET_WINDOW_STATS})
        ON hand_count >= min_hands AND {exceeds("count_corr", "threshold_pct / 100")}),
population AS (
    SELECT player_id, player_role <> 'casual' AS is_counter
    FROM players SEMI JOIN bet_events USING (player_id))
SELECT min_hands, threshold_pct, count(is_caught) FILTER (is_counter) AS true_positives,
       count(is_caught) FILTER (NOT is_counter) AS false_positives,
       count(*) FILTER (is_counter AND is_caught IS NULL) AS false_negatives,
       true_positives / nullif(count(is_caught), 0) AS flag_precision,
       true_positives / nullif(count(*) FILTER (is_counter), 0) AS flag_recall
FROM grid LEFT JOIN population ON true LEFT JOIN caught USING (min_hands, threshold_pct, player_id)
GROUP BY min_hands, threshold_pct"""

TEAM_RECOVERY = f"""
WITH true_teams AS (
    SELECT team_id, count(*) AS team_size, list(player_id) AS members,
           count(*) FILTER (player_id IN (SELECT player_id FROM {MEMBERSHIPS})) AS members_found
    FROM players WHERE team_id IS NOT NULL GROUP BY ALL),
matches AS (
    SELECT team_id, detected_team_id, len(list_intersect(members, player_ids)) AS shared,
           shared / len(list_distinct(members || player_ids)) AS similarity
    FROM true_teams JOIN stored_teams ON list_has_any(members, player_ids))
SELECT team_id, team_size, members_found, detected_team_id, coalesce(shared, 0) AS shared_members,
       coalesce(similarity, 0) AS jaccard
FROM true_teams LEFT JOIN matches USING (team_id)
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY similarity DESC, detected_team_id) = 1"""
