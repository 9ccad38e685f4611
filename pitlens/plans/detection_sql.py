"""DuckDB reference queries for the detection jobs."""

from pitlens.plans.common_sql import (
    AS_OF_US,
    BETS,
    SECOND_US,
    STORED_ALERTS,
    WINDOW_US,
    correlation,
    exceeds,
    explode_windows,
    round_half_up,
)


def _window_stats(bets: str) -> str:
    return f"""
SELECT player_id, table_id, make_timestamp(end_us - {WINDOW_US}) AS window_start,
       make_timestamp(end_us) AS window_end, count(*) AS hand_count,
       min(bet_amount) AS min_bet, max(bet_amount) AS max_bet, avg(bet_amount) AS mean_bet,
       max(bet_amount) / nullif(min(bet_amount), 0) AS bet_spread,
       {correlation("bet_amount", "true_count")} AS count_corr
FROM {explode_windows(bets)} WHERE NOT is_shuffle GROUP BY player_id, table_id, end_us"""


def _findings(bets: str) -> str:
    return f"""
WITH stats AS ({_window_stats(bets)})
SELECT player_id, table_id, 'CARD_COUNTING' AS anomaly_type, window_end AS anomaly_detected_at,
       least((count_corr - 0.5) / 0.3, 1) AS anomaly_confidence, count_corr AS score
FROM stats WHERE hand_count >= 20 AND {exceeds("count_corr", "0.5")}
UNION ALL
SELECT player_id, table_id, 'HIGH_BET_SPREAD', window_end, least(bet_spread / 20, 1), bet_spread
FROM stats WHERE hand_count >= 5 AND bet_spread >= 8
UNION ALL
SELECT player_id, table_id, 'WONGING_ENTRY_ANOMALY',
       make_timestamp(event_us // {SECOND_US} * {SECOND_US}), least(max(true_count) / 2, 1),
       max(true_count)
FROM seat_events WHERE true_count >= 1 GROUP BY ALL"""


BET_WINDOW_STATS = _window_stats("bet_events")
BACKFILLED_FINDINGS = _findings(BETS)

ALERTS = f"""
SELECT * EXCLUDE (table_id) FROM ({_findings("bet_events")})
QUALIFY row_number() OVER (
    PARTITION BY player_id, anomaly_type, anomaly_detected_at ORDER BY score DESC) = 1"""

CARD_COUNTING_ALERTS = f"""
SELECT * EXCLUDE (score), score AS count_corr FROM ({ALERTS})
WHERE anomaly_type = 'CARD_COUNTING'"""

BET_SPREAD_ALERTS = f"""
SELECT * EXCLUDE (score), score AS bet_spread, score AS z_score FROM ({ALERTS})
WHERE anomaly_type = 'HIGH_BET_SPREAD'"""

WONGING_ALERTS = f"""
SELECT * EXCLUDE (score), score AS wonging_score FROM ({ALERTS})
WHERE anomaly_type = 'WONGING_ENTRY_ANOMALY'"""


def _metric(column: str, anomaly_type: str, sql_type: str) -> str:
    return f"""CASE WHEN a.anomaly_type = '{anomaly_type}' THEN {round_half_up("a.score", sql_type)}
               ELSE s.{column} END AS {column}"""


MERGED_ANOMALIES = f"""
SELECT player_id, anomaly_type, make_timestamp(detected_us) AS anomaly_detected_at,
       coalesce({round_half_up("a.anomaly_confidence", "DECIMAL(3,2)")}, s.anomaly_confidence)
           AS anomaly_confidence,
       {_metric("bet_spread", "HIGH_BET_SPREAD", "DECIMAL(8,2)")},
       {_metric("z_score", "HIGH_BET_SPREAD", "DECIMAL(8,4)")},
       bet_change_rate,
       {_metric("wonging_score", "WONGING_ENTRY_ANOMALY", "DECIMAL(6,2)")},
       {_metric("count_corr", "CARD_COUNTING", "DECIMAL(8,4)")},
       team_correlation,
       make_timestamp(if(s.player_id IS NULL, {AS_OF_US}, epoch_us(created_at))) AS created_at
FROM {STORED_ALERTS} s
FULL JOIN (SELECT *, epoch_us(anomaly_detected_at) AS detected_us FROM ({ALERTS})) a
    USING (player_id, anomaly_type, detected_us)"""
