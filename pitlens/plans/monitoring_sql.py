"""DuckDB reference queries for the monitoring jobs."""

from pitlens.plans.common_sql import MINUTE_US, SECOND_US, explode_windows

TOPIC_THROUGHPUT = f"""
WITH delivered AS (
    SELECT *, epoch_us(arrived_at) - event_us AS delay_us FROM (
        SELECT 'bet_events' AS topic, * FROM bet_events
        UNION ALL BY NAME SELECT 'outcome_events' AS topic, * FROM outcome_events
        UNION ALL BY NAME SELECT 'seat_events' AS topic, * FROM seat_events
        UNION ALL BY NAME SELECT 'blackjack' AS topic, * FROM play_events))
SELECT topic, make_timestamp(epoch_us(arrived_at) // {MINUTE_US} * {MINUTE_US}) AS minute_start,
       count(*) AS messages, count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT table_id) AS active_tables, count(*) / 60 AS messages_per_second,
       count(DISTINCT event_id) FILTER (delay_us > {5 * SECOND_US}) AS delayed_events,
       max(delay_us) AS max_delay_us
FROM delivered GROUP BY ALL"""

EXACT_FLOOR_ACTIVITY = f"""
SELECT make_timestamp(end_us) AS window_end, count(*) AS bets,
       count(DISTINCT player_id) AS distinct_players, count(DISTINCT table_id) AS distinct_tables,
       count(DISTINCT (table_id, round_id)) AS distinct_rounds
FROM {explode_windows("bet_events")} GROUP BY ALL"""

_WATERMARKED = f"""(
    SELECT *, event_us // {SECOND_US} * {SECOND_US} AS second_us,
           max(second_us) OVER (ORDER BY epoch_us(arrived_at)
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - {5 * SECOND_US} AS watermark_us
    FROM bet_events)"""

LATE_BETS = f"""
SELECT event_id, table_id, player_id, make_timestamp(second_us) AS event_time,
       make_timestamp(watermark_us) AS watermark_at,
       (watermark_us - second_us) // {SECOND_US} AS seconds_late,
       (count(DISTINCT end_us) FILTER (end_us <= watermark_us))::INTEGER AS windows_missed
FROM {explode_windows(_WATERMARKED)} WHERE second_us < watermark_us GROUP BY ALL"""


def _spread_above_threshold(amount_expr: str) -> str:
    spread = f"max({amount_expr}) / nullif(min({amount_expr}), 0)"
    return f"if(count({amount_expr}) >= 5 AND {spread} >= 8, {spread}, NULL)"


SPREAD_WITH_LATE_DROPS = f"""
SELECT player_id, table_id, make_timestamp(end_us) AS window_end, count(*) AS bets,
       count(*) FILTER (end_us <= watermark_us) AS dropped_bets,
       {_spread_above_threshold("bet_amount")} AS full_spread,
       {_spread_above_threshold("if(end_us <= watermark_us, NULL, bet_amount)")} AS live_spread
FROM {explode_windows(_WATERMARKED)} WHERE NOT is_shuffle
GROUP BY ALL HAVING coalesce(full_spread, live_spread) IS NOT NULL"""
