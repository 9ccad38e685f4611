"""DuckDB reference queries for the player jobs."""

from pitlens.plans.common_sql import (
    BETS,
    COUNTED_BETS,
    FEED_EVENTS,
    OUTCOMES,
    PANE_US,
    PLAYS,
    SEATS,
    WINDOW_US,
    correlation,
    exceeds,
    explode_windows,
    total,
)
from pitlens.plans.roster_sql import PLAYER_PROFILES

BET_Z_SCORES = f"""
SELECT event_id, player_id, table_id, bet_amount, count(*) OVER past AS history_bets,
       avg(bet_amount) OVER past AS history_mean,
       stddev_pop(bet_amount) OVER past AS history_stddev,
       (bet_amount - history_mean) / history_stddev AS z_score
FROM {COUNTED_BETS}
WINDOW past AS (PARTITION BY player_id, table_id ORDER BY event_us
                RANGE BETWEEN {WINDOW_US} PRECEDING AND 1 PRECEDING)
QUALIFY history_bets >= 20 AND min(bet_amount) OVER past < max(bet_amount) OVER past
    AND {exceeds("z_score", "3")}"""

BET_CHANGE_RATE = f"""
WITH steps AS (
    SELECT *, sign(bet_amount - lag(bet_amount) OVER in_window) AS stake_move,
              sign(true_count - lag(true_count) OVER in_window) AS count_move
    FROM {explode_windows(COUNTED_BETS)}
    WINDOW in_window AS (PARTITION BY player_id, table_id, end_us ORDER BY event_us, event_id))
SELECT player_id, table_id, make_timestamp(end_us) AS window_end, count(*) AS hand_count,
       count(*) FILTER (stake_move <> 0) AS changes,
       count(*) FILTER (stake_move <> 0 AND stake_move = count_move) AS changes_with_count,
       changes / (hand_count - 1) AS bet_change_rate
FROM steps GROUP BY player_id, table_id, end_us HAVING hand_count >= 5"""

RAMP_ADHERENCE = f"""
WITH priced AS (
    SELECT player_id, bet_amount, coalesce(table_min, 25)::DOUBLE AS low,
           coalesce(table_max, 5000)::DOUBLE AS high,
           greatest(ramp_counts[1], least(ramp_counts[-1], round_even(true_count, 0))) AS step,
           coalesce(ramp_units[list_position(ramp_counts, step::INTEGER)], 1) AS units,
           bet_amount - least(low * units, high, bankroll_after + bet_amount) AS excess
    FROM {BETS} JOIN ({PLAYER_PROFILES}) USING (player_id) LEFT JOIN gaming_tables USING (table_id)
    WHERE len(ramp_counts) > 0)
SELECT player_id, count(*) AS bets, count(*) FILTER (abs(excess) <= 0.001) AS on_ramp,
       count(*) FILTER (excess > 0.001) AS above_ramp,
       count(*) FILTER (excess < -0.001) AS below_ramp,
       count(*) FILTER (bet_amount NOT BETWEEN low AND high) AS outside_limits
FROM priced GROUP BY ALL"""

RAMP_FIT = f"""
WITH priced AS (
    SELECT *, bet_amount / if(table_min > 0, table_min, 25)::DOUBLE AS units
    FROM {COUNTED_BETS} LEFT JOIN gaming_tables USING (table_id))
SELECT player_id, count(*) AS bets,
       if(min(true_count) < max(true_count), regr_slope(units, true_count), NULL) AS slope,
       if(min(true_count) < max(true_count), regr_intercept(units, true_count), NULL) AS intercept,
       pow({correlation("units", "true_count")}, 2) AS r_squared
FROM priced GROUP BY ALL HAVING bets >= 20"""

BETTING_STYLES = f"""
SELECT player_id, coalesce({correlation("bet_amount", "true_count")}, 0) AS count_corr,
       stddev_pop(bet_amount) / avg(bet_amount) AS bet_variation, avg(true_count) AS mean_count
FROM {COUNTED_BETS} GROUP BY ALL HAVING count(*) >= 20 AND avg(bet_amount) > 0"""

SORTED_STAKES = """
SELECT table_id, list(bet_amount ORDER BY bet_amount) AS stakes
FROM bet_events WHERE NOT is_shuffle GROUP BY ALL"""

EDGE_BY_TRUE_COUNT = f"""
WITH firsts AS (
    SELECT * FROM bet_events QUALIFY row_number() OVER (
        PARTITION BY player_id, table_id, round_id ORDER BY event_us, event_id) = 1),
gains AS (
    SELECT player_id, table_id, round_id, {total("payout")} AS gain FROM {OUTCOMES} GROUP BY ALL)
SELECT coalesce(p.player_role, 'unknown') AS player_role,
       round_even(true_count, 0)::BIGINT AS count_bucket, count(*) AS plays,
       count(*) - count(gain) AS unsettled, {total("bet_amount")} AS total_staked,
       coalesce(sum(gain), 0)::DECIMAL(20,2) AS total_won,
       100 * total_won / nullif(total_staked, 0) AS return_pct
FROM firsts LEFT JOIN gains USING (player_id, table_id, round_id)
    LEFT JOIN players p USING (player_id)
GROUP BY 1, 2"""

SEAT_STINTS = f"""
WITH moves AS (
    SELECT event_id, player_id, table_id, event_us, true_count, false AS leaves FROM {SEATS}
    UNION ALL
    SELECT event_id, player_id, table_id, event_us, true_count, true FROM {PLAYS}
    WHERE event_type = 'unseat'),
followed AS (
    SELECT *, lead(if(leaves, moves, NULL)) OVER (
        PARTITION BY player_id, table_id ORDER BY event_us, leaves, event_id) AS closing
    FROM moves)
SELECT s.event_id, s.player_id, s.table_id, make_timestamp(s.event_us) AS seated_at,
       make_timestamp(closing.event_us) AS left_at, s.true_count AS entry_count,
       closing.true_count AS exit_count, if(count(closing) > 0, count(b.event_id), NULL) AS bets,
       if(count(closing) > 0, {total("bet_amount")}, NULL) AS total_staked
FROM followed s LEFT JOIN {BETS} b ON b.player_id = s.player_id AND b.table_id = s.table_id
    AND b.event_us >= s.event_us AND b.event_us < closing.event_us
WHERE NOT leaves GROUP BY ALL"""

WONGING_CONSISTENCY = f"""
WITH unseats AS (SELECT * FROM {PLAYS} WHERE event_type = 'unseat')
SELECT player_id, count(*) AS entries, count(*) FILTER (true_count >= 1) AS favourable_entries,
       favourable_entries / entries AS favourable_share, avg(true_count) AS mean_entry_count,
       (SELECT count(*) FROM unseats WHERE player_id = s.player_id) AS exits,
       (SELECT avg(true_count) FROM unseats WHERE player_id = s.player_id) AS mean_exit_count,
       (SELECT count(*) FROM {PLAYS} WHERE event_type = 'round_start'
            AND list_contains(active_player_ids, s.player_id)) AS rounds_present
FROM {SEATS} s GROUP BY player_id"""

ACTION_DEVIATION = f"""
WITH moves AS (
    SELECT *, count(*) OVER (
        PARTITION BY player_hand_value, dealer_upcard_value, player_action) AS popularity
    FROM {PLAYS} WHERE event_type = 'action' AND player_id || player_action IS NOT NULL
      AND player_hand_value IS NOT NULL AND dealer_upcard_value IS NOT NULL),
judged AS (
    SELECT *, player_action <> first(player_action) OVER (
        PARTITION BY player_hand_value, dealer_upcard_value
        ORDER BY popularity DESC, player_action) AS deviates
    FROM moves)
SELECT player_id, count(*) AS actions, count(*) FILTER (deviates) AS deviations,
       deviations / actions AS deviation_rate,
       count(*) FILTER (true_count >= 1) AS high_count_actions,
       count(*) FILTER (deviates AND true_count >= 1) AS high_count_deviations
FROM judged GROUP BY player_id"""

_IS_LATEST = "row_number() OVER (PARTITION BY player_id ORDER BY event_us DESC, event_id DESC) = 1"

PLAYER_STATE = f"""
SELECT player_id, e.table_id AS current_table, e.event_type AS last_event_type,
       make_timestamp(e.event_us) AS last_event_at, b.bankroll_after AS last_bankroll,
       make_timestamp(b.event_us) AS last_bet_at
FROM (FROM {FEED_EVENTS} WHERE player_id IS NOT NULL QUALIFY {_IS_LATEST}) e
    LEFT JOIN (FROM bet_events QUALIFY {_IS_LATEST}) b USING (player_id)"""

BETTING_SESSIONS = f"""
WITH pauses AS (
    SELECT *, event_us - lag(event_us) OVER (
        PARTITION BY player_id, table_id ORDER BY event_us) AS pause
    FROM {BETS}),
numbered AS (
    SELECT *, count(*) FILTER (pause > {PANE_US}) OVER (
        PARTITION BY player_id, table_id ORDER BY event_us) AS sitting
    FROM pauses)
SELECT player_id, table_id, make_timestamp(min(event_us)) AS first_bet_at,
       make_timestamp(max(event_us)) AS last_bet_at, count(*) AS bets,
       {total("bet_amount")} AS total_staked,
       max(bet_amount) FILTER (NOT is_shuffle) / nullif(min(bet_amount) FILTER (NOT is_shuffle), 0)
           AS bet_spread
FROM numbered GROUP BY player_id, table_id, sitting"""
