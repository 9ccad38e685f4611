"""DuckDB reference queries for the game and accounting jobs."""

from pitlens.plans.common_sql import (
    BETS,
    EVENTS,
    OUTCOMES,
    PANE_US,
    PLAYS,
    SECOND_US,
    STORED_ALERTS,
    exact_ratio,
    round_half_up,
    total,
)


def _with_game_number(events: str) -> str:
    return f"""(
    SELECT *, (SELECT count(*) FROM {PLAYS} s
               WHERE s.event_type = 'round_start' AND s.round_number = 1
                 AND s.table_id = e.table_id AND s.event_us <= e.event_us) AS game_no
    FROM (SELECT DISTINCT * FROM {events}) e)"""


SESSION_STATS = f"""
SELECT player_id, table_id, game_no,
       count(*) FILTER (hand_result IN ('win', 'blackjack')) AS hands_won,
       count(*) FILTER (hand_result IN ('loss', 'bust', 'surrender')) AS hands_lost,
       count(*) FILTER (hand_result = 'push') AS hands_pushed,
       hands_won + hands_lost + hands_pushed AS total_hands,
       hands_won / greatest(total_hands, 1) AS win_rate, {total("bet_amount")} AS total_staked,
       (last({round_half_up("bankroll_after")} ORDER BY event_us, event_id)
           - any_value(initial_bankroll))::DECIMAL(20,2) AS net_profit
FROM {_with_game_number("(FROM bet_events UNION ALL BY NAME FROM outcome_events)")}
    LEFT JOIN players USING (player_id)
GROUP BY player_id, table_id, game_no"""

SESSION_LIMIT_FLAGS = f"""
SELECT player_id, table_id, game_no, net_profit,
       net_profit < -initial_bankroll * coalesce(max_session_loss_pct, 0.5) AS hit_stop_loss,
       net_profit > initial_bankroll * coalesce(max_session_win_pct, 1.0) AS hit_win_target,
       hit_stop_loss OR hit_win_target AS should_quit
FROM ({SESSION_STATS}) JOIN players USING (player_id)"""

GAME_SUMMARY = f"""
WITH games AS (
    SELECT table_id, game_no, min(event_us) AS first_us, max(event_us) AS last_us,
           list_sort(list_distinct(list(if(bet_amount IS NULL, NULL, player_id)))) AS player_ids,
           list(len(active_player_ids) ORDER BY event_us, event_id)
               FILTER (event_type = 'round_start') AS listed,
           count(payout) AS total_hands,
           count(DISTINCT round_id) FILTER (is_shuffle) AS total_shuffles,
           {total("bet_amount", "DECIMAL(15,2)")} AS total_bets_placed,
           {total("payout", "DECIMAL(15,2)")} AS total_payouts,
           (100 * {total("payout")})::HUGEINT AS won,
           (100 * {total("abs(payout)")})::HUGEINT AS moved
    FROM {_with_game_number(EVENTS)} GROUP BY ALL)
SELECT table_id, game_no, make_timestamp(first_us) AS started_at,
       make_timestamp(last_us) AS ended_at,
       round((last_us - first_us) / {SECOND_US})::INTEGER AS duration_seconds,
       coalesce(num_decks, 6) AS num_decks, coalesce(penetration, 0.65) AS penetration,
       coalesce(table_min, 25.0) AS table_min, coalesce(table_max, 5000.0) AS table_max, player_ids,
       listed[1]::INTEGER AS initial_player_count, listed[-1]::INTEGER AS final_player_count,
       total_hands, total_shuffles, total_bets_placed, total_payouts,
       coalesce(-sign(won) * {exact_ratio("abs(won)", "moved", 5, 4)}, 0)::DECIMAL(5,4)
           AS house_edge_realized,
       (SELECT count(*) FROM {STORED_ALERTS}
        WHERE list_contains(player_ids, player_id) AND detected_us BETWEEN first_us AND last_us)
           AS anomalies_detected
FROM games LEFT JOIN gaming_tables USING (table_id)"""

_SAME_ROUND = "x.table_id = e.table_id AND x.round_id = e.round_id"

ROUND_HISTORY = f"""
WITH marks AS (
    SELECT *, lag(p) OVER (PARTITION BY table_id ORDER BY event_us, event_type, event_id) AS prior
    FROM {PLAYS} p WHERE event_type IN ('round_start', 'round_end')),
ends AS (
    SELECT *, prior.event_type = 'round_start' AND prior.round_number = round_number AS has_start
    FROM marks WHERE event_type = 'round_end')
SELECT event_id, table_id, round_id, round_number,
       if(has_start, make_timestamp(prior.event_us), NULL) AS started_at,
       make_timestamp(event_us) AS ended_at,
       if(has_start, coalesce(len(prior.active_player_ids), 0), NULL)::INTEGER AS listed_players,
       (SELECT count(DISTINCT player_id) FROM bet_events x WHERE {_SAME_ROUND}) AS bettors,
       (SELECT count(*) FROM {PLAYS} x WHERE {_SAME_ROUND} AND event_type = 'card_dealt') AS cards,
       (SELECT {total("bet_amount")} FROM {BETS} x WHERE {_SAME_ROUND}) AS total_staked,
       (SELECT {total("payout")} FROM {OUTCOMES} x WHERE {_SAME_ROUND}) AS total_payout
FROM ends e"""

BANKROLL_GAPS = f"""
WITH steps AS (
    SELECT *, lead(opening) OVER (
        PARTITION BY player_id, table_id, game_no ORDER BY event_us, event_id) AS next_opening
    FROM (SELECT *, {round_half_up("bankroll_after")} + {round_half_up("bet_amount")} AS opening
          FROM {_with_game_number("bet_events")}))
SELECT b.event_id, player_id, table_id, round_id, count(payout) AS outcomes,
       (opening + {total("payout")})::DECIMAL(20,2) AS expected_bankroll,
       next_opening::DECIMAL(20,2) AS actual_bankroll,
       (actual_bankroll - expected_bankroll)::DECIMAL(20,2) AS gap
FROM steps b LEFT JOIN {OUTCOMES} USING (player_id, table_id, round_id)
GROUP BY b.event_id, player_id, table_id, round_id, opening, next_opening HAVING abs(gap) > 0.05"""

_DEALER_TOTALS = f"""{total("greatest(-payout, 0)")} AS dealer_wins,
    {total("greatest(payout, 0)")} AS dealer_losses"""

HOUSE_PNL = f"""
SELECT table_id, {_DEALER_TOTALS}, count(*) AS hands_played,
       count(*) FILTER (hand_result = 'blackjack') AS blackjacks_dealt,
       (dealer_wins - dealer_losses)::DECIMAL(20,2) AS house_profit,
       coalesce(100 * house_profit / nullif(dealer_wins + dealer_losses, 0), 0) AS house_edge_pct
FROM {OUTCOMES} GROUP BY table_id"""

HOUSE_PNL_STEPS = f"""
SELECT table_id, make_timestamp((event_us // {PANE_US} + 1) * {PANE_US}) AS window_end,
       count(*) AS hands_played, {_DEALER_TOTALS},
       (dealer_wins - dealer_losses)::DECIMAL(20,2) AS house_profit
FROM {OUTCOMES} GROUP BY table_id, window_end"""

SETTLEMENTS = f"""
SELECT e.event_id, e.player_id, e.table_id, e.round_id, make_timestamp(e.event_us) AS bet_at,
       bet_amount, count(payout) AS outcomes, sum({round_half_up("payout")})::DECIMAL(20,2) AS net_payout,
       make_timestamp(max(x.event_us)) AS settled_at
FROM {BETS} e LEFT JOIN {OUTCOMES} x
    ON {_SAME_ROUND} AND x.player_id = e.player_id
    AND x.event_us - e.event_us BETWEEN 0 AND {PANE_US}
GROUP BY ALL"""

THEORETICAL_WIN = f"""
WITH openers AS (
    SELECT *, {round_half_up("bet_amount")} AS stake FROM bet_events
    QUALIFY row_number() OVER (
        PARTITION BY player_id, table_id, round_id ORDER BY event_us, event_id) = 1),
results AS (
    SELECT player_id, table_id, round_id, {total("payout")} AS won FROM {OUTCOMES} GROUP BY ALL)
SELECT player_id, count(*) AS plays, count(*) - count(won) AS unsettled,
       sum(stake)::DECIMAL(20,2) AS total_staked,
       coalesce(sum(won), 0)::DECIMAL(20,2) AS actual_win,
       sum(stake::DOUBLE * 0.005 * (true_count - 1)) AS expected_win,
       100 * expected_win / nullif(total_staked, 0) AS advantage_pct,
       (actual_win - expected_win) / nullif(sqrt(sum(1.3 * stake::DOUBLE ** 2)), 0) AS luck_z
FROM openers LEFT JOIN results USING (player_id, table_id, round_id) GROUP BY player_id"""
