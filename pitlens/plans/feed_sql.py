"""DuckDB reference queries for the feed jobs."""

from pitlens.plans.common_sql import (
    AS_OF_US,
    FEED_EVENTS,
    HOUR_US,
    PLAYS,
    round_half_up,
)

GAME_FEED = f"""
SELECT DISTINCT event_id, make_timestamp(event_us) AS event_time, table_id, round_id,
    CASE e.event_type WHEN 'round_start' THEN 'ROUND START' WHEN 'round_end' THEN 'ROUND END'
        WHEN 'seat' THEN 'WONGED IN' WHEN 'unseat' THEN 'WONGED OUT' ELSE upper(e.event_type)
    END AS event_type,
    player_id,
    CASE e.event_type
        WHEN 'bet' THEN printf('Bet $%.0f  (bankroll: $%.0f)', bet_amount, e.bankroll_after)
        WHEN 'outcome' THEN
            upper(replace(hand_result, 'ß', 'ss'))
            || printf('  %s$%.0f', if(payout >= 0, '+', ''), payout)
            || if(player_hand_value <> 0 AND dealer_upcard_value <> 0,
                  printf('  (hand: %d vs dealer: %d)', player_hand_value, dealer_upcard_value), '')
        WHEN 'round_start' THEN printf(
            'Round %d started  (%d players)', round_number, coalesce(len(active_player_ids), 0))
        WHEN 'round_end' THEN printf('Round %d ended', round_number)
        WHEN 'seat' THEN printf('Wonged in  (true count: %.1f)', true_count)
        WHEN 'unseat' THEN printf('Wonged out  (true count: %.1f)', true_count)
        ELSE ''
    END AS summary,
    if(e.event_type = 'bet', {round_half_up("e.bankroll_after", "DECIMAL(12,2)")}, NULL) AS bankroll_after
FROM {FEED_EVENTS} e"""

HAND_HISTORY = f"""
SELECT event_id, make_timestamp(event_us) AS event_time, table_id, round_id,
       'CARD' AS event_type, recipient_id AS player_id,
       coalesce(card_rank, '?')
       || CASE card_suit WHEN 'CLUBS' THEN '♣' WHEN 'DIAMONDS' THEN '♦' WHEN 'HEARTS' THEN '♥'
              WHEN 'SPADES' THEN '♠' ELSE '?' END
       || if(is_hidden, ' [hole]', '')
       || '  →  hand: ' || coalesce(hand_value_after::VARCHAR, '?') AS summary
FROM {PLAYS} p WHERE p.event_type = 'card_dealt'
UNION ALL
SELECT event_id, make_timestamp(event_us), table_id, round_id, 'ACTION', player_id,
       coalesce(player_action, '?') || '  (hand: ' || coalesce(player_hand_value::VARCHAR, '?')
       || '  vs dealer: ' || coalesce(dealer_upcard_value::VARCHAR, '?') || ')'
FROM {PLAYS} WHERE event_type = 'action'"""

OVERLAPPING_LOAD_COUNTS = f"""
WITH offers AS (
    SELECT 1 AS load_no, * FROM {FEED_EVENTS} WHERE epoch_us(arrived_at) < {AS_OF_US - 2 * HOUR_US}
    UNION ALL
    SELECT 2, * FROM {FEED_EVENTS} WHERE epoch_us(arrived_at) >= {AS_OF_US - 4 * HOUR_US})
SELECT load_no, make_timestamp(event_us)::DATE AS event_date, count(*) AS offered,
       count(*) FILTER (nth = 1) AS inserted, count(*) FILTER (nth > 1) AS ignored
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY load_no) AS nth FROM offers)
GROUP BY ALL"""
