"""DuckDB reference queries for the card jobs."""

from pitlens.plans.common_sql import BETS, OUTCOMES, PLAYS, exceeds

_CARDS = f"""(
    SELECT *, least(coalesce(list_position(
        ['ACE', 'TWO', 'THREE', 'FOUR', 'FIVE', 'SIX', 'SEVEN', 'EIGHT', 'NINE', 'TEN', 'JACK',
         'QUEEN', 'KING'], card_rank), 0), 10) AS points
    FROM {PLAYS} WHERE event_type = 'card_dealt')"""

_FULL_SHOE = "52 * coalesce(num_decks, 6)::BIGINT"

_CARDS_WITH_COUNTS = f"""(
WITH dealt AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_id ORDER BY event_us, cards_remaining DESC NULLS LAST, event_id) AS nth
    FROM {_CARDS} LEFT JOIN gaming_tables USING (table_id)),
marked AS (
    SELECT *, nth = min(nth) OVER (PARTITION BY table_id, round_id)
              AND cards_remaining = {_FULL_SHOE} - 1 AS restarts
    FROM dealt),
numbered AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY table_id ORDER BY nth) AS count_epoch
    FROM marked)
SELECT * EXCLUDE (true_count),
       (sum(CASE WHEN points BETWEEN 2 AND 6 THEN 1 WHEN points IN (1, 10) THEN -1 ELSE 0 END)
           OVER stretch)::BIGINT AS running_count,
       cards_remaining > lag(cards_remaining) OVER stretch AS is_refill,
       round_even(cards_remaining / 26, 0) / 2 AS decks_remaining,
       if(decks_remaining <= 0, 0, running_count / decks_remaining) AS rebuilt_count
FROM numbered WINDOW stretch AS (PARTITION BY table_id, count_epoch ORDER BY nth))"""

SHOE_EPOCHS = f"""
SELECT table_id, count_epoch, make_timestamp(min(event_us)) AS started_at,
       make_timestamp(max(event_us)) AS ended_at, count(*) AS cards,
       count(DISTINCT round_id) AS rounds, count(*) FILTER (is_refill) AS refills
FROM {_CARDS_WITH_COUNTS} GROUP BY ALL"""

HI_LO_COUNTS = f"""
SELECT event_id, table_id, count_epoch, running_count, decks_remaining, rebuilt_count AS true_count
FROM {_CARDS_WITH_COUNTS}"""

CURRENT_SHOES = f"""
SELECT table_id, count(*) OVER (PARTITION BY table_id, count_epoch) AS cards_seen, running_count,
       cards_remaining, rebuilt_count AS true_count, make_timestamp(event_us) AS last_card_at
FROM {_CARDS_WITH_COUNTS} QUALIFY nth = max(nth) OVER (PARTITION BY table_id)"""

TRUE_COUNT_AUDIT = f"""
WITH instants AS (
    SELECT table_id, event_us, rebuilt_count FROM {_CARDS_WITH_COUNTS}
    QUALIFY nth = max(nth) OVER (PARTITION BY table_id, event_us)),
gaps AS (
    SELECT b.table_id, abs(true_count - if(cards_remaining = {_FULL_SHOE}, 0, rebuilt_count)) AS gap
    FROM {BETS} b LEFT JOIN gaming_tables USING (table_id)
        ASOF LEFT JOIN instants c ON b.table_id = c.table_id AND b.event_us > c.event_us)
SELECT table_id, count(*) AS bets, count(*) - count(gap) AS unchecked,
       count(*) FILTER (gap > 1e-6) AS mismatches,
       coalesce(max(gap) FILTER (gap > 1e-6), 0) AS max_gap
FROM gaps GROUP BY ALL"""

PENETRATION_AUDIT = f"""
WITH shuffles AS (
    SELECT c.table_id, coalesce(c.penetration, 0.65) AS penetration,
           c.round_id = b.round_id AS in_round,
           1 - b.cards_remaining / nullif(c.cards_remaining + 1, 0) AS dealt
    FROM (FROM {_CARDS_WITH_COUNTS} WHERE cards_remaining = {_FULL_SHOE} - 1) c
        JOIN {_CARDS_WITH_COUNTS} b ON b.table_id = c.table_id AND b.nth = c.nth - 1
    WHERE b.cards_remaining < c.cards_remaining AND NOT EXISTS (
        FROM play_events s
        WHERE s.event_type = 'round_start' AND s.round_number = 1 AND s.table_id = c.table_id
          AND s.event_us > b.event_us AND s.event_us <= c.event_us))
SELECT table_id, penetration, count(*) AS shuffles, count(*) FILTER (in_round) AS refills,
       avg(dealt) AS mean_dealt, max(dealt) AS max_dealt,
       count(*) FILTER ({exceeds("dealt", "penetration + 0.1")}) AS late_shuffles
FROM shuffles GROUP BY ALL"""

HAND_TOTALS = f"""
WITH hands AS (
    SELECT table_id, round_id, recipient_id, hand_index, count(*) AS cards,
           bool_or(points = 1) AND sum(points) <= 11 AS is_soft,
           (sum(points) + if(is_soft, 10, 0))::BIGINT AS total,
           cards = 2 AND count(card_rank) = 2 AND count(DISTINCT card_rank) = 1 AS is_pair,
           count(*) OVER (PARTITION BY table_id, round_id, recipient_id) > 1 AS is_split
    FROM {_CARDS} WHERE recipient_id IS NOT NULL AND hand_index IS NOT NULL
    GROUP BY table_id, round_id, recipient_id, hand_index)
SELECT table_id, round_id, recipient_id, hand_index, cards, total, is_soft, total > 21 AS is_bust,
       is_pair, is_split, cards = 2 AND total = 21 AND NOT is_split AS is_natural
FROM hands"""

SETTLEMENT_AUDIT = f"""
WITH single AS (SELECT * FROM ({HAND_TOTALS}) WHERE cards >= 2 AND NOT is_split)
SELECT event_id, table_id, round_id, player_id, hand_result,
       CASE WHEN p.is_natural THEN if(d.is_natural, 'push', 'blackjack')
            WHEN d.is_natural THEN 'loss' WHEN p.is_bust THEN 'bust'
            WHEN d.is_bust OR d.total < p.total THEN 'win'
            WHEN d.total > p.total THEN 'loss' ELSE 'push' END AS expected_result,
       p.total AS player_total, d.total AS dealer_total, payout
FROM {OUTCOMES} JOIN single p USING (table_id, round_id) JOIN single d USING (table_id, round_id)
WHERE p.recipient_id = player_id AND d.recipient_id = 'HOUSE'
  AND hand_result NOT IN ('surrender', expected_result)"""

_DEAL_ORDER = "ORDER BY event_us, cards_remaining DESC NULLS LAST, event_id"


def _hard_total(hand: str) -> str:
    return f"list_sum(list_select(points, {hand}))"


# Each hand is a list of 1-based indices into the player's cards; ``hands`` holds the open hands.
_REPLAYED_HANDS = f"""(
WITH RECURSIVE dealt AS (
    SELECT table_id, round_id, recipient_id AS player_id, list(card_rank {_DEAL_ORDER}) AS ranks,
           list(points {_DEAL_ORDER}) AS points
    FROM {_CARDS} GROUP BY ALL),
moves AS (
    SELECT event_id, table_id, round_id, player_id, player_action, dealer_upcard_value,
           player_hand_value, ranks, points,
           row_number() OVER (PARTITION BY table_id, round_id, player_id {_DEAL_ORDER}) AS nth
    FROM {PLAYS} LEFT JOIN dealt USING (table_id, round_id, player_id)
    WHERE event_type = 'action' AND player_id IS NOT NULL AND player_action IS NOT NULL),
states AS (
    SELECT table_id, round_id, player_id, 1 AS nth, [[1, 2]] AS hands, 1 AS held, 2 AS used
    FROM dealt
    UNION ALL
    SELECT table_id, round_id, player_id, nth + 1,
           CASE WHEN player_action = 'SPLIT'
                    THEN [hands[1][:-2] || [used + 1]] || hands[2:] || [[hands[1][-1], used + 2]]
                WHEN player_action = 'HIT' AND {_hard_total("hands[1] || [used + 1]")} <= 21
                    THEN [hands[1] || [used + 1]] || hands[2:]
                WHEN player_action IN ('HIT', 'STAND', 'DOUBLE', 'SURRENDER') THEN hands[2:]
                ELSE hands END,
           held + (player_action = 'SPLIT')::INTEGER,
           used + CASE player_action WHEN 'SPLIT' THEN 2 WHEN 'HIT' THEN 1 WHEN 'DOUBLE' THEN 1
                                     ELSE 0 END
    FROM states JOIN moves USING (table_id, round_id, player_id, nth) WHERE len(hands) > 0),
valued AS (
    SELECT *, list_select(ranks, hands[1]) AS card_ranks, {_hard_total("hands[1]")} AS low,
           low <= 11 AND 'ACE' IN list_distinct(card_ranks) AS soft,
           (low + if(soft, 10, 0))::BIGINT AS total, len(card_ranks) AS cards,
           cards = 2 AND coalesce(card_ranks[1] = card_ranks[2], false) AS is_pair
    FROM moves LEFT JOIN states USING (table_id, round_id, player_id, nth))
SELECT *, bool_and(coalesce(list_max(hands[1]) <= len(ranks) AND total = player_hand_value, false))
              OVER (PARTITION BY table_id, round_id, player_id ORDER BY nth) AS traced
FROM valued)"""

HAND_REPLAY = f"""
SELECT event_id, table_id, round_id, player_id, player_action, dealer_upcard_value, traced,
       if(traced, held - len(hands), NULL)::INTEGER AS hand_index,
       if(traced, held, NULL) AS hands_held, if(traced, card_ranks, NULL) AS card_ranks,
       if(traced, total, NULL) AS total, if(traced, soft, NULL) AS is_soft,
       if(traced, is_pair, NULL) AS is_pair
FROM {_REPLAYED_HANDS}"""

BASIC_STRATEGY_AUDIT = f"""
WITH advised AS (
    SELECT *, dealer_upcard_value AS up, if(is_pair, low / 2, NULL) AS pair,
        CASE WHEN cards = 2 AND (pair IN (1, 8) OR pair = 9 AND up NOT IN (1, 7, 10)
                 OR pair IN (2, 3, 7) AND up BETWEEN 2 AND 7 OR pair = 6 AND up BETWEEN 2 AND 6
                 OR pair = 4 AND up IN (5, 6)) THEN 'SPLIT'
             WHEN cards = 2 AND NOT soft
                 AND (total = 16 AND up IN (1, 9, 10) OR total = 15 AND up = 10) THEN 'SURRENDER'
             WHEN cards = 2 AND NOT soft AND (total = 11 OR total = 10 AND up BETWEEN 2 AND 9
                 OR total = 9 AND up BETWEEN 3 AND 6) THEN 'DOUBLE'
             WHEN cards = 2 AND soft AND total BETWEEN 13 AND 19
                 AND up BETWEEN [5, 5, 4, 4, 3, 2, 6][total::INTEGER - 12] AND 6 THEN 'DOUBLE'
             WHEN soft THEN if(total >= if(up BETWEEN 2 AND 8, 18, 19), 'STAND', 'HIT')
             WHEN total >= if(up BETWEEN 4 AND 6, 12, if(up IN (2, 3), 13, 17)) AND total <= 21
                 THEN 'STAND'
             ELSE 'HIT' END AS best
    FROM {_REPLAYED_HANDS}),
verdicts AS (
    SELECT player_id, if(traced AND up BETWEEN 1 AND 10, player_action <> best, NULL) AS departs
    FROM advised)
SELECT player_id, count(departs) AS judged, count(*) - judged AS unjudged,
       count(*) FILTER (departs) AS departures, 1 - departures / nullif(judged, 0) AS adherence
FROM verdicts GROUP BY player_id"""
