"""DuckDB reference queries for the team jobs."""

from pitlens.plans.common_sql import (
    AS_OF_US,
    BETS,
    HOUR_US,
    OUTCOMES,
    SEATS,
    WINDOW_US,
    correlation,
    exact_ratio,
    explode_windows,
    total,
)
from pitlens.plans.detection_sql import ALERTS, MERGED_ANOMALIES

_CUTOFF_US = AS_OF_US - 2 * HOUR_US
_IS_SUSPECT_ALERT = "anomaly_type IN ('CARD_COUNTING', 'WONGING_ENTRY_ANOMALY')"
_TEAM_CORRELATION = exact_ratio(
    "least(sum(rounds), 50 * count(*))", "50 * count(*)", 3, 2
)
_STAR_TEAM_COLUMNS = f"""'TEAM_' || a AS detected_team_id, (count(*) + 1)::INTEGER AS member_count,
    {_TEAM_CORRELATION} AS team_correlation, list_prepend(a, list(b ORDER BY b)) AS player_ids"""

_SAME_ROUND_BET_PAIRS = """(
    SELECT x.player_id AS a, y.player_id AS b, table_id, round_id,
           x.event_us AS a_us, y.event_us AS b_us
    FROM bet_events x JOIN bet_events y USING (table_id, round_id)
    WHERE x.player_id < y.player_id)"""


def _flagged_players(alerts: str = "stored_anomalies") -> str:
    return f"""SELECT DISTINCT player_id FROM {alerts}
               WHERE {_IS_SUSPECT_ALERT} AND epoch_us(anomaly_detected_at) >= {_CUTOFF_US}"""


def _links(condition: str) -> str:
    return f"""
    SELECT a, b, count(DISTINCT round_id) AS rounds FROM {_SAME_ROUND_BET_PAIRS}
    WHERE a IN (SELECT player_id FROM suspects) AND b IN (SELECT player_id FROM suspects)
      AND {condition}
    GROUP BY a, b HAVING rounds >= 10"""


def _upserted_teams(alerts: str) -> str:
    return f"""
WITH suspects AS ({_flagged_players(alerts)}),
stars AS (SELECT a, {_STAR_TEAM_COLUMNS} FROM ({_links(f"a_us >= {_CUTOFF_US}")}) GROUP BY a),
found AS (
    SELECT detected_team_id, member_count, team_correlation,
           {exact_ratio("count(team_id)", "member_count", 5, 4)} AS team_detection_accuracy,
           nullif(list_sort(list_distinct(list(team_id))), []) AS actual_team_ids,
           nullif(list_sort(list_distinct(list(team_name))), []) AS actual_team_names,
           make_timestamp({AS_OF_US}) AS detected_at, 'AP_CLUSTER_' || a AS team_name, player_ids
    FROM (SELECT *, unnest(player_ids) AS player_id FROM stars) LEFT JOIN players USING (player_id)
    GROUP BY a, detected_team_id, member_count, team_correlation, player_ids)
SELECT f.* REPLACE (if(s.detected_team_id IS NULL, f.team_name, s.team_name) AS team_name)
FROM found f LEFT JOIN stored_teams s USING (detected_team_id)
UNION ALL BY NAME
SELECT * REPLACE (make_timestamp(epoch_us(detected_at)) AS detected_at)
FROM stored_teams ANTI JOIN found USING (detected_team_id)"""


TEAMS_FROM_STORED_ALERTS = _upserted_teams("stored_anomalies")
TEAMS_FROM_MERGED_ALERTS = _upserted_teams(f"({MERGED_ANOMALIES})")

TEAM_RUN_LOG = f"""
WITH runs AS (
    SELECT run_us, run_us - {2 * HOUR_US} AS from_us
    FROM (SELECT {AS_OF_US} - range * {HOUR_US // 2} AS run_us FROM range(13))),
suspects AS (
    SELECT DISTINCT runs.*, player_id FROM runs, stored_anomalies
    WHERE {_IS_SUSPECT_ALERT} AND epoch_us(anomaly_detected_at) >= from_us
      AND epoch_us(coalesce(created_at, anomaly_detected_at)) <= run_us),
seen AS (FROM suspects JOIN bet_events USING (player_id) WHERE epoch_us(arrived_at) <= run_us),
links AS (
    SELECT run_us, x.player_id AS a, y.player_id AS b
    FROM seen x JOIN seen y USING (run_us, table_id, round_id)
    WHERE a < b AND x.event_us >= x.from_us GROUP BY ALL HAVING count(DISTINCT round_id) >= 10),
new_teams AS (
    SELECT min(run_us) AS since_us FROM links
    WHERE 'TEAM_' || a NOT IN (SELECT detected_team_id FROM stored_teams) GROUP BY a)
SELECT make_timestamp(r.run_us) AS run_at,
       (SELECT count(*) FROM suspects WHERE run_us = r.run_us) AS flagged_players,
       (SELECT count(DISTINCT a) FROM links WHERE run_us = r.run_us) AS teams_upserted,
       (SELECT count(*) FROM new_teams WHERE since_us = r.run_us) AS teams_inserted,
       (SELECT count(DISTINCT member) FROM (SELECT run_us, unnest([a, b]) AS member FROM links)
        WHERE run_us = r.run_us) AS players_in_teams,
       (SELECT count(*) FROM stored_teams)
           + (SELECT count(*) FROM new_teams WHERE since_us <= r.run_us) AS teams_stored
FROM runs r"""

TEAM_HISTORY = f"""
WITH runs AS (
    SELECT run_us, run_us - {2 * HOUR_US} AS from_us
    FROM (SELECT {AS_OF_US} - range * {HOUR_US // 2} AS run_us FROM range(12))),
suspects AS (
    SELECT DISTINCT runs.*, player_id FROM runs, stored_anomalies
    WHERE {_IS_SUSPECT_ALERT} AND epoch_us(anomaly_detected_at) BETWEEN from_us AND run_us),
links AS (
    SELECT x.run_us, a, b, count(DISTINCT round_id) AS rounds
    FROM {_SAME_ROUND_BET_PAIRS} JOIN suspects x ON x.player_id = a
        JOIN suspects y ON y.player_id = b AND y.run_us = x.run_us
    WHERE least(a_us, b_us) >= x.from_us AND greatest(a_us, b_us) <= x.run_us
    GROUP BY ALL HAVING rounds >= 10)
SELECT * EXCLUDE (run_us), make_timestamp(run_us) AS detected_at,
       make_timestamp(min(run_us) OVER team) AS first_detected_at,
       (count(*) OVER team)::INTEGER AS runs_detected
FROM (SELECT run_us, {_STAR_TEAM_COLUMNS} FROM links GROUP BY run_us, a)
WINDOW team AS (PARTITION BY detected_team_id)
QUALIFY run_us = max(run_us) OVER team"""

LIVE_TEAMS = f"""
WITH suspects AS (
    SELECT player_id, max(anomaly_detected_at) AS flagged_at FROM ({ALERTS})
    WHERE {_IS_SUSPECT_ALERT} GROUP BY ALL)
SELECT detected_team_id, member_count, team_correlation,
       (SELECT max(flagged_at) FROM suspects WHERE list_contains(player_ids, player_id))
           AS detected_at,
       'AP_CLUSTER_' || a AS team_name, player_ids
FROM (SELECT a, {_STAR_TEAM_COLUMNS} FROM ({_links("true")}) GROUP BY a)"""

CONNECTED_TEAMS = f"""
WITH RECURSIVE suspects AS ({_flagged_players()}),
links AS MATERIALIZED ({_links(f"a_us >= {_CUTOFF_US}")}),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(a, root) AS (
    SELECT a, a FROM edges UNION SELECT b, root FROM reach JOIN edges USING (a)),
members AS (SELECT a, min(root) AS root FROM reach GROUP BY a)
SELECT 'TEAM_' || root AS detected_team_id,
       len(list_distinct(list(a) || list(b)))::INTEGER AS member_count, count(*) AS links,
       {_TEAM_CORRELATION} AS team_correlation,
       list_sort(list_distinct(list(a) || list(b))) AS player_ids
FROM links JOIN members USING (a) GROUP BY root"""

COPLAY_PAIRS = f"""
WITH played AS (
    SELECT player_id, count(DISTINCT (table_id, round_id)) AS rounds FROM bet_events GROUP BY ALL)
SELECT a AS player_id_1, b AS player_id_2, count(DISTINCT (table_id, round_id)) AS shared_rounds,
       count(DISTINCT table_id) AS shared_tables, x.rounds AS rounds_1, y.rounds AS rounds_2
FROM {_SAME_ROUND_BET_PAIRS} JOIN played x ON x.player_id = a JOIN played y ON y.player_id = b
GROUP BY ALL HAVING shared_rounds >= 10"""

_COPLAY_EDGES = f"""
SELECT unnest([player_id_1, player_id_2]) AS player_id,
       unnest([player_id_2, player_id_1]) AS other, shared_rounds
FROM ({COPLAY_PAIRS})"""

HOPS_TO_FLAGGED = f"""
WITH RECURSIVE edges AS MATERIALIZED ({_COPLAY_EDGES}),
reached(player_id, hops, nearest_flagged) USING KEY (player_id) AS (
    SELECT player_id, 0, player_id FROM ({_flagged_players()})
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_flagged) FROM reached JOIN edges USING (player_id)
    WHERE other NOT IN (SELECT player_id FROM recurring.reached) GROUP BY other)
SELECT * FROM (SELECT DISTINCT player_id FROM bet_events) LEFT JOIN reached USING (player_id)"""

SUSPICION_RANK = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, shared_rounds / sum(shared_rounds) OVER (PARTITION BY player_id) AS share,
           other IN ({_flagged_players()}) AS other_is_flagged
    FROM ({_COPLAY_EDGES})),
scores(step, player_id, is_flagged, suspicion) AS (
    SELECT DISTINCT 0, other, other_is_flagged, other_is_flagged::DOUBLE FROM edges
    UNION ALL
    SELECT step + 1, other, other_is_flagged,
           0.15 * other_is_flagged::DOUBLE + 0.85 * sum(suspicion * share)
    FROM scores JOIN edges USING (player_id) WHERE step < 20 GROUP BY step, other, other_is_flagged)
SELECT * EXCLUDE (step) FROM scores WHERE step = 20"""

PAIR_CORRELATIONS = f"""
WITH openers AS (
    SELECT * FROM bet_events WHERE NOT is_shuffle
    QUALIFY row_number() OVER (
        PARTITION BY table_id, round_id, player_id ORDER BY event_us, event_id) = 1),
observations AS (
    SELECT x.player_id AS player_id_1, y.player_id AS player_id_2, x.bet_amount AS bet_1,
           y.bet_amount AS bet_2, greatest(x.event_us, y.event_us) AS event_us
    FROM openers x JOIN openers y USING (table_id, round_id) WHERE x.player_id < y.player_id)
SELECT player_id_1, player_id_2, make_timestamp(end_us) AS window_end, count(*) AS shared_rounds,
       {correlation("bet_1", "bet_2")} AS bet_corr
FROM {explode_windows("observations")} GROUP BY ALL HAVING shared_rounds >= 10"""

SPOTTER_CALL_INS = f"""
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY player_id) AS entrant_entries
    FROM {SEATS} WHERE true_count >= 1),
flat_bettors AS (
    SELECT e.event_id, e.player_id AS entrant_id, entrant_entries, table_id, e.round_id, b.player_id
    FROM entries e JOIN {BETS} b USING (table_id)
    WHERE b.player_id <> e.player_id AND e.event_us - b.event_us BETWEEN 1 AND {WINDOW_US}
    GROUP BY ALL
    HAVING count(*) >= 5 AND min(bet_amount) > 0 AND max(bet_amount) <= 2 * min(bet_amount))
SELECT entrant_id, player_id AS spotter_id, count(*) AS call_ins,
       count(DISTINCT table_id) AS tables_shared, entrant_entries,
       count(*) / entrant_entries AS call_in_share
FROM flat_bettors SEMI JOIN bet_events USING (table_id, round_id, player_id)
GROUP BY entrant_id, player_id, entrant_entries"""

MEMBERSHIPS = """(
    SELECT detected_team_id, unnest(list_distinct(player_ids)) AS player_id FROM stored_teams)"""

TEAM_PROFIT = f"""
WITH staked AS (
    SELECT detected_team_id, count(DISTINCT m.player_id) AS members,
           count(DISTINCT b.player_id) AS active_members, count(DISTINCT table_id) AS tables_played,
           {total("bet_amount")} AS total_staked
    FROM stored_teams LEFT JOIN {MEMBERSHIPS} m USING (detected_team_id)
        LEFT JOIN {BETS} b USING (player_id)
    GROUP BY ALL),
winnings AS (SELECT player_id, {total("payout")} AS won FROM {OUTCOMES} GROUP BY ALL)
SELECT staked.*, coalesce(sum(won), 0)::DECIMAL(20,2) AS total_won,
       first(player_id ORDER BY won DESC, player_id) FILTER (won IS NOT NULL) AS top_winner
FROM staked LEFT JOIN {MEMBERSHIPS} USING (detected_team_id) LEFT JOIN winnings USING (player_id)
GROUP BY ALL"""
