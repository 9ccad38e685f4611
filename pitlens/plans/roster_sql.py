"""DuckDB reference queries for the roster jobs."""

from pitlens.operators.roster import GAMING_TABLE_FILE, PLAYER_FILE, RosterFile
from pitlens.plans.common_sql import AS_OF_US

_INTEGER_PATTERN = "'-?[0-9]+'"
_NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
_NULL_MARKER = r"'\N'"


def _is_valid_field(name: str, sql_type: str) -> str:
    if name == "player_role":
        return "length(player_role) <= 20"
    if name == "bet_spread":
        # json_valid accepts trailing commas and NaN/Infinity literals, so reject them explicitly.
        masked_json = r"""regexp_replace(bet_spread, '"(\\.|[^"\\])*"', '0', 'g')"""
        is_nonstandard = rf"regexp_matches({masked_json}, '(?i),\s*[]}}]|nan|inf')"
        return f"json_valid(bet_spread) AND NOT {is_nonstandard}"
    if sql_type == "string":
        return "true"
    pattern = _INTEGER_PATTERN if sql_type == "int" else _NUMBER_PATTERN
    return f"regexp_full_match({name}, {pattern}) AND TRY_CAST({name} AS {sql_type}) IS NOT NULL"


def _validated_lines_sql(file_spec: RosterFile) -> str:
    field_exprs = (
        f"nullif(parts[{i}], {_NULL_MARKER}) AS {name}"
        for i, name in enumerate(file_spec.fields, 1)
    )
    field_checks = (
        f"({name} IS NULL OR {_is_valid_field(name, sql_type)})"
        for name, sql_type in file_spec.fields.items()
    )
    return f"""
WITH split AS (
    SELECT line_id, target_table, string_split(line_text, chr(9)) AS parts, {", ".join(field_exprs)}
    FROM roster_lines WHERE target_table = '{file_spec.target}'),
judged AS (
    SELECT *, CASE WHEN len(parts) <> {len(file_spec.fields)} THEN 'field_count'
                   WHEN {" || ".join(file_spec.required)} IS NULL THEN 'missing_value'
                   WHEN NOT ({" AND ".join(field_checks)}) THEN 'bad_value' END AS fault
    FROM split)
SELECT *, coalesce(fault, if(line_id > min(line_id) OVER (PARTITION BY {file_spec.key}, fault),
                             'repeated_key', NULL)) AS reason
FROM judged"""


def _loaded_rows_sql(file_spec: RosterFile, *audit_columns: str) -> str:
    columns = [
        f"TRY_CAST({name} AS {sql_type}) AS {name}"
        for name, sql_type in file_spec.fields.items()
    ]
    columns += [f"make_timestamp({AS_OF_US}) AS {name}" for name in audit_columns]
    return f"SELECT {', '.join(columns)} FROM ({_validated_lines_sql(file_spec)}) WHERE reason IS NULL"


LOADED_PLAYERS = _loaded_rows_sql(PLAYER_FILE, "created_at", "updated_at")
LOADED_GAMING_TABLES = _loaded_rows_sql(GAMING_TABLE_FILE, "created_at")

REJECTED_LINES = f"""
SELECT line_id, target_table, reason FROM (
    ({_validated_lines_sql(PLAYER_FILE)}) UNION ALL BY NAME ({_validated_lines_sql(GAMING_TABLE_FILE)}) UNION ALL BY NAME
    SELECT *, 'unknown_target' AS reason FROM roster_lines
    WHERE target_table NOT IN ('players', 'gaming_tables'))
WHERE reason IS NOT NULL"""

_EXPORTED_FIELDS = ", ".join(
    rf"coalesce(regexp_replace({name}::VARCHAR, '[\t\n]', ' ', 'g'), {_NULL_MARKER})"
    for name in PLAYER_FILE.fields
)
EXPORTED_LINES = f"""
SELECT player_id, concat_ws(chr(9), {_EXPORTED_FIELDS}) AS line_text FROM players"""

PLAYER_PROFILES = f"""
WITH entries AS (
    SELECT player_id, e.id AS place,
           if(regexp_full_match(e.key, {_INTEGER_PATTERN}), TRY_CAST(e.key AS INTEGER), NULL) AS step,
           if(e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(e.value ->> '$', {_NUMBER_PATTERN}),
              TRY_CAST(e.value ->> '$' AS DOUBLE), NULL) AS units
    FROM players, json_each(bet_spread) e),
ramps AS (
    SELECT player_id, list(step ORDER BY step) AS steps, list(units ORDER BY step) AS units
    FROM (SELECT player_id, step, arg_max(units, place) AS units FROM entries GROUP BY ALL)
    GROUP BY ALL)
SELECT player_id, player_role, team_id, bankroll::DOUBLE AS bankroll,
       initial_bankroll::DOUBLE AS initial_bankroll, skill::DOUBLE AS skill,
       counting::DOUBLE AS counting, kelly_unit::DOUBLE AS kelly_unit,
       coalesce(steps, []) AS ramp_counts, coalesce(units, []) AS ramp_units,
       entry_tc::DOUBLE AS entry_tc, exit_tc::DOUBLE AS exit_tc,
       max_session_loss_pct::DOUBLE AS max_session_loss_pct,
       max_session_win_pct::DOUBLE AS max_session_win_pct
FROM players LEFT JOIN ramps USING (player_id)
WHERE player_role IN ('casual', 'advantage', 'spotter', 'back_counter', 'big_player')
  AND bankroll > 0 AND initial_bankroll > 0
  AND skill + counting + kelly_unit + max_session_loss_pct + max_session_win_pct IS NOT NULL
  AND json_type(bet_spread) = 'OBJECT'
  AND player_id NOT IN (SELECT player_id FROM entries WHERE step IS NULL OR units IS NULL)"""
