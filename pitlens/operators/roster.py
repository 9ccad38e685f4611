"""Load, validate and export tab-separated roster files, and look up roster settings."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat_ws,
    forall,
    from_json,
    get,
    length,
    lit,
    map_entries,
    nullif,
    reverse,
    schema_of_variant,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from pitlens import schemas
from pitlens.functions.text import is_json
from pitlens.operators.relational import union_all
from pitlens.operators.skew import skew_join
from pitlens.rules import PLAYER_ROLES, TABLE_DEFAULTS, UNKNOWN_ROLE
from pitlens.storage import materialize

NULL_MARKER = "\\N"
MAX_ROLE_LENGTH = 20

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


@dataclass(frozen=True)
class RosterFile:
    """The schema of a roster file. Its first field is the primary key."""

    target: str
    fields: schemas.Layout
    required: tuple[str, ...]

    @property
    def key(self) -> str:
        return next(iter(self.fields))


PLAYER_FILE = RosterFile(
    "players",
    schemas.PLAYER_FIELDS,
    ("player_id", "player_role", "bankroll", "initial_bankroll"),
)
GAMING_TABLE_FILE = RosterFile(
    "gaming_tables", schemas.GAMING_TABLE_FIELDS, ("table_id",)
)
ROSTER_FILES = (PLAYER_FILE, GAMING_TABLE_FILE)


def validate_lines(lines: DataFrame, file: RosterFile) -> DataFrame:
    """Parse a roster file's lines into typed fields, setting ``reason`` on rejected lines.

    The first valid line for each key is accepted, and later ones are rejected as duplicates.
    """
    split_lines = lines.where(col("target_table") == file.target).withColumn(
        "parts", split("line_text", "\t")
    )
    raw_fields = {
        name: nullif(get("parts", index), lit(NULL_MARKER))
        for index, name in enumerate(file.fields)
    }
    parsed = split_lines.withColumns(
        {
            name: _parse_field(name, sql_type, raw_fields[name])
            for name, sql_type in file.fields.items()
        }
    )
    has_required_fields = reduce(
        and_, (raw_fields[name].isNotNull() for name in file.required)
    )
    all_fields_parsed = reduce(
        and_,
        (text.isNull() | col(name).isNotNull() for name, text in raw_fields.items()),
    )
    rejection_reason = (
        when(size("parts") != len(file.fields), "field_count")
        .when(~has_required_fields, "missing_value")
        .when(~all_fields_parsed, "bad_value")
    )
    validated = materialize(parsed.withColumn("reason", rejection_reason).drop("parts"))

    is_valid = col("reason").isNull()
    first_lines = (
        validated.where(is_valid)
        .groupBy(file.key)
        .agg(F.min("line_id").alias("first_line"))
    )
    duplicate_reason = when(col("line_id") > col("first_line"), "repeated_key")
    return (
        skew_join(validated, first_lines, file.key)
        .withColumn("reason", coalesce("reason", duplicate_reason))
        .drop("first_line")
    )


def _parse_field(name: str, sql_type: str, text: Column) -> Column:
    """Parse a field's text into its SQL type, returning null if it is invalid."""
    if name == "player_role":
        return when(length(text) <= MAX_ROLE_LENGTH, text)
    if name == "bet_spread":
        return when(is_json(text), text)
    if sql_type == "string":
        return text
    has_valid_format = text.rlike(
        _INTEGER_PATTERN if sql_type == "int" else _NUMBER_PATTERN
    )
    return when(has_valid_format, text.try_cast(sql_type))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return all lines that fail validation or have an unknown target table, with the reason."""
    has_known_target = col("target_table").isin([file.target for file in ROSTER_FILES])
    unknown_target_lines = lines.where(~has_known_target).withColumn(
        "reason", lit("unknown_target")
    )
    validated = union_all(
        unknown_target_lines, *(validate_lines(lines, file) for file in ROSTER_FILES)
    )
    return validated.where(col("reason").isNotNull()).select(
        "line_id", "target_table", "reason"
    )


def format_export_lines(df: DataFrame, file: RosterFile) -> DataFrame:
    """Return each row's key and TSV ``line_text``. Tabs and line feeds in values become spaces."""
    field_texts = (
        translate(col(name).cast("string"), "\t\n", "  ") for name in file.fields
    )
    line = concat_ws("\t", *(coalesce(text, lit(NULL_MARKER)) for text in field_texts))
    return df.select(file.key, line.alias("line_text"))


def _parse_ramp_steps(json_column: str) -> Column:
    """Parse a JSON object into (``count``, ``units``) structs, last first; invalid fields are null."""

    def parse_step(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        json_type = schema_of_variant(value)
        is_quoted_number = (json_type == "STRING") & value.try_cast("string").rlike(
            _NUMBER_PATTERN
        )
        is_number = json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") | is_quoted_number
        return struct(
            when(key.rlike(_INTEGER_PATTERN), key.try_cast("int")).alias("count"),
            when(is_number, value.try_cast("double")).alias("units"),
        )

    return transform(
        reverse(map_entries(from_json(json_column, "map<string, variant>"))), parse_step
    )


def validate_profiles(players: DataFrame) -> DataFrame:
    """Return typed player profiles with parsed bet ramps, setting ``reason`` on invalid profiles.

    A ramp maps true counts, ascending in ``ramp_counts``, to multiples of the table minimum in
    ``ramp_units``. If several steps have the same count, the last one is used.
    """
    steps = col("steps")
    counts = sort_array(array_distinct(steps["count"]))
    units = transform(
        counts,
        lambda count: get(steps["units"], array_position(steps["count"], count) - 1),
    )
    bankroll_columns = ["bankroll", "initial_bankroll"]
    strategy_columns = ["skill", "counting", "kelly_unit"]
    limit_columns = ["max_session_loss_pct", "max_session_win_pct"]
    checks = {
        "unknown_role": col("player_role").isin(*PLAYER_ROLES),
        "no_bankroll": reduce(and_, (col(name) > 0 for name in bankroll_columns)),
        "missing_setting": reduce(
            and_, (col(name).isNotNull() for name in strategy_columns + limit_columns)
        ),
        "bad_ramp": forall(
            steps, lambda step: step["count"].isNotNull() & step["units"].isNotNull()
        ),
    }
    rejection_reasons = [
        when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()
    ]

    def cast_to_double(*names: str) -> list[Column]:
        return [col(name).cast("double") for name in names]

    # Materialize so that downstream filters do not each parse the JSON again.
    parsed = materialize(players.withColumn("steps", _parse_ramp_steps("bet_spread")))
    return parsed.select(
        "player_id",
        "player_role",
        "team_id",
        *cast_to_double(*bankroll_columns, *strategy_columns),
        counts.alias("ramp_counts"),
        units.alias("ramp_units"),
        *cast_to_double("entry_tc", "exit_tc", *limit_columns),
        coalesce(*rejection_reasons).alias("reason"),
    )


def filter_valid_profiles(profiles: DataFrame) -> DataFrame:
    """Return the rows from ``validate_profiles`` that passed validation."""
    return profiles.where(col("reason").isNull()).drop("reason")


def with_table_settings(
    df: DataFrame,
    gaming_tables: DataFrame,
    *settings: str,
    like: DataFrame | None = None
) -> DataFrame:
    """Add each row's gaming table settings, falling back to the house defaults where missing."""
    joined = skew_join(
        df, gaming_tables.select("table_id", *settings), "table_id", like=like
    )
    return joined.withColumns(
        {name: coalesce(name, lit(TABLE_DEFAULTS[name])) for name in settings}
    )


def with_roles(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add the ground-truth ``player_role`` to rows that are already aggregated per player."""
    roles = players.select("player_id", "player_role")
    return df.join(roles, "player_id", "left").fillna({"player_role": UNKNOWN_ROLE})
