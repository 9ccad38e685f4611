"""Jobs that load, validate and export the roster."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pitlens import schemas
from pitlens.operators import roster
from pitlens.operators.roster import GAMING_TABLE_FILE, PLAYER_FILE, RosterFile
from pitlens.plans.defaults import AS_OF
from pitlens.sinks.exports import write_lines
from pitlens.sinks.specs import GAMING_TABLES, PLAYERS
from pitlens.sinks.table import TableSpec
from pitlens.sinks.warehouse import Output, Warehouse
from pitlens.sources.catalog import Catalog
from pitlens.sources.load_files import read_load_file

INVALID_PROFILES = TableSpec(
    "unusable_profiles", {"player_id": "string", "reason": "string"}, ("player_id",)
)


def rejected_lines_spec(target: TableSpec) -> TableSpec:
    """Return the table spec for lines rejected by the latest load of ``target``."""
    return TableSpec(
        f"{target.name}_refused",
        schemas.ROSTER_LINES | {"reason": "string"},
        ("line_id",),
    )


def _read_roster_lines(
    catalog: Catalog, file_spec: RosterFile, load_file: str | None
) -> DataFrame:
    if load_file:
        return read_load_file(catalog.spark, load_file, file_spec.target)
    return catalog.read("roster_lines")


def _load_roster_table(
    validated_df: DataFrame, warehouse: Warehouse, spec: TableSpec, as_of: datetime
) -> DataFrame:
    is_valid = col("reason").isNull()
    warehouse.table(rejected_lines_spec(spec)).replace_all(
        validated_df.where(~is_valid)
    )
    audit_columns = {"created_at": lit(as_of), "updated_at": lit(as_of)}
    table = warehouse.table(spec)
    table.replace_all(validated_df.where(is_valid).withColumns(audit_columns))
    return table.read()


def roster_load_players(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    as_of: datetime = AS_OF,
    load_file: str | None = None,
) -> DataFrame:
    """Overwrite the player table with the valid lines of a load file and quarantine the rest."""
    lines_df = _read_roster_lines(Catalog(spark, data_dir), PLAYER_FILE, load_file)
    validated_df = roster.validate_lines(lines_df, PLAYER_FILE)
    return _load_roster_table(validated_df, Warehouse.at(spark, output), PLAYERS, as_of)


def roster_load_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: Output = None,
    as_of: datetime = AS_OF,
    load_file: str | None = None,
) -> DataFrame:
    """Overwrite the gaming table settings with the valid lines of a load file."""
    lines_df = _read_roster_lines(
        Catalog(spark, data_dir), GAMING_TABLE_FILE, load_file
    )
    validated_df = roster.validate_lines(lines_df, GAMING_TABLE_FILE)
    return _load_roster_table(
        validated_df, Warehouse.at(spark, output), GAMING_TABLES, as_of
    )


def roster_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the load files as a dry run and return each rejected line with its reason."""
    return roster.get_rejected_lines(Catalog(spark, data_dir).read("roster_lines"))


def roster_export(
    spark: SparkSession, data_dir: str, *, output: Output = None
) -> DataFrame:
    """Export the players as tab-separated load files."""
    lines_df = roster.format_export_lines(
        Catalog(spark, data_dir).players, roster.PLAYER_FILE
    )
    write_lines(lines_df, Warehouse.at(spark, output).export_folder("roster_export"))
    return lines_df


def player_profiles_load(
    spark: SparkSession, data_dir: str, *, output: Output = None
) -> DataFrame:
    """Return typed player profiles with parsed bet ramps, and record invalid ones in a table."""
    validated_df = roster.validate_profiles(Catalog(spark, data_dir).players)
    rejects_table = Warehouse.at(spark, output).table(INVALID_PROFILES)
    rejects_table.replace_all(validated_df.where(col("reason").isNotNull()))
    return roster.filter_valid_profiles(validated_df)
