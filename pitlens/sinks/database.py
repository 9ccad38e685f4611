"""Mirror result tables to the dashboard's PostgreSQL database.

Spark's JDBC writer cannot upsert. Executors therefore load a staging table in parallel, and a
single transaction merges it into the target table, which makes each write atomic.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pitlens.operators.relational import get_covering_time_ranges
from pitlens.operators.skew import skew_semi_join
from pitlens.schemas import Layout
from pitlens.sinks.table import Table, TableSpec
from pitlens.storage import cached

# Spark-to-PostgreSQL type mapping, for the types whose names differ.
_SQL_TYPES = {
    "string": "text",
    "double": "double precision",
    "timestamp": "timestamptz",
    "binary": "bytea",
    "array<string>": "text[]",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties``, such as user and password, apply to every connection."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        scala_properties = self.spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        # Use Spark's connection factory, which also finds JDBC jars added with --packages.
        options = jdbc.JDBCOptions(self.url, "unused", scala_properties)
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def read(self, table: str) -> DataFrame:
        """Read a database table over JDBC, with column pruning and predicate pushdown."""
        return self.spark.read.option("fetchsize", 10_000).jdbc(
            self.url, table, properties=dict(self.properties)
        )

    def load(self, df: DataFrame, table: str) -> None:
        """Append rows to an existing table from the executors."""
        writer = df.repartition(self.max_connections).write
        writer.jdbc(self.url, table, "append", dict(self.properties))


@dataclass(frozen=True)
class MirrorSpec:
    """A database table's schema and the SQL expression for each column updated on upsert."""

    layout: Layout
    updates: Mapping[str, str]


class MirroredTable(Table):
    """A result table that replicates every write to a database table of the same name.

    Both writes are idempotent, so a job that fails between them recovers on rerun. An upsert sends
    the merged rows for the affected keys, so the database needs no merge rules of its own.
    """

    def __init__(
        self, folder: str, spec: TableSpec, database: Database, mirror_spec: MirrorSpec
    ):
        super().__init__(database.spark, folder, spec)
        self._database = database
        self._columns = list(mirror_spec.layout)
        self._updates = mirror_spec.updates
        columns = [
            f"{name} {_SQL_TYPES.get(dtype, dtype)}"
            for name, dtype in mirror_spec.layout.items()
        ]
        definition = ", ".join([*columns, f"PRIMARY KEY ({', '.join(spec.key)})"])
        database.execute(f"CREATE TABLE IF NOT EXISTS {spec.name} ({definition})")

    def read_database(self) -> DataFrame:
        """Read the database copy of the table, including changes made by other systems."""
        return self.spec.conform(self._database.read(self.spec.name))

    def upsert(self, df: DataFrame) -> DataFrame:
        written_df = super().upsert(df)
        time_col = self.spec.dated_by
        if not written_df.isEmpty():
            merged_df = (
                self.read(*get_covering_time_ranges(written_df, time_col))
                if time_col
                else self.read()
            )
            assignments = ", ".join(
                f"{name} = {expr}" for name, expr in self._updates.items()
            )
            self._mirror(
                skew_semi_join(merged_df, written_df, self.spec.key),
                f"DO UPDATE SET {assignments}",
            )
        return written_df

    def insert_new(self, df: DataFrame) -> DataFrame:
        with cached(df):
            self._mirror(df, "DO NOTHING")
            return super().insert_new(df)

    def replace_all(self, df: DataFrame) -> None:
        super().replace_all(df)
        self._mirror(self.read(), "DO NOTHING", f"DELETE FROM {self.spec.name}")

    def _mirror(self, df: DataFrame, on_conflict: str, *pre_statements: str) -> None:
        target = self.spec.name
        staging = f"staging_{uuid.uuid4().hex}"
        columns = ", ".join(self._columns)
        key_cols = ", ".join(self.spec.key)
        self._database.execute(
            f"CREATE TABLE {staging} AS SELECT {columns} FROM {target} LIMIT 0"
        )
        try:
            self._database.load(self.spec.conform(df).select(self._columns), staging)
            # Deduplicate with DISTINCT ON: a task retried after committing loads its rows twice.
            self._database.execute(
                *pre_statements,
                f"INSERT INTO {target} ({columns}) SELECT DISTINCT ON ({key_cols}) {columns} "
                f"FROM {staging} ON CONFLICT ({key_cols}) {on_conflict}",
            )
        finally:
            self._database.execute(f"DROP TABLE {staging}")
