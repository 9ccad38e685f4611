"""Storage locations for job output."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pitlens.sinks.database import Database, MirroredTable
from pitlens.sinks.specs import MIRROR_SPECS
from pitlens.sinks.table import Table, TableSpec
from pitlens.storage import allocate_folder


@dataclass(frozen=True)
class Warehouse:
    """The root folder for result tables, streaming checkpoints and exports.

    Jobs that reuse a warehouse resume from its saved state. If ``database`` is set, the dashboard's
    tables are also mirrored to it.
    """

    spark: SparkSession
    folder: str
    database: Database | None = None

    @classmethod
    def at(cls, spark: SparkSession, output: "Output") -> "Warehouse":
        """Resolve an instance or path to a warehouse, defaulting to a new one on shared storage."""
        if isinstance(output, Warehouse):
            return output
        return cls(
            spark, str(output or allocate_folder(spark, "warehouse")).rstrip("/")
        )

    def table(self, spec: TableSpec, seed: DataFrame | None = None) -> Table:
        """Return a result table, initializing it from ``seed`` if it does not exist yet."""
        folder = f"{self.folder}/{spec.name}"
        if self.database and spec.name in MIRROR_SPECS:
            table = MirroredTable(folder, spec, self.database, MIRROR_SPECS[spec.name])
        else:
            table = Table(self.spark, folder, spec)
        if seed is not None and not table.exists():
            table.insert_new(seed)
        return table

    def checkpoint_folder(self, job_name: str) -> str:
        return f"{self.folder}/checkpoints/{job_name}"

    def export_folder(self, name: str) -> str:
        """Return a unique timestamped path for a run, so earlier exports are not overwritten."""
        return f"{self.folder}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


Output = Warehouse | str | None
