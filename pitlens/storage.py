"""Shared file system paths and lineage truncation that survives executor loss."""

import json
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pitlens.session import is_local


class SharedPath:
    """A path on a Hadoop file system, resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = path.rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a file in this directory. Return False if it already exists."""
        target = self / name
        if target.exists():
            return False
        temp_path = self / f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not target.exists() and self._fs.rename(temp_path._path, target._path)

    def publish_json(self, name: str, content: object) -> bool:
        return self.publish_text(name, json.dumps(content))


class ManagedFolder(SharedPath):
    """A directory with a unique random name, making it the only path type that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.token = uuid.uuid4().hex
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}{self.token}")

    def discard(self) -> None:
        self._fs.delete(self._path, True)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if root.startswith("file:") and not sc.master.startswith("local"):
            warnings.warn(
                f"{root} must be the same mounted folder on every machine", stacklevel=1
            )
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitlens-"))
    return sc.getCheckpointDir()


def allocate_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a new, unique path under the checkpoint root."""
    return ManagedFolder(spark, get_checkpoint_root(spark), f"pitlens/{purpose}-")


_scratch_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_folders", default=None
)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table on shared storage and read it back.

    This truncates lineage and gives the optimizer accurate size statistics.
    """
    return _write_scratch_table(rows, _scratch_folders.get())


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    outer_scope = _scratch_folders.get()
    with scratch_scope():
        return _write_scratch_table(compute(), outer_scope)


def _write_scratch_table(
    rows: DataFrame, scope: list[ManagedFolder] | None
) -> DataFrame:
    spark = rows.sparkSession
    folder = allocate_folder(spark, "scratch")
    if scope is not None:
        scope.append(folder)
    rows.write.parquet(str(folder))
    return spark.read.schema(rows.schema).parquet(str(folder))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` created inside the block."""
    created_folders: list[ManagedFolder] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the block, without truncating lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
