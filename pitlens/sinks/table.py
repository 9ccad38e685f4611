"""Keyed, merge-on-read result tables on plain Parquet, with atomic writes.

Each write adds an immutable folder (a *layer*), then commits a versioned manifest listing the
table's current layers. Readers use only the manifest, so failed writes are invisible and running
queries see a consistent snapshot. Upsert cost is proportional to the incoming rows: versions of a
key are merged by a group-by at read time, and small layers are periodically compacted within each
date partition.
"""

import json
import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Executor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, broadcast, col, expr, lit

from pitlens.functions.time import TimeRange, in_any_range, utc_date
from pitlens.operators.relational import (
    alias_columns,
    get_covering_time_ranges,
    union_all,
)
from pitlens.operators.skew import can_broadcast
from pitlens.schemas import Layout, to_ddl
from pitlens.storage import ManagedFolder, SharedPath, cached

log = logging.getLogger(__name__)

LAYERS_PER_COMPACTION = 8

_publishing = threading.Lock()
_compaction_pool: ContextVar[Executor | None] = ContextVar("merging_pool", default=None)


@contextmanager
def merging_in(pool: Executor) -> Iterator[None]:
    """Run compaction asynchronously in ``pool`` for writes made within this context."""
    token = _compaction_pool.set(pool)
    try:
        yield
    finally:
        _compaction_pool.reset(token)


def write_order() -> Column:
    """Return the write sequence column for merge rules. Later writes have higher values."""
    return col("_write_order")


def last_written(column: str) -> Column:
    """Return a merge rule that keeps the last written value, even if it is null."""
    return expr(f"max_by({column}, _write_order)")


def first_written(column: str) -> Column:
    """Return a merge rule that keeps the first written value, even if it is null."""
    return expr(f"min_by({column}, _write_order)")


@dataclass(frozen=True)
class TableSpec:
    """The schema, key, partitioning and merge rules of a result table.

    Attributes:
        dated_by: the timestamp column whose UTC date partitions the table. Its value must be the
            same for all versions of a key.
        merge: returns an associative aggregate per column for merging the versions of a key.
            Other columns default to ``last_written``.
        present_if: a SQL predicate. Upserting a row that fails it soft-deletes the key.
        is_sorted: whether each write sorts rows by key within each date partition.
    """

    name: str
    layout: Layout
    key: tuple[str, ...]
    dated_by: str | None = None
    date_column: str = "event_date"
    merge: Callable[[], dict[str, Column]] = dict
    present_if: str = "true"
    is_sorted: bool = False

    def merge_rules(self) -> dict[str, Column]:
        return {
            name: last_written(name) for name in self.layout if name not in self.key
        } | self.merge()

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema. Missing columns and failed casts become null."""
        input_cols = set(df.columns)
        return df.selectExpr(
            *(
                f"try_cast({name if name in input_cols else 'NULL'} AS {sql_type}) AS {name}"
                for name, sql_type in self.layout.items()
            )
        )


@dataclass(frozen=True)
class _Layer:
    """One write's files in one date partition. ``writes`` counts the writes compacted into them."""

    name: str
    day: str | None
    size: int
    writes: int = 1
    updates_keys: bool = False

    def lies_in(self, time_ranges: Collection[TimeRange]) -> bool:
        return any(
            time_range.touches(date.fromisoformat(self.day))
            for time_range in time_ranges
        )


def _select_layers_to_compact(layers: list[_Layer], day: str | None) -> list[_Layer]:
    """Select layers in a date partition for size-tiered compaction.

    A layer is selected with all newer ones once the group has at least ``LAYERS_PER_COMPACTION``
    layers and the newer ones total at least twice its size. This keeps both the layer count and
    write amplification logarithmic.
    """
    day_layers = [layer for layer in layers if layer.day == day]
    candidates = (
        day_layers[start:]
        for start in range(len(day_layers) - LAYERS_PER_COMPACTION + 1)
    )
    return next(
        (
            group
            for group in candidates
            if 3 * group[0].size <= sum(layer.size for layer in group)
        ),
        [],
    )


class Table:
    """A result table stored in a folder. Rows within a single write must be unique by key."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spec = spec
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._versions = self._folder / "_versions"
        self._known_version = 0

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return self._latest()[0]

    def exists(self) -> bool:
        """Return whether any write has been committed, including an empty one."""
        return self.version() > 0

    def read(self, *time_ranges: TimeRange) -> DataFrame:
        """Read the current snapshot, optionally filtered to rows in any of ``time_ranges``."""
        layers = [
            layer
            for layer in self._latest()[1]
            if not time_ranges or layer.lies_in(time_ranges)
        ]
        df = self._rows(layers).where(self.spec.present_if)
        return (
            df.where(in_any_range(time_ranges, col(self.spec.dated_by)))
            if time_ranges
            else df
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert new keys, merge into existing ones, and return the written rows."""
        return self._add(df, updates_keys=lambda _: True)

    def append(self, df: DataFrame) -> DataFrame:
        """Append without checking keys and return the written rows.

        Intended for logs whose readers deduplicate.
        """
        return self._add(df, updates_keys=lambda _: False)

    def insert_new(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows whose key is not already in the table."""
        initial_write_count = sum(layer.writes for layer in self._latest()[1])

        def has_concurrent_write(layers: list[_Layer]) -> bool:
            # A concurrent writer may have inserted the same keys, so readers must merge them.
            return sum(layer.writes for layer in layers) != initial_write_count

        if not initial_write_count:
            return self._add(df, has_concurrent_write)
        with cached(self.spec.conform(df)) as incoming_df:
            return self._add(self.not_stored(incoming_df), has_concurrent_write)

    def not_stored(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table. Evaluates ``df`` more than once.

        Only time ranges covering ``df`` are scanned, so a row arriving days late adds little cost.
        """
        key_cols = list(self.spec.key)
        time_col = self.spec.dated_by
        time_ranges = get_covering_time_ranges(df, time_col) if time_col else []
        if time_col and not time_ranges:
            return df
        existing_keys_df = self.read(*time_ranges).select(key_cols)
        if not can_broadcast(df):
            return df.join(existing_keys_df, key_cols, "left_anti")
        # Broadcast the small batch to avoid shuffling the existing keys.
        matched_keys_df = existing_keys_df.join(
            broadcast(df.select(key_cols)), key_cols, "left_semi"
        )
        return df.join(broadcast(matched_keys_df), key_cols, "left_anti").coalesce(1)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        new_layers = self._write(df)
        self._publish(lambda _: new_layers)

    def replace_dates(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite the date partitions present in ``df`` and clear any others in ``dates``."""
        new_layers = self._write(df)
        replaced_days = {
            *map(date.isoformat, dates),
            *(layer.day for layer in new_layers),
        }
        self._publish(
            lambda layers: [layer for layer in layers if layer.day not in replaced_days]
            + new_layers
        )

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the current manifest, for a retention policy to expire."""
        layers = self._latest()[1]
        layer_names = [
            name[6:] for name in self._folder.child_names() if name.startswith("layer=")
        ]
        paths_on_disk = {
            self._path(layer)
            for name in layer_names
            for layer in self._layers_named(name)
        }
        return sorted(paths_on_disk - set(map(self._path, layers)))

    def _add(
        self, df: DataFrame, updates_keys: Callable[[list[_Layer]], bool]
    ) -> DataFrame:
        new_layers = self._write(df)

        def append_layers(current: list[_Layer]) -> list[_Layer]:
            return current + [
                replace(layer, updates_keys=updates_keys(current))
                for layer in new_layers
            ]

        if new_layers or not self.exists():
            layers = self._publish(append_layers)
            pool = _compaction_pool.get()
            for day in (
                layer.day
                for layer in new_layers
                if _select_layers_to_compact(layers, layer.day)
            ):
                if pool:
                    pool.submit(self._merge_small_layers, day)
                else:
                    self._merge_small_layers(day)
        return self._rows(new_layers)

    def _merge_small_layers(self, day: str | None) -> None:
        """Compact a date partition. A failure loses no data and is retried on its next write."""
        if not (source_layers := _select_layers_to_compact(self._latest()[1], day)):
            return
        sort_cols = filter(None, [self.spec.dated_by, *self.spec.key])
        try:
            new_layers = self._write(self._rows(source_layers).orderBy(*sort_cols))
        except Exception:
            log.exception("could not merge the layers of %s", self._folder)
            return
        writes = sum(layer.writes for layer in source_layers)
        updates_keys = any(layer.updates_keys for layer in source_layers)
        compacted = [
            replace(layer, writes=writes, updates_keys=updates_keys)
            for layer in new_layers
        ]

        def replace_source_layers(current: list[_Layer]) -> list[_Layer]:
            if any(layer not in current for layer in source_layers):
                return current
            start = current.index(source_layers[0])
            return (
                current[:start]
                + compacted
                + [layer for layer in current[start:] if layer not in source_layers]
            )

        self._publish(replace_source_layers)

    def _write(self, df: DataFrame) -> list[_Layer]:
        folder = ManagedFolder(self._spark, str(self._folder), "layer=")
        spec = self.spec
        partition_cols = (
            {spec.date_column: utc_date(spec.dated_by)} if spec.dated_by else {}
        )
        df = spec.conform(df).withColumns(partition_cols)
        if spec.is_sorted:
            df = df.orderBy(*partition_cols, *spec.key)
        df.write.parquet(str(folder), partitionBy=list(partition_cols) or None)
        if not (layers := self._layers_named(folder.token)):
            folder.discard()
        return layers

    def _layers_named(self, name: str) -> list[_Layer]:
        folder = self._folder / f"layer={name}"
        if not self.spec.dated_by:
            return [_Layer(name, None, folder.size())]
        partitions = [child for child in folder.child_names() if "=" in child]
        return [
            _Layer(name, child.partition("=")[2], (folder / child).size())
            for child in partitions
        ]

    def _path(self, layer: _Layer) -> str:
        partition = f"/{self.spec.date_column}={layer.day}" if layer.day else ""
        return f"{self._folder}/layer={layer.name}{partition}"

    def _rows(self, layers: list[_Layer]) -> DataFrame:
        """Read and merge layers, shuffling only date partitions that may contain key updates."""
        layers_by_day = defaultdict(list)
        for layer in layers:
            layers_by_day[layer.day].append(layer)
        append_only_layers, layers_to_merge = [], []
        for day_layers in layers_by_day.values():
            (
                layers_to_merge
                if any(layer.updates_keys for layer in day_layers[1:])
                else append_only_layers
            ).extend(day_layers)

        dfs = [self._scan(append_only_layers)] if append_only_layers else []
        if layers_to_merge:
            position = array_position(
                lit([layer.name for layer in layers]), col("layer")
            )
            versions_df = self._scan(layers_to_merge).withColumn(
                "_write_order", position
            )
            dfs.append(
                versions_df.groupBy(*self.spec.key).agg(
                    *alias_columns(self.spec.merge_rules())
                )
            )
        return union_all(
            *map(self.spec.conform, dfs or [self._spark.range(0).limit(0)])
        )

    def _scan(self, layers: list[_Layer]) -> DataFrame:
        reader = self._spark.read.schema(f"{to_ddl(self.spec.layout)}, layer string")
        return reader.option("basePath", str(self._folder)).parquet(
            *map(self._path, layers)
        )

    def _latest(self) -> tuple[int, list[_Layer]]:
        """Return the latest version number and its layers.

        Versions are consecutive, so an exponential search avoids a directory listing.
        """
        version, stride = self._known_version, 1
        while stride:
            if (self._versions / f"{version + stride}.json").exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._known_version = version
        manifest = (
            json.loads((self._versions / f"{version}.json").read_text())
            if version
            else []
        )
        return version, [_Layer(**entry) for entry in manifest]

    def _publish(
        self, update_layers: Callable[[list[_Layer]], list[_Layer]]
    ) -> list[_Layer]:
        """Commit the next manifest. On conflict, reapply the update to the latest one and retry."""
        with _publishing:
            while True:
                version, layers = self._latest()
                layers = update_layers(layers)
                manifest = [asdict(layer) for layer in layers]
                if self._versions.publish_json(f"{version + 1}.json", manifest):
                    return layers
