"""Size-balanced sharding with fixed virtual slots, using only built-in Spark functions.

Each record hashes to a stable slot, one of a few thousand. A small versioned map assigns slots to
shards. Rebalancing updates that map, so only records in reassigned slots change shard.

Slots are keyed by text hash, so duplicate texts share a shard and cannot leak across a
train/validation split. A text is spread across shards only if its duplicates exceed a whole shard.
"""

import heapq
import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    nvl,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from pitlens.operators.relational import unique_column_name
from pitlens.storage import SharedPath


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping.

    Attributes:
        shard_of_slot: the shard of each slot, or -1 before the first version.
        spread_texts: hashes of skewed texts, whose duplicates are assigned to slots by ``doc_id``.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_texts: list[int]

    def slot(self) -> Column:
        """Return the slot expression for records from ``with_size_and_hash``."""
        is_skewed = col("text_hash").isin(self.spread_texts)
        key = when(is_skewed, xxhash64("doc_id")).otherwise(col("text_hash"))
        return pmod(key, lit(len(self.shard_of_slot))).cast("int")

    def shard(self) -> Column:
        """Return the shard expression for records from ``with_size_and_hash``."""
        return from_json(lit(json.dumps(self.shard_of_slot)), "array<int>")[self.slot()]

    def loads(self, slot_bytes: list[int]) -> list[int]:
        """Return the size of each shard in bytes."""
        loads = [0] * self.shards
        for shard, size in zip(self.shard_of_slot, slot_bytes):
            loads[shard] += size
        return loads

    def rebalanced(self, slot_bytes: list[int], num_shards: int) -> "SlotMap":
        """Return a map that moves slots overflowing a shard's target size to the smallest shards."""
        target_bytes = sum(slot_bytes) / num_shards
        loads = [0] * num_shards
        unassigned_slots = []
        mapping = list(self.shard_of_slot)
        for slot in sorted(range(len(mapping)), key=lambda slot: -slot_bytes[slot]):
            if (
                0 <= mapping[slot] < num_shards
                and loads[mapping[slot]] + slot_bytes[slot] <= target_bytes
            ):
                loads[mapping[slot]] += slot_bytes[slot]
            elif slot_bytes[slot]:
                unassigned_slots.append(slot)
            else:
                mapping[slot] = slot % num_shards
        load_heap = sorted((load, shard) for shard, load in enumerate(loads))
        for slot in unassigned_slots:
            load, mapping[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], mapping[slot]))
        return replace(self, shards=num_shards, shard_of_slot=mapping)


class SlotMapStore:
    """Stores every version of a slot map in a shared folder. Versions are immutable."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = SharedPath(spark, folder)

    def versions(self) -> list[int]:
        stems = (name.removesuffix(".json") for name in self._folder.child_names())
        return sorted(int(stem) for stem in stems if stem.isdigit())

    def read(self, version: int) -> SlotMap:
        return SlotMap(**json.loads((self._folder / f"{version:06}.json").read_text()))

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def publish(self, slot_map: SlotMap) -> None:
        if not self._folder.publish_json(
            f"{slot_map.version:06}.json", asdict(slot_map)
        ):
            raise FileExistsError(
                f"another job has published version {slot_map.version}"
            )


def with_size_and_hash(docs: DataFrame) -> DataFrame:
    """Add ``size`` and ``text_hash`` columns, overwriting any with the same names.

    The size is the UTF-8 byte length of ``text`` (0 if null) plus one for a separator. The other
    functions in this module need only these two columns and ``doc_id``.
    """
    size = nvl(octet_length("text"), lit(0)).cast("long") + 1
    return docs.withColumns({"size": size, "text_hash": xxhash64("text")})


def balance_shards(
    records: DataFrame,
    store: SlotMapStore,
    num_shards: int,
    slots: int = 4096,
    tolerance: float = 0.02,
) -> SlotMap:
    """Return the stored slot map if it is still balanced, or publish and return a new version.

    ``records`` must come from ``with_size_and_hash``. If it is empty, the first version assigns
    slots round-robin.

    Args:
        slots: the number of slots in the first version. Later versions keep the same number.
        tolerance: the fraction by which the largest shard may exceed the mean before rebalancing.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    current_map = store.latest() or SlotMap(0, 0, [-1] * slots, [])
    new_map, slot_bytes = current_map, _compute_slot_sizes(records, current_map)
    target_bytes = sum(slot_bytes) / num_shards
    if current_map.shards == num_shards and max(
        current_map.loads(slot_bytes)
    ) <= target_bytes * (1 + tolerance):
        return current_map

    if oversized_slots := [
        slot for slot, size in enumerate(slot_bytes) if size > target_bytes
    ]:
        text_sizes = (
            records.where(current_map.slot().isin(oversized_slots))
            .groupBy("text_hash")
            .sum("size")
        )
        # Safe to collect: fewer than ``num_shards`` texts can each exceed the target shard size.
        skewed_hashes = {
            row.text_hash
            for row in text_sizes.where(text_sizes[1] > target_bytes).collect()
        }
        new_map = replace(
            current_map,
            spread_texts=sorted(skewed_hashes.union(current_map.spread_texts)),
        )
        slot_bytes = _compute_slot_sizes(records, new_map)

    new_map = new_map.rebalanced(slot_bytes, num_shards)
    if new_map != current_map:
        new_map = replace(new_map, version=current_map.version + 1)
        store.publish(new_map)
    return new_map


def _compute_slot_sizes(records: DataFrame, slot_map: SlotMap) -> list[int]:
    sizes = dict(records.groupBy(slot_map.slot()).sum("size").collect())
    return [sizes.get(slot, 0) for slot in range(len(slot_map.shard_of_slot))]


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` to records from ``with_size_and_hash``.

    Columns with the same names are overwritten. Positions are contiguous from 0 within each shard,
    in a deterministic pseudo-random order of the ids. Duplicate rows and rows with a null id each
    get a distinct position.

    To avoid sorting a whole shard in one task, rows are numbered within buckets and offset by the
    row count of the shard's preceding buckets.
    """
    bucket_col = unique_column_name(records, "stretch")
    offset_col = unique_column_name(records, "start")
    buckets_per_shard = max(len(slot_map.shard_of_slot) // slot_map.shards, 1)
    row_hash = xxhash64("doc_id", "text_hash")
    sharded = records.withColumns(
        {"virtual_slot": slot_map.slot(), "shard": slot_map.shard()}
    )
    sharded = sharded.withColumn(
        bucket_col, col("shard") * buckets_per_shard + pmod(row_hash, buckets_per_shard)
    )

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    counts = sharded.groupBy("shard", bucket_col).count()
    offsets = counts.select(
        bucket_col, (running_count - col("count")).alias(offset_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(row_hash, "doc_id")
    )
    # Safe to broadcast: the bucket count is at most max(slots, shards), regardless of row count.
    joined = sharded.join(broadcast(offsets), bucket_col)
    return joined.withColumn("position", col(offset_col) + row_number - 1).drop(
        bucket_col, offset_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)
