"""Hash sharding with a fixed number of virtual slots.

A record's slot depends only on its id and never changes. A small, versioned map assigns slots to
shards, so rebalancing updates the map and moves only the records in reassigned slots. Ids are
hashed, so neither a large source nor a large group of duplicate documents can skew a slot.
"""

import bisect
import heapq
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.llm.documents import doc_id, text, unwrap_row, wrap_row
from assaylake.sources import filesystem

N_SLOTS = 8192
ID_BYTES = 8


def record_size() -> Column:
    """Return a document's size in bytes: its id plus its UTF-8 text, if any."""
    return (F.octet_length(text()).cast("long") + ID_BYTES).alias("size")


def virtual_slot(n_slots: int) -> Column:
    """Hash a record's id to a virtual slot. All null ids map to the same slot."""
    return (
        F.pmod(F.xxhash64(doc_id()), F.lit(n_slots)).cast("int").alias("virtual_slot")
    )


def compute_slot_sizes(
    records_df: DataFrame, size: Column, n_slots: int = N_SLOTS
) -> list[int]:
    """Return the total bytes per slot, including duplicate rows and treating null sizes as zero."""
    size_by_slot = dict(
        records_df.groupBy(virtual_slot(n_slots)).agg(F.sum(size)).collect()
    )
    return [size_by_slot.get(slot) or 0 for slot in range(n_slots)]


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of virtual slots to `n_shards` shards."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    @classmethod
    def balanced(cls, loads: Sequence[int], n_shards: int) -> "SlotMap":
        """Build an initial map by assigning slots, largest first, to the least loaded shard."""
        return cls(0, 0, (n_shards,) * len(loads)).rebalanced(loads, n_shards)

    def rebalanced(
        self, loads: Sequence[int], n_shards: int, tolerance: float = 0.005
    ) -> "SlotMap":
        """Return the next version for new loads or a new shard count, moving few slots.

        Slots of removed shards are reassigned first. Slots then move one at a time from the most to
        the least loaded shard until the gap is within `tolerance` times the mean load, or no move
        reduces it.
        """
        if n_shards < 1 or len(loads) != len(self.shards):
            raise ValueError(
                "a map needs at least one shard and one load for each of its slots"
            )
        shards = self._with_orphans_dealt(loads, n_shards)
        slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
        for load, slot in sorted(
            (load, slot) for slot, load in enumerate(loads) if load
        ):
            slots_by_shard[shards[slot]].append((load, slot))
        shard_loads = [sum(load for load, _ in slots) for slots in slots_by_shard]
        mean_load = sum(shard_loads) / n_shards
        while (gap := max(shard_loads) - min(shard_loads)) > tolerance * mean_load:
            source = shard_loads.index(max(shard_loads))
            target = shard_loads.index(min(shard_loads))
            load_to_move = min(
                shard_loads[source] - mean_load, mean_load - shard_loads[target]
            )
            best_idx = max(
                bisect.bisect(slots_by_shard[source], (load_to_move, len(loads))) - 1, 0
            )
            if slots_by_shard[source][best_idx][0] >= gap:
                break
            load, slot = slots_by_shard[source].pop(best_idx)
            bisect.insort(slots_by_shard[target], (load, slot))
            shard_loads[source] -= load
            shard_loads[target] += load
            shards[slot] = target
        return SlotMap(self.version + 1, n_shards, tuple(shards))

    def moved_slots(self, old_map: "SlotMap") -> list[int]:
        """Return the slots whose shard differs between `old_map` and this version."""
        return [
            slot
            for slot, shard in enumerate(self.shards)
            if shard != old_map.shards[slot]
        ]

    def shard_of(self, slot: Column) -> Column:
        """Look up a slot's shard. The map is embedded in the query plan as one constant array."""
        return F.from_json(F.lit(json.dumps(self.shards)), "array<int>")[slot].alias(
            "shard"
        )

    def _with_orphans_dealt(self, loads: Sequence[int], n_shards: int) -> list[int]:
        shards = list(self.shards)
        shard_loads = [0] * n_shards
        orphaned_slots = []
        for slot, shard in enumerate(self.shards):
            if shard < n_shards:
                shard_loads[shard] += loads[slot]
            elif loads[slot]:
                orphaned_slots.append(slot)
            else:
                # Distribute empty slots evenly, since they may receive records later.
                shards[slot] = slot % n_shards
        load_heap = sorted((total, shard) for shard, total in enumerate(shard_loads))
        for slot in sorted(orphaned_slots, key=lambda slot: -loads[slot]):
            total, shards[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (total + loads[slot], shards[slot]))
        return shards


@dataclass(frozen=True)
class SlotMapStore:
    """Stores each version of a slot map as an immutable Parquet table under `root`."""

    spark: SparkSession
    root: str

    def versions(self) -> list[int]:
        """Return the stored versions in ascending order."""
        names = filesystem.list_child_names(self.spark, self.root)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def save(self, slot_map: SlotMap) -> None:
        """Publish a version atomically. Fails if another writer has already published it."""
        slot = F.col("id").cast("int")
        staging_path = filesystem.unique_path(f"{self.root}/_draft")
        self.spark.range(len(slot_map.shards), numPartitions=1).select(
            slot.alias("virtual_slot"),
            slot_map.shard_of(slot),
            F.lit(slot_map.n_shards).alias("n_shards"),
        ).write.parquet(staging_path)
        filesystem.rename(self.spark, staging_path, f"{self.root}/v{slot_map.version}")

    def load(self, version: int | None = None) -> SlotMap:
        """Load a stored version, defaulting to the latest."""
        version = self.versions()[-1] if version is None else version
        rows = sorted(self.spark.read.parquet(f"{self.root}/v{version}").collect())
        return SlotMap(version, rows[0].n_shards, tuple(row.shard for row in rows))

    def update(self, records_df: DataFrame, size: Column, n_shards: int) -> SlotMap:
        """Rebalance the latest map for `records_df`, or create the first, and save any change."""
        if not self.versions():
            self.save(SlotMap.balanced(compute_slot_sizes(records_df, size), n_shards))
            return self.load()
        latest_map = self.load()
        new_map = latest_map.rebalanced(
            compute_slot_sizes(records_df, size, len(latest_map.shards)), n_shards
        )
        if (new_map.n_shards, new_map.shards) == (
            latest_map.n_shards,
            latest_map.shards,
        ):
            return latest_map
        self.save(new_map)
        return new_map


def assign_shards(records_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `virtual_slot`, `shard` and `position`, replacing existing columns with those names.

    Positions are contiguous from 0 within each shard, ordered by slot and then id. Rows with
    duplicate or null ids get distinct positions. Rows are numbered per slot, so no task has to sort
    a whole shard.
    """
    slotted_df = wrap_row(records_df, doc_id(), virtual_slot(len(slot_map.shards)))
    shard_window = Window.partitionBy("shard").orderBy("virtual_slot")
    slot_offsets_df = (
        slotted_df.groupBy("virtual_slot")
        .count()
        .withColumn("shard", slot_map.shard_of(F.col("virtual_slot")))
        .withColumn("first", F.sum("count").over(shard_window) - F.col("count"))
    )
    slot_row_number = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id")
    )
    assigned_df = slotted_df.join(
        F.broadcast(slot_offsets_df), "virtual_slot"
    ).withColumn("position", F.col("first") + slot_row_number - 1)
    return unwrap_row(assigned_df, "virtual_slot", "shard", "position")


def find_records_to_move(
    records_df: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the rows whose shard differs between two maps, with `from_shard` and `to_shard`.

    Existing columns with those names are replaced. Rows with duplicate or null ids move together.
    No shuffle is required.
    """
    if len(old_map.shards) != len(new_map.shards):
        raise ValueError("both maps must have the same slots")
    slot = virtual_slot(len(new_map.shards))
    routed_df = wrap_row(
        records_df,
        old_map.shard_of(slot).alias("from_shard"),
        new_map.shard_of(slot).alias("to_shard"),
    )
    reassigned_df = routed_df.filter(F.col("from_shard") != F.col("to_shard"))
    return unwrap_row(reassigned_df, "from_shard", "to_shard")


def write_shards(records_df: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Assign records to shards and write them to a new Parquet table partitioned by shard."""
    assigned_df = assign_shards(records_df, slot_map).sortWithinPartitions(
        "shard", "position"
    )
    assigned_df.write.partitionBy("shard").parquet(path)
