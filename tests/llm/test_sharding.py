"""Tests for slot map rebalancing, versioning and shard assignment."""

import random
from collections import Counter, defaultdict

import pytest

from assaylake.llm import sharding
from assaylake.llm.sharding import SlotMap, SlotMapStore
from tests.comparing import in_order, collect_sorted_rows

LOADS = random.Random(9).choices(range(1000), k=4096)


def load_skew_ratio(slot_map: SlotMap, loads: list[int]) -> float:
    totals = [0] * slot_map.n_shards
    for shard, load in zip(slot_map.shards, loads, strict=True):
        totals[shard] += load
    return max(totals) / min(totals)


def test_adding_a_shard_moves_near_minimal_load():
    initial_map = SlotMap.balanced(LOADS, 24)
    rebalanced_map = initial_map.rebalanced(LOADS, 25)
    assert (
        load_skew_ratio(initial_map, LOADS) < 1.001
        and load_skew_ratio(rebalanced_map, LOADS) < 1.01
    )
    assert (
        sum(LOADS[slot] for slot in rebalanced_map.moved_slots(initial_map))
        < 1.1 * sum(LOADS) / 25
    )


def test_removing_a_shard_moves_only_its_slots():
    initial_map = SlotMap.balanced(LOADS, 24)
    rebalanced_map = initial_map.rebalanced(LOADS, 23)
    assert {
        initial_map.shards[slot] for slot in rebalanced_map.moved_slots(initial_map)
    } == {23}
    assert load_skew_ratio(rebalanced_map, LOADS) < 1.01


def test_rebalancing_moves_slots_only_from_overloaded_shard():
    initial_map = SlotMap.balanced(LOADS, 8)
    skewed_loads = [
        load * (3 if initial_map.shards[slot] == 0 else 1)
        for slot, load in enumerate(LOADS)
    ]
    rebalanced_map = initial_map.rebalanced(skewed_loads, 8)
    assert (
        load_skew_ratio(rebalanced_map, skewed_loads) < 1.01
        and rebalanced_map.version == initial_map.version + 1
    )
    assert {
        initial_map.shards[slot] for slot in rebalanced_map.moved_slots(initial_map)
    } == {0}


def test_store_retains_all_versions_and_rejects_overwrites(spark, documents, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    docs = documents((i, "text") for i in range(600))
    map_v1 = store.update(docs, sharding.record_size(), 4)
    assert store.update(docs, sharding.record_size(), 4) == map_v1
    map_v2 = store.update(docs, sharding.record_size(), 5)
    assert (store.versions(), store.load(1), store.load()) == ([1, 2], map_v1, map_v2)
    with pytest.raises(OSError):
        store.save(map_v1)


def test_records_to_move_match_shard_reassignments(documents):
    docs = documents(
        [*((i, "text") for i in range(600)), (7, "text"), (None, ""), (None, None)]
    )
    loads = sharding.compute_slot_sizes(docs, sharding.record_size())
    initial_map = SlotMap.balanced(loads, 4)
    rebalanced_map = initial_map.rebalanced(loads, 5)
    assignments = [
        (row.doc_id, row.shard, rebalanced_map.shards[row.virtual_slot])
        for row in sharding.assign_shards(docs, initial_map).collect()
    ]
    expected = in_order(row for row in assignments if row[1] != row[2])
    moves_df = sharding.find_records_to_move(docs, initial_map, rebalanced_map)
    assert moves_df.columns == [*docs.columns, "from_shard", "to_shard"]
    assert (
        collect_sorted_rows(moves_df.select("doc_id", "from_shard", "to_shard"))
        == expected
    )
    assert 0 < len(expected) < len(assignments) / 4
    assert sharding.find_records_to_move(
        documents([]), initial_map, rebalanced_map
    ).isEmpty()
    with pytest.raises(ValueError):
        sharding.find_records_to_move(docs, initial_map, SlotMap.balanced(LOADS, 4))


def test_written_shards_are_balanced_contiguous_and_complete(
    spark, documents, tmp_path, as_if_large
):
    rows = [(i, "é" * (i % 97) if i % 3 else "a copy " * 9) for i in range(3000)]
    rows += [
        (None, "no id"),
        (None, None),
        (3000, None),
        (3001, ""),
        rows[1],
        (-1, "x" * 20_000),
    ]
    docs = documents(rows)
    slot_map = SlotMap.balanced(
        sharding.compute_slot_sizes(docs, sharding.record_size()), 6
    )
    sharding.write_shards(docs, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.select("doc_id", "text")) == in_order(rows)
    shard_positions = defaultdict(list)
    shard_sizes = Counter()
    for row in written_df.collect():
        assert row.shard == slot_map.shards[row.virtual_slot] and row.size == "extra"
        shard_positions[row.shard].append(row.position)
        shard_sizes[row.shard] += len((row.text or "").encode()) + 8
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in shard_positions.values()
    )
    assert (
        len(shard_sizes) == 6
        and max(shard_sizes.values()) - min(shard_sizes.values()) < 20
    )


def test_empty_table_yields_balanced_slot_map_and_no_rows(documents):
    slot_map = SlotMap.balanced(
        sharding.compute_slot_sizes(documents([]), sharding.record_size()), 4
    )
    assert set(Counter(slot_map.shards).values()) == {sharding.N_SLOTS // 4}
    assert sharding.assign_shards(documents([]), slot_map).isEmpty()
