from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from annalake.llm.jobs import EXPANDED_TOPOLOGY, TOPOLOGY, shard_manifest
from annalake.llm.sharding import Shard, Topology, assign_shards, write_shards
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    get_executed_plan,
)

NUM_KEYS = 40_000


def collect_shard_assignments(spark, *topologies):
    return (
        spark.range(NUM_KEYS)
        .select(*(topology.shard_of(F.col("id")) for topology in topologies))
        .collect()
    )


def test_key_distribution_is_proportional_to_shard_weights(spark):
    shard_specs = [
        ("a", "1", 1),
        ("a", "1", 3),
        ("a", "2", 2),
        ("b", "1", 0),
        ("b", "2", 4),
    ]
    counts = Counter(
        shard
        for (shard,) in collect_shard_assignments(
            spark, Topology(tuple(Shard(*spec) for spec in shard_specs))
        )
    )
    assert [counts[shard] / NUM_KEYS for shard in range(5)] == pytest.approx(
        [0.1, 0.3, 0.2, 0, 0.4], rel=0.05
    )


def test_adding_shard_in_new_region_moves_proportional_share_only_to_new_shard(spark):
    moves = Counter(
        (old, new)
        for old, new in collect_shard_assignments(spark, TOPOLOGY, EXPANDED_TOPOLOGY)
        if old != new
    )
    assert set(moves) == {(old, 16) for old in range(16)}
    assert moves.total() == pytest.approx(NUM_KEYS / 17, rel=0.08)


@pytest.mark.parametrize(
    ("rack", "relieved"), [("rack-1", range(4, 8)), ("rack-2", range(8))]
)
def test_adding_shard_in_existing_region_rebalances_only_its_rack_or_region(
    spark, rack, relieved
):
    assignments = collect_shard_assignments(
        spark, TOPOLOGY, TOPOLOGY.with_shard(Shard("region-0", rack))
    )
    assert {(old, new) for old, new in assignments if old != new} == {
        (old, 16) for old in relieved
    }


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    reweighted_topology = Topology(
        (replace(TOPOLOGY.shards[0], weight=3), *TOPOLOGY.shards[1:])
    )
    moves = {
        (old, new)
        for old, new in collect_shard_assignments(spark, TOPOLOGY, reweighted_topology)
        if old != new
    }
    assert moves and all(
        new < (8 if old >= 8 else 4 if old >= 4 else 1) for old, new in moves
    )


def test_slots_are_contiguous_despite_hot_key(spark, many_partitions, written_steps):
    rows = (
        [(id_, "x") for id_ in range(600)]
        + [(None, "hot")] * 300
        + make_edge_case_documents("long " * 500_000)
    )
    df = documents(spark, rows)
    assigned_df = assign_shards(df.withColumn("slot", F.lit("replaced")), TOPOLOGY)
    slots_by_shard = defaultdict(list)
    for row in assigned_df.select("shard", "slot").collect():
        slots_by_shard[row.shard].append(row.slot)
    assert {shard: sorted(slots) for shard, slots in slots_by_shard.items()} == {
        n: list(range(len(slots_by_shard[n]))) for n in range(16)
    }
    assert to_multiset(assigned_df.drop("shard", "slot")) == to_multiset(df)
    assert to_multiset(assigned_df) == to_multiset(
        assign_shards(df.repartition(5), TOPOLOGY)
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        get_executed_plan(assigned_df) + "".join(plan for plan, *_ in written_steps),
    )


def test_written_shards_contain_all_rows(spark, tmp_path):
    df = documents(spark, [(id_, f"text {id_}") for id_ in range(200)])
    write_shards(df, TOPOLOGY, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard", "slot"
    )
    assert to_multiset(written_df) == to_multiset(
        assign_shards(df, TOPOLOGY).select(*written_df.columns)
    )


def test_manifest_reports_text_size_in_bytes(spark, tmp_path):
    documents(spark, [(1, "123456789"), (2, None), (3, "é")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest_df = shard_manifest(spark, str(tmp_path)).select(
        "doc_id", "size", "text_crc32"
    )
    assert to_multiset(manifest_df) == to_multiset(
        [(1, 10, 0xCBF43926), (2, 1, 0), (3, 3, 0x0E048D3E)]
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), TOPOLOGY).isEmpty()
