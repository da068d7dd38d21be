"""Shard assignment using weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child is scored by a hash of its name and the row's key, scaled by its weight, and the highest
score is selected (Weil, Brandt, Miller and Maltzahn, "CRUSH", 2006; Schindelhauer and Schomaker, "Weighted
distributed hash tables", 2005). A child is selected in proportion to its weight, and its score is independent of
its siblings. When weights change, rows therefore move only into or out of subtrees whose weights changed.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.operators.running import with_running_aggregates
from annalake.operators.skew import KeySkewProfile

Path = tuple[str, ...]

_LEVEL_TYPE = "array<array<struct<name: string, weight: double, number: int>>>"


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class Topology:
    """A hierarchy of shards, identified by their index in ``shards``. A zero-weight shard is drained and gets no rows.

    The weight of a region or rack is the sum of its shard weights, unless ``pinned`` overrides it for that path.
    """

    shards: tuple[Shard, ...]
    pinned: Mapping[Path, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if (
            not any(weights)
            or min(weights) < 0
            or min(self.pinned.values(), default=1) <= 0
        ):
            raise ValueError(
                "some shard needs a weight, none may be negative, and pinned weights must be positive"
            )

    @classmethod
    def uniform(cls, regions: int, racks: int, shards: int) -> Topology:
        """Build an equally weighted topology with the given number of regions, racks per region and shards per rack."""
        rack_templates = (
            Shard(f"region-{region}", f"rack-{rack}")
            for region in range(regions)
            for rack in range(racks)
        )
        return cls(tuple(shard for shard in rack_templates for _ in range(shards)))

    def with_shard(self, shard: Shard) -> Topology:
        """Return a topology with ``shard`` added. Rows move only to the new shard, never between existing shards.

        A shard in a new region takes a proportional share from all shards. An existing region or rack keeps its
        weight, since increasing it would also move rows to its existing shards. In that case, rebalancing is
        limited to that region or rack.
        """
        weights = self._weights()
        ancestor_weights = {
            path: weights[path]
            for path in ((shard.region,), (shard.region, shard.rack))
            if path in weights
        }
        return Topology((*self.shards, shard), {**self.pinned, **ancestor_weights})

    def shard_of(self, key: Column) -> Column:
        """Return the shard index for a key of any type, cast to string. Null keys are also assigned a shard."""
        selected = F.lit(0)
        key_hash = F.xxhash64(key.cast("string"))

        def score_child(child: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key_hash, child["name"]), 11) + 1
            ) / 2.0**53
            return F.struct(
                (F.ln(uniform) / child["weight"]).alias("draw"),
                child["number"].alias("number"),
            )

        for level in self._levels():
            selected = F.array_max(
                F.transform(
                    F.from_json(F.lit(json.dumps(level)), _LEVEL_TYPE)[selected],
                    score_child,
                )
            )["number"]
        return selected

    def _weights(self) -> dict[Path, float]:
        weights: dict[Path, float] = defaultdict(float)
        for shard_index, shard in enumerate(self.shards):
            for depth in (1, 2, 3) if shard.weight else ():
                weights[
                    (shard.region, shard.rack, str(shard_index))[:depth]
                ] += shard.weight
        return {path: self.pinned.get(path, weight) for path, weight in weights.items()}

    def _levels(self) -> list[list[list[dict]]]:
        """Return the lists of child nodes at each level, indexed by the parent node's ``number``."""
        levels, children = [[[]], [], []], {}
        children[()] = levels[0][0]
        for path, weight in self._weights().items():
            is_shard = len(path) == len(levels)
            node_index = int(path[-1]) if is_shard else len(levels[len(path)])
            children[path[:-1]].append(
                {"name": json.dumps(path), "weight": weight, "number": node_index}
            )
            if not is_shard:
                levels[len(path)].append(children.setdefault(path, []))
        return levels


def assign_shards(df: DataFrame, topology: Topology, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a consecutive zero-based row number within the shard.

    The shard depends only on the key and the topology, so equal keys share a shard, as do all null keys. Slots
    are ordered by key hash, which permutes each shard deterministically, and then by a hash of the whole row.
    Duplicate rows get adjacent slots. No single task has to number an entire shard or all rows of a key.

    All input columns are preserved, except that existing ``shard`` or ``slot`` columns are replaced. Empty input
    returns an empty DataFrame.
    """
    row = F.struct("*")
    assigned = df.drop("shard", "slot").select(
        row.alias("row"),
        topology.shard_of(F.col(key)).alias("shard"),
        F.xxhash64(key, F.lit("slot")).alias("key_order"),
        F.xxhash64(F.to_json(row)).alias("row_order"),
        F.lit(1).cast("long").alias("slot"),
    )
    skew_profile = KeySkewProfile(("shard",), is_large=F.lit(True))
    numbered = with_running_aggregates(
        assigned, skew_profile, ["key_order", "row_order"], {"slot": F.sum}
    )
    return numbered.selectExpr("row.*", "shard", "slot - 1 AS slot")


def write_shards(
    df: DataFrame, topology: Topology, path: str, key: str = "doc_id"
) -> None:
    """Write the ``assign_shards`` output as sorted Parquet files partitioned by shard. ``path`` must not exist."""
    assigned = assign_shards(df, topology, key)
    assigned.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
