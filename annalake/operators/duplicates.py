"""Skew-safe deduplication: select one row per key without shuffling a whole hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annalake.operators.skew import detect_skewed_keys


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key by ``order``. Null keys are grouped like any other value.

    Spark optimizes the row number filter into a per-key limit before the shuffle, so each input
    partition emits at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def flag_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    cluster: Sequence[str] = (),
) -> DataFrame:
    """Add a ``del_ind`` flag: 0 for the first row of each key by ``order``, 1 for its duplicates.

    Duplicates are retained, so they cannot be filtered out before the shuffle. Skewed keys are therefore
    ranked in two stages: first within each input partition, then globally among the top-ranked rows of
    those partitions.

    ``cluster`` is a subset of ``keys``. Rows with the same values in it are colocated if they fit in one task.
    """

    def duplicate_flag(*extra_keys: str) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*keys, *extra_keys).orderBy(*order))
            > 1
        ).cast("int")

    def flag_in_two_stages(skewed_df: DataFrame) -> DataFrame:
        local_df = skewed_df.withColumn("_heat", F.spark_partition_id()).withColumn(
            "del_ind", duplicate_flag("_heat")
        )
        global_df = local_df.withColumn("_heat", F.expr("if(del_ind = 0, -1, _heat)"))
        return global_df.withColumn(
            "del_ind", F.greatest("del_ind", duplicate_flag("_heat"))
        ).drop("_heat")

    def flag_in_one_stage(df: DataFrame) -> DataFrame:
        return (df.repartition(*cluster) if cluster else df).withColumn(
            "del_ind", duplicate_flag()
        )

    def flag_with_salted_clusters(df: DataFrame) -> DataFrame:
        salted_df = df.withColumn(
            "_part", F.when(skew_profile.is_large, F.hash(*keys))
        ).repartition(*cluster, "_part")
        return salted_df.withColumn("del_ind", duplicate_flag("_part")).drop("_part")

    skew_profile = detect_skewed_keys(rows, cluster or keys)
    if cluster and skew_profile.is_large is not None:
        return detect_skewed_keys(rows, keys).split(
            rows, small=flag_with_salted_clusters, large=flag_in_two_stages
        )
    return skew_profile.split(rows, small=flag_in_one_stage, large=flag_in_two_stages)
