"""Graph analytics over subscribers linked by a shared account, phone or device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.ods.batches import listed_users
from annalake.operators.combine import null_safe_join
from annalake.operators.graph import connected_components, find_nearest_origins
from annalake.session import materialize
from annalake.sources.feeds import PAYMENT, TRAFFIC, read_feeds
from annalake.sources.tables import Warehouse


def read_subscriber_identifiers(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct pairs of subscriber (``node``) and account, phone or device identifier (``token``).

    Tokens are prefixed with their identifier type, so equal values in different columns do not link
    subscribers. Null and empty values produce a null token.
    """
    payments, traffic = read_feeds(spark, source, PAYMENT, TRAFFIC)

    def explode_identifiers(df: DataFrame, *columns: str) -> DataFrame:
        token_exprs = ", ".join(
            f"concat('{column[0]}', nullif({column}, ''))" for column in columns
        )
        return df.filter("user_id IS NOT NULL").selectExpr(
            "user_id AS node", f"explode(array({token_exprs})) AS token"
        )

    return (
        explode_identifiers(payments, "account", "phone")
        .union(explode_identifiers(traffic, "device_id"))
        .distinct()
    )


def same_as_user_groups(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write a same-as link mapping each subscriber to the minimum user ID and size of their connected component."""
    identifiers = materialize(read_subscriber_identifiers(spark, source))
    components = connected_components(identifiers.filter("token IS NOT NULL"))
    members = materialize(
        identifiers.select("node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr("node AS user_id", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.expr("min(user_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    table = Warehouse(spark, folder).table("link_same_as_user")
    table.overwrite(null_safe_join(members, groups, ["component"]).drop("component"))
    return table.read()


def former_user_distance(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Return the nearest former subscriber to each current subscriber, with the distance in hops.

    A short distance suggests a re-registration, or a household at risk of churn.
    """
    last_year_per_user = (
        listed_users(spark, source, years)
        .groupBy(F.col("user_id").alias("node"))
        .max("run_year")
    )
    users = last_year_per_user.toDF("node", "last_year")
    identifiers = read_subscriber_identifiers(spark, source).filter("token IS NOT NULL")
    distances = find_nearest_origins(
        identifiers, users.filter(f"last_year < {years.last}")
    )
    current_users = distances.join(
        users.filter(f"last_year = {years.last}"), "node", "left_semi"
    )
    return current_users.selectExpr(
        "node AS user_id", "hops", "origin AS former_user_id"
    )
