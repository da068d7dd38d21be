"""Payment document reports: current state and conflicting postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, OPEN_YEAR, Years
from annalake.operators.combine import null_safe_join
from annalake.plans import reuse
from annalake.session import materialize
from annalake.sources.feeds import PAYMENT
from annalake.sources.tables import Warehouse
from annalake.vault.model import HUB_PAYMENT, PAYMENT_LINKS, SAT_PAYMENT_PROP

# Maps each distinct-count output column to the posting column it checks for conflicts.
CONFLICT_COUNT_COLUMNS = {
    "user_cnt": "user_id",
    "type_cnt": "pay_doc_type",
    "period_cnt": "billing_period",
    "amount_cnt": "amount",
}


def read_current_payments(warehouse: Warehouse) -> DataFrame:
    """Flatten the stored payment hub, its satellite and its three links into one current row per document."""
    properties = (
        warehouse.read(SAT_PAYMENT_PROP.name)
        .groupBy("pay_doc_num")
        .agg(
            F.expr("max_by(payment_sum_rub, eff_dt) AS amount"),
            F.expr("max(payment_dttm) AS pay_date"),
            F.expr("count(*) AS postings"),
        )
    )
    documents = warehouse.read(HUB_PAYMENT.name).selectExpr(
        "pay_doc_num", "run_year AS first_year"
    )
    for link in PAYMENT_LINKS.values():
        current_links = warehouse.read(link.name).filter(f"end_year = {OPEN_YEAR}")
        documents = documents.join(
            current_links.select(*link.business_columns), "pay_doc_num"
        )
    return documents.join(properties, "pay_doc_num").select(
        "pay_doc_num",
        "user_id",
        "pay_doc_type",
        "billing_period",
        "amount",
        "pay_date",
        "first_year",
        "postings",
    )


def payment_current_view(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return the latest state of each payment document from the vault. An existing vault is not modified."""
    tables = [HUB_PAYMENT, SAT_PAYMENT_PROP, *PAYMENT_LINKS.values()]
    return read_current_payments(
        reuse.get_or_build_vault_tables(spark, source, years, folder, *tables)
    )


def payment_posting_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find documents with conflicting postings, to distinguish real corrections from duplicates.

    The expensive distinct counts are computed only for the few documents that have a conflict.
    """
    postings = PAYMENT.read(spark, source).filter("pay_doc_num IS NOT NULL")
    agg_exprs = [
        F.expr("count(*) AS copies"),
        F.expr("min(pay_date) AS first_at"),
        F.expr("max(pay_date) AS last_at"),
    ]
    variants = materialize(
        postings.groupBy("pay_doc_num", *CONFLICT_COUNT_COLUMNS.values()).agg(
            *agg_exprs
        )
    )
    conflicts = (
        variants.groupBy("pay_doc_num")
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("sum(copies) AS row_count"),
            F.expr(
                "CAST(max(amount) - min(amount) AS DECIMAL(38, 2)) AS amount_spread"
            ),
            F.expr(
                "coalesce(year(min(first_at)) < year(max(last_at)), false) AS crosses_years"
            ),
        )
        .filter("variants > 1")
    )
    return (
        null_safe_join(variants, conflicts, ["pay_doc_num"])
        .groupBy("pay_doc_num", "row_count", "amount_spread", "crosses_years")
        .agg(
            *(
                F.expr(
                    f"count(DISTINCT {column}) + if(bool_or({column} IS NULL), 1, 0) AS {alias}"
                )
                for alias, column in CONFLICT_COUNT_COLUMNS.items()
            )
        )
        .select(
            "pay_doc_num",
            "row_count",
            *CONFLICT_COUNT_COLUMNS,
            "amount_spread",
            "crosses_years",
        )
    )
