"""Reconciliation checks between lake layers, to detect problems such as a partial refresh."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.feeds import LOGS, SALES
from assaylake.functions.figures import money_sum
from assaylake.operators.joins import union_all
from assaylake.plans.gold import revenue_by_country
from assaylake.plans.lake import GOLD_SCHEMAS, Lake
from assaylake.plans.silver import cleaning_counts


def audit_lake(lake: Lake, raw_counts: DataFrame) -> DataFrame:
    """Return one row per `check_name`, comparing the upstream `expected` value with the `actual`.

    `raw_counts` has the name and row count of each source. A missing table is treated as empty.
    """
    checks_df = _silver_checks(lake, raw_counts).unionByName(_gold_checks(lake))
    return checks_df.withColumn("passed", F.col("expected") == F.col("actual"))


def _silver_checks(lake: Lake, raw_counts: DataFrame) -> DataFrame:
    """Reconcile each feed's raw row count with its silver and quarantined row counts."""
    counts_df = raw_counts.toDF("feed", "expected").join(cleaning_counts(lake), "feed")
    return counts_df.select(
        F.concat("feed", F.lit("_rows")).alias("check_name"),
        "expected",
        (F.col("n_valid") + F.col("n_quarantined")).alias("actual"),
    )


def _gold_checks(lake: Lake) -> DataFrame:
    """Reconcile each gold table's totals with the silver rows it is built from."""
    sales = lake.silver(SALES).read_or_empty()
    clients = lake.silver_clients().read_or_empty()
    gold_tables = {name: lake.gold(name).read_or_empty() for name in GOLD_SCHEMAS}
    silver_amounts = {
        "product_revenue": (sales, "total"),
        "country_revenue": (revenue_by_country(sales, clients), "revenue"),
        "daily_revenue": (sales, "total"),
        "daily_count": (sales, F.lit(1)),
        "level_count": (lake.silver(LOGS).read_or_empty(), F.lit(1)),
    }
    gold_amounts = {
        "product_revenue": (gold_tables["revenue_by_product"], "revenue"),
        "country_revenue": (gold_tables["revenue_by_country"], "revenue"),
        "daily_revenue": (gold_tables["daily_sales"], "revenue"),
        "daily_count": (gold_tables["daily_sales"], "n_sales"),
        "level_count": (gold_tables["log_level_counts"], "n_logs"),
    }
    return _sum_amounts_by_check(silver_amounts, "expected").join(
        _sum_amounts_by_check(gold_amounts, "actual"), "check_name"
    )


def _sum_amounts_by_check(
    amounts: Mapping[str, tuple[DataFrame, Column | str]], output_col: str
) -> DataFrame:
    return union_all(
        df.agg(
            F.lit(check_name).alias("check_name"), money_sum(amount).alias(output_col)
        )
        for check_name, (df, amount) in amounts.items()
    )
