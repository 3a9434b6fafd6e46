"""The aggregation stage: build the four small gold tables that the dashboard reads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.feeds import LOGS, SALES
from assaylake.functions.figures import money_sum
from assaylake.plans.lake import Lake
from assaylake.session import run_concurrently


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Sum revenue by product, without normalizing product names."""
    return sales.groupBy("product").agg(money_sum("total").alias("revenue"))


def revenue_by_country(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Sum revenue by client country, excluding sales with no matching client.

    Sales are pre-aggregated to one row per client to avoid skew in the join.
    """
    return (
        sales.groupBy("client_id")
        .agg(money_sum("total").alias("revenue"))
        .join(clients, "client_id")
        .groupBy("country")
        .agg(money_sum("revenue").alias("revenue"))
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Return revenue and sale count for each day with sales; `day` is a midnight timestamp."""
    return (
        sales.groupBy("sale_date")
        .agg(money_sum("total").alias("revenue"), F.count("*").alias("n_sales"))
        .select(F.date_trunc("day", "sale_date").alias("day"), "revenue", "n_sales")
    )


def log_level_counts(logs: DataFrame) -> DataFrame:
    """Count log lines by level, without normalizing level names."""
    return logs.groupBy("level").agg(F.count("*").alias("n_logs"))


def build_gold_tables(
    sales: DataFrame, clients: DataFrame, logs: DataFrame | None
) -> dict[str, DataFrame]:
    """Build the gold tables from silver, keyed by name. Log counts are omitted if `logs` is None."""
    tables = {
        "revenue_by_product": revenue_by_product(sales),
        "revenue_by_country": revenue_by_country(sales, clients),
        "daily_sales": daily_sales(sales).orderBy("day"),
    }
    if logs is not None:
        tables["log_level_counts"] = log_level_counts(logs)
    return tables


def build_gold_from_silver(lake: Lake, with_logs: bool = True) -> dict[str, DataFrame]:
    """Run `build_gold_tables` on the stored silver tables. Only the logs table is optional."""
    logs_table = lake.silver(LOGS)
    return build_gold_tables(
        lake.silver(SALES).read(),
        lake.silver_clients().read(),
        logs_table.read() if with_logs and logs_table.exists() else None,
    )


def refresh_gold(lake: Lake, with_logs: bool = True) -> list[str]:
    """Overwrite the gold tables from stored silver and return the names of those written."""
    tables = build_gold_from_silver(lake, with_logs)
    writes = [partial(lake.gold(name).replace, df) for name, df in tables.items()]
    run_concurrently(lake.spark, writes)
    return list(tables)
