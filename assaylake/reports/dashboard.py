"""Metrics for the dashboard's business, quality and monitoring tabs."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.feeds import EVENTS, FEEDS, SALES
from assaylake.feeds.feed import ARRIVAL_ORDER
from assaylake.functions.figures import (
    format_average_sale,
    format_count,
    format_valid_rate,
    money_sum,
    percent,
    revenue_text,
    safe_ratio,
    sum_if,
)
from assaylake.operators.joins import union_all
from assaylake.operators.ranking import top_n
from assaylake.plans.lake import Lake
from assaylake.plans.silver import cleaning_counts
from assaylake.session import run_concurrently
from assaylake.sources.parquet import ParquetTable

SAMPLE_ROWS = 20
LATEST_EVENTS = 15


def build_dashboard(lake: Lake) -> dict[str, DataFrame]:
    """Build all panels from the stored tables, keyed by name. A missing table counts as empty."""
    rejects = {feed: lake.current_rejects(feed) for feed in FEEDS}
    failures = union_all(
        df.select("quarantine_reason", "failed_rules") for df in rejects.values()
    )

    def read_gold(name: str) -> DataFrame:
        return lake.gold(name).read_or_empty()

    shares = country_share(read_gold("revenue_by_country"))
    return {
        "business_kpis": business_kpis(lake.silver(SALES).read_or_empty()),
        "daily_sales": read_gold("daily_sales").orderBy("day"),
        "country_share": shares.orderBy(F.desc("revenue"), "country"),
        "revenue_by_product": read_gold("revenue_by_product").orderBy(
            F.desc("revenue"), "product"
        ),
        "data_health": data_health(cleaning_counts(lake)).orderBy("feed"),
        "quarantine_reasons": quarantine_reasons(failures).orderBy(
            "reason_rank", F.desc("n_failed")
        ),
        "quarantine_sample": quarantine_sample(rejects[SALES]),
        "log_level_counts": read_gold("log_level_counts").orderBy(
            F.desc("n_logs"), "level"
        ),
        "latest_events": latest_events(lake.silver(EVENTS).read_or_empty()),
    }


def export_dashboard(lake: Lake, output_dir: str) -> dict[str, ParquetTable]:
    """Write each full, sorted panel to `<output_dir>/<name>`, overwriting any previous export."""
    panels = build_dashboard(lake)
    tables = {name: ParquetTable(lake.spark, f"{output_dir}/{name}") for name in panels}
    run_concurrently(
        lake.spark, [partial(tables[name].replace, df) for name, df in panels.items()]
    )
    return tables


def business_kpis(sales: DataFrame) -> DataFrame:
    """Return revenue, transaction count, average basket and product count, plus display text.

    Each sale counts as one transaction and one basket. With no sales, every metric is 0.
    """
    revenue = F.col("total_revenue")
    n_sales = F.col("n_transactions")
    return (
        sales.groupBy("product")
        .agg(money_sum("total").alias("revenue"), F.count("*").alias("n_sales"))
        .agg(
            money_sum("revenue").alias("total_revenue"),
            F.coalesce(F.sum("n_sales"), F.lit(0)).alias("n_transactions"),
            F.count("*").alias("n_products"),
        )
        .select(
            revenue,
            n_sales,
            safe_ratio(revenue, n_sales, default=0).alias("average_basket"),
            "n_products",
            revenue_text(revenue).alias("revenue_text"),
            format_count(n_sales).alias("transactions_text"),
            format_average_sale(revenue, n_sales).alias("basket_text"),
        )
    )


def country_share(country_revenue: DataFrame) -> DataFrame:
    """Add each country's share of total revenue as `share_pct`."""
    total_revenue = country_revenue.agg(money_sum("revenue")).scalar()
    return country_revenue.withColumn(
        "share_pct", percent(F.col("revenue"), total_revenue)
    )


def data_health(counts: DataFrame) -> DataFrame:
    """Add the total row count and valid rate to `cleaning_counts`. An empty feed is 100% valid."""
    n_valid = F.col("n_valid")
    n_total = n_valid + F.col("n_quarantined")
    return counts.withColumns(
        {
            "n_total": n_total,
            "health_pct": percent(n_valid, n_total, default=100),
            "health_text": format_valid_rate(n_valid, n_total),
        }
    )


def quarantine_reasons(rejects: DataFrame) -> DataFrame:
    """Rank quarantine reasons by `n_rows` and count the failures per rule within each reason.

    `n_only` counts the rows that fail only that rule, which fixing that defect would recover.
    After the first aggregation there is at most one row per combination of rules.
    """
    rules = F.split("failed_rules", ",")
    return (
        rejects.groupBy(F.col("quarantine_reason").alias("reason"), "failed_rules")
        .count()
        .withColumn("n_rows", F.sum("count").over(Window.partitionBy("reason")))
        .withColumn("rule", F.explode(rules))
        .groupBy("reason", "rule")
        .agg(
            F.sum("count").alias("n_failed"),
            sum_if(F.size(rules) == 1, "count").alias("n_only"),
            F.max("n_rows").alias("n_rows"),
        )
        .withColumn(
            "reason_rank",
            F.dense_rank().over(Window.orderBy(F.desc("n_rows"), "reason")),
        )
    )


def quarantine_sample(rejected_sales: DataFrame, n: int = SAMPLE_ROWS) -> DataFrame:
    """Return the first `n` rejected sales in arrival order."""
    return top_n(rejected_sales, ARRIVAL_ORDER, n).select(
        "position", "line_id", *SALES.text_columns, "quarantine_reason"
    )


def latest_events(events: DataFrame, n: int = LATEST_EVENTS) -> DataFrame:
    """Return the `n` most recent events across all users."""
    sort_keys = [F.desc("ts"), "user_id", "event_type"]
    return top_n(events.select(*EVENTS.value_types), sort_keys, n)
