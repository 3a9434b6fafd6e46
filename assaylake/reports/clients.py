"""Client reports: activity, revenue concentration, RFM scores and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.figures import REVENUE_TYPE, money_sum, percent
from assaylake.operators.quantiles import exact_quantiles
from assaylake.operators.windows import BucketedWindow, with_range_buckets
from assaylake.reports.revenue import sales_totals
from assaylake.scratch import materialize

# A client gets the first tier whose threshold exceeds the revenue share of higher-ranked clients.
TIER_A_PCT, TIER_B_PCT = 80, 95


def client_activity(sales: DataFrame, frequency: Column) -> DataFrame:
    """Return the `frequency` aggregate, `revenue` and `recency_days` per client.

    Recency is relative to the latest sale across all clients. The aggregates are materialized
    because every caller scans them several times.
    """
    activity = materialize(
        sales.groupBy("client_id").agg(
            frequency,
            money_sum("total").alias("revenue"),
            F.max("sale_date").alias("last_sale"),
        )
    )
    as_of_date = F.lit(activity.agg(F.max("last_sale")).first()[0]).cast("date")
    return activity.withColumn(
        "recency_days", F.datediff(as_of_date, "last_sale")
    ).drop("last_sale")


def unknown_clients(
    sales: DataFrame, clients: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return buyers missing from the client table. `in_edits` suggests a stale snapshot."""
    changed_clients = changes.groupBy("client_id").agg(F.lit(True).alias("in_edits"))
    return (
        sales.groupBy("client_id")
        .agg(
            F.count("*").alias("n_sales"),
            money_sum("total").alias("revenue"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
        .join(clients, "client_id", "left_anti")
        .join(changed_clients, "client_id", "left")
        .fillna(False, "in_edits")
    )


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank all clients by revenue, with their cumulative share and ABC tier."""
    revenue = F.col("revenue")
    running_total = F.col("through")
    sort_keys = ["descending", "client_id"]
    by_client = sales.groupBy("client_id").agg(money_sum("total").alias("revenue"))
    bucketed = with_range_buckets(
        by_client.withColumn("descending", -revenue), sort_keys, "slice"
    )
    ranked = BucketedWindow([], sort_keys, F.col("slice")).add(
        bucketed, running_sum={"position": F.lit(1), "through": revenue}
    )
    total_revenue = bucketed.agg(money_sum(revenue)).scalar()
    tier = (
        F.when((running_total - revenue) * 100 < total_revenue * TIER_A_PCT, "A")
        .when((running_total - revenue) * 100 < total_revenue * TIER_B_PCT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "client_id",
        revenue,
        "position",
        percent(running_total, total_revenue).alias("cumulative_pct"),
        tier.alias("tier"),
    )


def client_rfm(sales: DataFrame) -> DataFrame:
    """Score clients from 1 to 5 on recency, frequency and revenue; ties get the same score.

    A score is 1 plus the number of quintile boundaries that the value strictly exceeds.
    Comparing against twelve boundaries avoids three global sorts of the clients.
    """
    activity = client_activity(sales, F.count_distinct("sale_date").alias("n_days"))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("n_days"),
        "m_score": F.col("revenue"),
    }
    histogram = (
        activity.select(
            *(metric.cast(REVENUE_TYPE).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    bounds = exact_quantiles(histogram, ["score"], "merit", [20, 40, 60, 80]).collect()

    def compute_score(name: str) -> Column:
        points = (
            (metrics[name] > row.merit).cast("int")
            for row in bounds
            if row.score == name
        )
        return sum(points, F.lit(1)).alias(name)

    return activity.select(
        "client_id", "recency_days", "n_days", "revenue", *map(compute_score, metrics)
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly retention and revenue for client cohorts by month of first purchase."""
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return (
        sales_totals(sales, "client_id", F.trunc("sale_date", "month").alias("month"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("client_id")))
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("n_active"), money_sum("revenue").alias("revenue"))
        .select(
            "cohort",
            "months_since",
            "n_active",
            cohort_size.alias("cohort_size"),
            percent(F.col("n_active"), cohort_size).alias("retention_pct"),
            "revenue",
        )
    )
