"""Entry points that run each report directly on the raw tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.feeds import EVENTS, FEEDS, LOGS, SALES
from assaylake.feeds.clients import read_clients, read_client_changes
from assaylake.feeds.sales import with_integer_ids
from assaylake.functions.times import DATE_FORMAT
from assaylake.operators.joins import union_all
from assaylake.operators.windows import with_global_row_number
from assaylake.plans import gold
from assaylake.plans.lake import Lake
from assaylake.plans.queries import build_silver_lake
from assaylake.plans.silver import cleaning_counts
from assaylake.reports import (
    clients,
    dashboard,
    duplicates,
    overview,
    products,
    quality,
    revenue,
    services,
    site,
    sketches,
)
from assaylake.scratch import create_scratch_folder


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's four KPIs as numbers and as display text."""
    return dashboard.business_kpis(SALES.read_valid(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue of all valid sales, including those of unknown clients."""
    return business_kpis(spark, data_dir).select("total_revenue")


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of valid sales."""
    return business_kpis(spark, data_dir).select("n_transactions")


def average_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean total of valid sales, or 0 if there are none."""
    return business_kpis(spark, data_dir).select("average_basket")


def unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct products sold."""
    return business_kpis(spark, data_dir).select("n_products")


def daily_sales_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's daily sales series, ordered by day, without persisting it."""
    return gold.daily_sales(SALES.read_valid(spark, data_dir)).orderBy("day")


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's share of revenue from known clients."""
    return dashboard.country_share(
        gold.revenue_by_country(*_read_sales_and_clients(spark, data_dir))
    )


def data_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver tables and report each feed's percentage of valid rows from them."""
    return dashboard.data_health(cleaning_counts(build_silver_lake(spark, data_dir)))


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, export its dashboard, and return each panel's rows as labels and values."""
    lake = build_silver_lake(spark, data_dir)
    gold.refresh_gold(lake)
    exported = dashboard.export_dashboard(
        lake, create_scratch_folder(spark, "dashboard")
    )
    panels = {name: table.read() for name, table in exported.items()}

    def unpivot_metrics(df: DataFrame, *names: str) -> DataFrame:
        values = F.array(*(F.col(name).cast("double") for name in names))
        unpivoted = df.select(
            F.posexplode(F.map_from_arrays(F.lit(list(names)), values))
        )
        return unpivoted.withColumn("pos", F.col("pos") + 1)

    def rank(
        df: DataFrame, label: Column | str, value: str, by_value: bool = True
    ) -> DataFrame:
        keyed = df.select(label, value, -F.col(value)).toDF("label", "value", "lack")
        order = ["lack", "label"] if by_value else ["label"]
        return with_global_row_number(keyed, order, "position").select(
            "position", "label", "value"
        )

    kpis = ("total_revenue", "n_transactions", "average_basket", "n_products")
    health = panels["data_health"].filter(F.col("feed") == SALES.name)
    reasons = panels["quarantine_reasons"].filter(F.col("reason") == SALES.reason)
    series = {
        "kpis": unpivot_metrics(panels["business_kpis"], *kpis),
        "health": unpivot_metrics(health, "health_pct", "n_valid", "n_quarantined"),
        "daily": rank(
            panels["daily_sales"], F.date_format("day", DATE_FORMAT), "n_sales", False
        ),
        "countries": rank(panels["country_share"], "country", "revenue"),
        "products": rank(panels["revenue_by_product"], "product", "revenue"),
        "levels": rank(panels["log_level_counts"], "level", "n_logs"),
        "reasons": rank(
            reasons.select("reason", "n_rows").distinct(), "reason", "n_rows"
        ),
        "rejects": panels["quarantine_sample"].select(
            "position", "line_id", F.lit(None)
        ),
        "events": panels["latest_events"].select(
            "position",
            F.concat_ws(",", "user_id", "event_type"),
            F.unix_micros("ts") / 1e6,
        ),
    }
    return union_all(
        df.toDF("position", "label", "value").select(
            F.lit(panel).alias("panel"),
            F.col("position").cast("long"),
            F.col("label").cast("string"),
            F.col("value").cast("double"),
        )
        for panel, df in series.items()
    )


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine reasons, ranked and broken down by failed rule."""
    failures = union_all(
        feed.rejected(feed.read(spark, data_dir)).select(
            "quarantine_reason", "failed_rules"
        )
        for feed in FEEDS
    )
    return dashboard.quarantine_reasons(failures)


def reasons_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quarantine reason, most frequent first."""
    reasons = quarantine_reasons(spark, data_dir).select(
        "reason_rank", "reason", "n_rows"
    )
    return reasons.distinct().orderBy("reason_rank")


def quarantine_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rejected sales in arrival order."""
    rejected = SALES.rejected(SALES.read(spark, data_dir))
    return with_integer_ids(dashboard.quarantine_sample(rejected))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most recent valid events."""
    return dashboard.latest_events(EVENTS.read_valid(spark, data_dir))


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, site activity, errors and rejected rows per day."""
    sales, events, logs = (feed.judged(feed.read(spark, data_dir)) for feed in FEEDS)
    return overview.daily_overview(sales, events, logs)


def sales_with_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales of known clients, enriched with client name, country and segment."""
    sales = SALES.read_valid(spark, data_dir).select(*SALES.value_types)
    return revenue.sales_with_clients(sales, read_clients(spark, data_dir))


def revenue_by_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by the client's country as of the sale date."""
    changes = read_client_changes(spark, data_dir)
    return revenue.revenue_by_country_as_of(
        *_read_sales_and_clients(spark, data_dir), changes
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total revenue with revenue by country for each day."""
    return revenue.revenue_reconciliation(*_read_sales_and_clients(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube revenue, sale counts and client counts by month, country, segment and product."""
    return revenue.revenue_cube(*_read_sales_and_clients(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each country."""
    return revenue.top_products_by_country(*_read_sales_and_clients(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled daily sales series with rolling metrics."""
    return revenue.daily_sales_trend(SALES.read_valid(spark, data_dir))


def unknown_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers missing from the client table and the revenue omitted from country reports."""
    changes = read_client_changes(spark, data_dir)
    return clients.unknown_clients(*_read_sales_and_clients(spark, data_dir), changes)


def client_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by revenue to show revenue concentration."""
    return clients.revenue_concentration(SALES.read_valid(spark, data_dir))


def client_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return clients.client_rfm(SALES.read_valid(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort of new buyers."""
    return clients.cohort_retention(SALES.read_valid(spark, data_dir))


def dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid sales and flag conflicting transaction ids."""
    return duplicates.dedup_sales(SALES.read_valid(spark, data_dir))


def duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client records that probably refer to the same person."""
    return duplicates.duplicate_clients(read_clients(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants that split a product's revenue to its canonical name."""
    return duplicates.product_name_variants(SALES.read_valid(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales whose price is far from the product's median price."""
    return products.price_outliers(SALES.read_valid(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought by the same client on the same day."""
    return products.products_bought_together(SALES.read_valid(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of products bought by the same client on the same day."""
    return products.frequent_product_sets(SALES.read_valid(spark, data_dir))


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the raw sales feed."""
    return quality.column_profile(SALES.read(spark, data_dir), SALES.text_columns)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival lag statistics per feed and batch."""
    sales, events, logs = (feed.read_valid(spark, data_dir) for feed in FEEDS)
    return quality.arrival_lag(sales, events, logs)


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a feed's upload was missing or far below its baseline volume."""
    return quality.missing_deliveries(
        {feed.name: feed.read(spark, data_dir) for feed in FEEDS}
    )


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing transaction ids."""
    return quality.id_gaps(SALES.read(spark, data_dir), "transaction_id")


def quarantine_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of rejected rows, stratified to include rare failures."""
    validated = (
        feed.judged(feed.read(spark, data_dir)).drop(*feed.value_types)
        for feed in FEEDS
    )
    return quality.audit_sample(union_all(validated))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events."""
    return site.user_sessions(EVENTS.read_valid(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily session counts for the view, add-to-cart and purchase funnel."""
    return site.purchase_funnel(EVENTS.read_valid(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily, new and rolling active users."""
    return site.active_users(EVENTS.read_valid(spark, data_dir))


def purchase_chance_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each event type leads to a purchase in the same session."""
    return site.purchase_probabilities(
        site.event_transitions(EVENTS.read_valid(spark, data_dir))
    )


def service_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log counts by level and the error rate per service and hour."""
    return services.service_error_rates(LOGS.read_valid(spark, data_dir))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error bursts into incidents with start and end times."""
    return services.error_incidents(LOGS.read_valid(spark, data_dir))


def events_during_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users active during each incident, and the purchases before and during it."""
    events = EVENTS.read_valid(spark, data_dir)
    return services.events_during_incidents(error_incidents(spark, data_dir), events)


def service_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's three longest gaps between consecutive log lines."""
    return services.service_silences(LOGS.read_valid(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and use them to estimate active users over longer periods."""
    table = Lake.temporary(spark).table(
        "gold", "user_sketches", sketches.USER_SKETCH_SCHEMA
    )
    table.replace(sketches.daily_user_sketches(EVENTS.read_valid(spark, data_dir)))
    return sketches.estimate_active_users(table.read())


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of basket value per country."""
    return sketches.basket_quantiles(*_read_sales_and_clients(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent clients, products, users and services in their feeds."""
    columns_by_feed = {
        SALES: {"client": "client_id", "product": "product"},
        EVENTS: {"user": "user_id"},
        LOGS: {"service": "service"},
    }
    return union_all(
        sketches.heavy_hitters(feed.read_valid(spark, data_dir), columns)
        for feed, columns in columns_by_feed.items()
    )


def _read_sales_and_clients(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return SALES.read_valid(spark, data_dir), read_clients(spark, data_dir)
