"""Lake jobs that each process a data directory into a temporary lake and return the result."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.feeds import EVENTS, FEEDS, LOGS, SALES, Feed
from assaylake.feeds.clients import read_clients, read_client_changes
from assaylake.feeds.sales import with_integer_ids
from assaylake.functions.figures import REVENUE_TYPE, money_sum
from assaylake.functions.times import DATE_FORMAT
from assaylake.operators.joins import count_rows, union_all
from assaylake.plans import erasure, gold, history, silver
from assaylake.plans.audit import audit_lake
from assaylake.plans.gate import QualityGate
from assaylake.plans.lake import Lake
from assaylake.plans.replay import replay_quarantine
from assaylake.plans.retention import QuarantineRetention
from assaylake.scratch import materialize
from assaylake.session import run_concurrently


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales feed and return the stored valid sales, typed and with their total."""
    return _clean_and_read_silver(spark, data_dir, SALES)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the event feed and return the stored valid events."""
    return _clean_and_read_silver(spark, data_dir, EVENTS)


def silver_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the log feed and return the stored valid lines."""
    return _clean_and_read_silver(spark, data_dir, LOGS)


def silver_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the client snapshot to silver and return the stored clients."""
    lake = Lake.temporary(spark)
    silver.promote_clients(lake, read_clients(spark, data_dir))
    return lake.silver_clients().read()


def quarantine_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected sales by daily batch and return them with their raw values."""
    return with_integer_ids(_quarantine_and_read_rejects(spark, data_dir, SALES))


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected event lines by daily batch and return them."""
    return _quarantine_and_read_rejects(spark, data_dir, EVENTS)


def quarantine_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed log lines by daily batch and return them."""
    return _quarantine_and_read_rejects(spark, data_dir, LOGS)


def build_silver_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Build a temporary lake with silver and quarantine tables from a data directory."""
    lake = Lake.temporary(spark)
    raw_by_feed = {feed: feed.read(spark, data_dir) for feed in FEEDS}
    silver.clean_all(lake, raw_by_feed, read_clients(spark, data_dir))
    return lake


def refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stage and return bronze, silver and quarantine row counts per feed."""
    counts = silver.cleaning_counts(build_silver_lake(spark, data_dir))
    return counts.join(ingested_rows(spark, data_dir), "feed").select(
        "feed",
        F.col("n_rows").alias("n_bronze"),
        F.col("n_valid").alias("n_silver"),
        "n_quarantined",
    )


def ingested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input row count of each source."""
    sources = {feed.name: feed.read(spark, data_dir) for feed in FEEDS}
    sources["clients"] = read_clients(spark, data_dir)
    return count_rows(sources).toDF("feed", "n_rows")


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table of revenue per product."""
    sales = SALES.read_valid(spark, data_dir)
    return _write_and_read_gold("revenue_by_product", gold.revenue_by_product(sales))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table of revenue per client country."""
    sales = SALES.read_valid(spark, data_dir)
    clients = read_clients(spark, data_dir)
    return _write_and_read_gold(
        "revenue_by_country", gold.revenue_by_country(sales, clients)
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table of revenue and sales per day, and return it sorted by day."""
    sales = SALES.read_valid(spark, data_dir)
    return _write_and_read_gold(
        "daily_sales", gold.daily_sales(sales).orderBy("day")
    ).orderBy("day")


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table of log line counts per level."""
    logs = LOGS.read_valid(spark, data_dir)
    return _write_and_read_gold("log_level_counts", gold.log_level_counts(logs))


def build_gold_input_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Build a temporary lake with only the three silver tables that gold depends on."""
    lake = Lake.temporary(spark)
    run_concurrently(
        spark,
        [
            partial(silver.store_valid, lake, SALES, SALES.read(spark, data_dir)),
            partial(silver.store_valid, lake, LOGS, LOGS.read(spark, data_dir)),
            partial(silver.promote_clients, lake, read_clients(spark, data_dir)),
        ],
    )
    return lake


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aggregation stage on the silver tables and return all gold rows in long format."""
    lake = build_gold_input_lake(spark, data_dir)
    null_col = F.lit(None)
    long_format_columns = {
        "revenue_by_product": ("product", "revenue", null_col),
        "revenue_by_country": ("country", "revenue", null_col),
        "daily_sales": (F.date_format("day", DATE_FORMAT), "revenue", "n_sales"),
        "log_level_counts": ("level", null_col, "n_logs"),
    }
    return union_all(
        lake.gold(name)
        .read()
        .select(F.lit(name), *long_format_columns[name])
        .toDF("dataset", "group_key", "revenue", "n_rows")
        for name in gold.refresh_gold(lake)
    )


def lake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then reconcile each zone with its upstream zone."""
    lake = build_silver_lake(spark, data_dir)
    gold.refresh_gold(lake)
    return audit_lake(lake, ingested_rows(spark, data_dir))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales feed, replay its quarantine and return the sales that moved to silver."""
    lake = Lake.temporary(spark)
    silver.clean_feed(lake, SALES, SALES.read(spark, data_dir))
    return replay_quarantine(lake).drop("received_at")


def quarantine_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all rejected rows, then expire old batches as of each feed's latest batch date."""
    lake = Lake.temporary(spark)

    def quarantine_and_expire(feed: Feed) -> DataFrame:
        batch_dates = silver.quarantine_rejects(lake, feed, feed.read(spark, data_dir))
        retention = QuarantineRetention(lake, feed)
        if batch_dates:
            retention.expire(today=date.fromisoformat(max(batch_dates)))
        return retention.report()

    reports = run_concurrently(
        spark, [partial(quarantine_and_expire, feed) for feed in FEEDS]
    )
    return with_batch_date(union_all(reports))


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on every daily batch of the three feeds and return the results."""
    lake = Lake.temporary(spark)
    gates = [QualityGate(lake, feed) for feed in FEEDS]
    run_concurrently(
        spark, [partial(gate.admit, gate.feed.read(spark, data_dir)) for gate in gates]
    )
    return union_all(gate.report() for gate in gates).drop("n_quarantined", "n_held")


def erase_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales lake, erase deleted clients twice, and return before and after row counts."""
    lake = Lake.temporary(spark)
    bronze_sales = lake.table("bronze", SALES.name)
    bronze_clients = lake.bronze_clients()
    bronze_sales.replace(SALES.read(spark, data_dir))
    bronze_clients.replace(read_clients(spark, data_dir))
    silver.clean_all(lake, {SALES: bronze_sales.read()}, bronze_clients.read())
    tables = [
        ("bronze", "sales", bronze_sales, None),
        ("bronze", "clients", bronze_clients, None),
        ("silver", "sales", lake.silver(SALES), "total"),
        ("silver", "clients", lake.silver_clients(), None),
        ("quarantine", "sales", lake.quarantine(SALES), None),
        *(
            ("gold", name, lake.gold(name), "revenue")
            for name in gold.refresh_gold(lake)
        ),
    ]

    def summarize_tables(count_col: str) -> DataFrame:
        return union_all(
            table.read().agg(
                F.lit(zone).alias("zone"),
                F.lit(dataset).alias("dataset"),
                F.count("*").alias(count_col),
                (
                    money_sum(amount_col)
                    if amount_col
                    else F.lit(None).cast(REVENUE_TYPE)
                ).alias("revenue"),
            )
            for zone, dataset, table, amount_col in tables
        )

    counts_before = materialize(summarize_tables("n_before").drop("revenue"))
    for _ in range(2):
        erasure.erase_clients(
            lake, erasure.deleted_clients(read_client_changes(spark, data_dir))
        )
    return counts_before.join(summarize_tables("n_after"), ["zone", "dataset"])


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each client with its validity period (SCD Type 2)."""
    clients = read_clients(spark, data_dir)
    changes = read_client_changes(spark, data_dir)
    return history.store_client_history(Lake.temporary(spark), clients, changes).read()


def with_batch_date(rows: DataFrame) -> DataFrame:
    """Cast the `batch_id` of daily batches to a date and rename it to `batch_date`."""
    dated_rows = rows.withColumn("batch_id", F.col("batch_id").cast("date"))
    return dated_rows.withColumnRenamed("batch_id", "batch_date")


def _clean_and_read_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.temporary(spark)
    silver.clean_feed(lake, feed, feed.read(spark, data_dir), batch_id="full-load")
    return lake.silver(feed).read().select(*feed.value_types)


def _quarantine_and_read_rejects(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    lake = Lake.temporary(spark)
    silver.quarantine_rejects(lake, feed, feed.read(spark, data_dir))
    return with_batch_date(lake.quarantine(feed).read()).select(
        "line_id", "batch_date", *feed.text_columns, "quarantine_reason", "failed_rules"
    )


def _write_and_read_gold(name: str, rows: DataFrame) -> DataFrame:
    table = Lake.temporary(rows.sparkSession).gold(name)
    table.replace(rows)
    return table.read()
