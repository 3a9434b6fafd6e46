"""Diagnostic queries that show how raw values are parsed and formatted, for tracing a metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.feeds import EVENTS, LOGS, SALES
from assaylake.feeds.feed import batch_date
from assaylake.feeds.logs import LOG_FIELDS, is_error
from assaylake.functions import fields, figures, parsing, times


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw and parsed timestamp."""
    events_df = EVENTS.parse(EVENTS.read(spark, data_dir))
    return events_df.select(
        "line_id", "ts", parsing.parse_timestamp(F.col("ts")).alias("instant")
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's raw and parsed date."""
    day = parsing.parse_date(F.col("sale_date"))
    return SALES.read(spark, data_dir).select("line_id", "sale_date", day.alias("day"))


def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each valid sale's date to midnight, its bucket in the daily table."""
    day = F.date_trunc("day", "sale_date")
    return SALES.read_valid(spark, data_dir).select(
        "line_id", "sale_date", day.alias("day")
    )


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid sale's rounded price, quantity and exact line total."""
    return SALES.read_valid(spark, data_dir).select(
        "line_id", "price", "quantity", "total"
    )


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw sales by product string length, to detect oversized pasted values."""
    by_length = SALES.read(spark, data_dir).groupBy(F.length("product").alias("length"))
    return by_length.agg(F.count("*").alias("n_rows"))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each log line into its fields, including empty ones, with a zero-based index."""
    exploded = F.posexplode(fields.split_fields(F.col("line")))
    return LOGS.read(spark, data_dir).select(
        "line_id", exploded.alias("field_index", "field")
    )


def parse_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each log line into named string columns; missing fields are null."""
    field_cols = fields.name_fields(fields.split_fields(F.col("line")), LOG_FIELDS)
    return (
        LOGS.read(spark, data_dir)
        .withColumns(field_cols)
        .select("line_id", *LOG_FIELDS)
    )


def field_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw log lines by service field; lines with too few fields are counted under null."""
    service = F.get(fields.split_fields(F.col("line")), LOG_FIELDS.index("service"))
    by_service = LOGS.read(spark, data_dir).groupBy(service.alias("service"))
    return by_service.agg(F.count("*").alias("n_lines"))


def field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw log lines by number of fields."""
    n_fields = F.size(fields.split_fields(F.col("line")))
    by_field_count = LOGS.read(spark, data_dir).groupBy(n_fields.alias("n_fields"))
    return by_field_count.agg(F.count("*").alias("n_lines"))


def constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constant quarantine reason assigned to each malformed log line."""
    return LOGS.rejected(LOGS.read(spark, data_dir)).select(
        "line_id", "quarantine_reason"
    )


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's error-to-warning ratio, or 0 if it has no warnings."""
    n_errors = F.count_if(is_error())
    n_warnings = F.count_if(F.col("level") == "WARNING")
    by_service = LOGS.read_valid(spark, data_dir).groupBy("service")
    return by_service.agg(
        figures.safe_ratio(n_errors, n_warnings, 0).alias("errors_per_warning")
    )


def format_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the dashboard KPIs as display strings for each daily batch of sales."""
    revenue = figures.money_sum(F.when(F.col("is_valid"), F.col("total")))
    n_valid = F.count_if("is_valid")
    by_batch = SALES.judged(SALES.read(spark, data_dir)).groupBy(batch_date())
    return by_batch.agg(
        figures.revenue_text(revenue).alias("revenue_text"),
        figures.format_count(n_valid).alias("transactions_text"),
        figures.format_average_sale(revenue, n_valid).alias("basket_text"),
        figures.format_valid_rate(n_valid, F.count("*")).alias("health_text"),
    )


def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid log line's timestamp in the sales, event and log source formats."""
    return LOGS.read_valid(spark, data_dir).select(
        "line_id",
        F.date_format("ts", times.DATE_FORMAT).alias("date_text"),
        F.date_format("ts", times.EVENT_TIME_FORMAT).alias("event_text"),
        F.date_format("ts", times.LOG_TIME_FORMAT).alias("log_text"),
    )
