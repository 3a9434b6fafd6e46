"""Exports, schema discovery and table reads over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.feeds import EVENTS, LOGS, SALES
from assaylake.feeds.clients import CLIENT_SCHEMA, read_clients
from assaylake.feeds.sales import CSV_COLUMNS
from assaylake.operators.joins import union_all
from assaylake.scratch import create_scratch_folder
from assaylake.sources.files import split_content_into_lines
from assaylake.sources.parquet import ParquetTable
from assaylake.sources.tables import SCHEMAS, raw_table, read_table


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid sales as CSV and return the written records, excluding headers."""
    folder = f"{create_scratch_folder(spark, 'export')}/sales"
    SALES.export(SALES.read_valid(spark, data_dir), folder)
    return (
        spark.read.text(folder)
        .toDF("record")
        .filter(F.col("record") != ",".join(CSV_COLUMNS))
    )


def export_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every event line as JSON with a uniform schema and return the written lines."""
    folder = f"{create_scratch_folder(spark, 'export')}/events"
    EVENTS.export(EVENTS.salvaged(EVENTS.read(spark, data_dir)), folder)
    return spark.read.text(folder).toDF("line")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid logs partitioned by day and return each written line with its day."""
    folder = f"{create_scratch_folder(spark, 'export')}/logs"
    LOGS.export(LOGS.read_valid(spark, data_dir), folder)
    lines = spark.read.text(folder)
    day = F.col("day") if "day" in lines.columns else F.lit(None)
    return lines.select(day.cast("date").alias("day"), F.col("value").alias("line"))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales table with its declared schema."""
    return read_table(spark, data_dir, "sales_feed")


def scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw table exists and its row count, which is 0 for a missing table."""
    tables = {name: raw_table(spark, data_dir, name) for name in SCHEMAS}
    return union_all(
        table.read_or_empty().agg(
            F.lit(name).alias("table_name"),
            F.lit(table.exists()).alias("found"),
            F.count("*").alias("n_rows"),
        )
        for name, table in tables.items()
    )


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a client snapshot, overwrite it with the same data and return the result."""
    snapshot = ParquetTable(
        spark, f"{create_scratch_folder(spark, 'snapshot')}/clients", CLIENT_SCHEMA
    )
    clients = read_clients(spark, data_dir)
    snapshot.replace(clients)
    snapshot.replace(clients)
    return snapshot.read()
