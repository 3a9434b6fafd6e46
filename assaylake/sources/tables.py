"""Schemas and readers for the raw tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.session import use_utc
from assaylake.sources.parquet import ParquetTable

_DELIVERY_FIELDS = "line_id bigint, received_at timestamp"
_CLIENT_FIELDS = "client_id bigint, name string, country string, segment string"

SCHEMAS = {
    "sales_feed": (
        f"{_DELIVERY_FIELDS}, transaction_id bigint, sale_date string, client_id bigint, "
        "product string, price string, quantity string"
    ),
    "sales_files": "file_id bigint, received_at timestamp, file_name string, content string",
    "event_feed": f"{_DELIVERY_FIELDS}, line string",
    "log_feed": f"{_DELIVERY_FIELDS}, line string",
    "crm_clients": _CLIENT_FIELDS,
    "crm_edits": f"edit_id bigint, edited_at timestamp, op string, {_CLIENT_FIELDS}",
}


def raw_table(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    """Return the table at `<data_dir>/<name>.parquet`, which may be a single file or a folder."""
    return ParquetTable(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table. Timestamps are stored without a time zone and interpreted as UTC."""
    use_utc(spark)
    return raw_table(spark, data_dir, name).read()
