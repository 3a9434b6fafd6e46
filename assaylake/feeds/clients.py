"""The client table. It is read typed from a database, so it has no validation or quarantine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.sources.tables import SCHEMAS, read_table

CLIENT_SCHEMA = SCHEMAS["crm_clients"]
CLIENT_ATTRIBUTES = ("name", "country", "segment")

# Maps the French column names that the source database may use to the lake's column names.
SOURCE_COLUMNS = {"id": "client_id", "nom": "name", "pays": "country"}


def conform_clients(snapshot: DataFrame) -> DataFrame:
    """Select the client columns under the lake's column names, leaving values unchanged."""
    return snapshot.withColumnsRenamed(SOURCE_COLUMNS).select(
        "client_id", *CLIENT_ATTRIBUTES
    )


def is_delete() -> Column:
    """Check whether a change record is a delete. Any other operation sets all three attributes."""
    return F.col("op") == "delete"


def read_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the client snapshot from `data_dir`."""
    return read_table(spark, data_dir, "crm_clients")


def read_client_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change records made to the client table after the snapshot."""
    return read_table(spark, data_dir, "crm_edits")
