"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory.

    The tables and columns used are `documents` (doc_id, text), `labels` (doc_id, toxic),
    `benchmark` (item_id, text), `pages` (page_id, url) and `embeddings` (vec_id, embedding).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
