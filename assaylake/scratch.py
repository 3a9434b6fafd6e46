"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from assaylake.sources.filesystem import make_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a new folder under the scratch root. It is removed when the application exits."""
    folder = f"{scratch_root(spark)}/assaylake-{label}-{uuid.uuid4().hex}"
    make_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates lineage like a reliable checkpoint. It also gives the optimizer accurate size
    statistics and lets each downstream reader prune columns.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
