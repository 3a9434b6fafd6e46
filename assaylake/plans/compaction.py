"""Compact the small files from daily loads into fewer, larger files sorted by date."""

from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup_join
from assaylake.scratch import materialize
from assaylake.sources.parquet import ParquetTable

MAX_FILE_ROWS = 1_000_000


def compact(
    table: ParquetTable, date_column: str, max_file_rows: int = MAX_FILE_ROWS
) -> None:
    """Rewrite the table partitioned by `month`, with at most `max_file_rows` rows per file.

    Each month gets at most twice the minimum number of files, and dates are non-decreasing in
    file name order. Rows with a null date get their own partition. If interrupted, the table
    remains fully readable, and its next write or compaction restores the files.
    """

    def build_sorted_writer(df: DataFrame) -> DataFrameWriter:
        day = F.col(date_column).cast("date").alias("day")
        # Wrap the day in a struct to make the join key null-safe.
        dated_df = df.withColumns(
            {"month": F.trunc(day, "month"), "_day": F.struct(day)}
        )
        month_window = Window.partitionBy("month")
        day_offsets = materialize(
            dated_df.groupBy("month", "_day")
            .agg(F.count("*").alias("_in_day"))
            .select(
                "_day",
                "_in_day",
                (
                    F.sum("_in_day").over(month_window.orderBy("_day"))
                    - F.col("_in_day")
                ).alias("_before"),
                F.sum("_in_day").over(month_window).alias("_in_month"),
            )
        )
        # Order within a day is irrelevant, so a hash splits skewed days across files without a sort.
        position = F.col("_before") + F.pmod("_draw", "_in_day")
        file_index = F.floor(
            position / F.col("_in_month") * F.ceil(F.col("_in_month") / max_file_rows)
        )
        salted_df = dated_df.withColumn(
            "_draw", F.xxhash64(F.monotonically_increasing_id())
        )
        return (
            lookup_join(salted_df, day_offsets, ["_day"])
            .repartitionByRange("month", file_index)
            .select(*(name for name in dated_df.columns if name != "_day"))
            .sortWithinPartitions("month", date_column)
            .write.partitionBy("month")
            .option("maxRecordsPerFile", max_file_rows)
        )

    table.finish_rewrite()
    table.rewrite(table.read(), build_sorted_writer)


def describe_files(table: ParquetTable, date_column: str) -> DataFrame:
    """Return a compacted table's row counts, date range, file count and sort status per `month`."""
    day = F.col(date_column)
    file_window = Window.partitionBy("file").orderBy("row")
    file_stats = (
        table.read()
        .select(
            F.regexp_extract("_metadata.file_path", "/month=([^/]+)/[^/]+$", 1)
            .try_cast("date")
            .alias("month"),
            day,
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
        .withColumn("falls", day < F.lag(day).over(file_window))
        .groupBy("month", "file")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count_if("falls").alias("n_falls"),
        )
    )
    month_window = Window.partitionBy("month").orderBy("file")
    overlaps = F.col("first_day") < F.lag("last_day").over(month_window)
    return (
        file_stats.withColumn("overlaps", overlaps)
        .groupBy("month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.count("*").alias("n_files"),
            F.max("n_rows").alias("max_file_rows"),
            (F.sum("n_falls") + F.count_if("overlaps") == 0).alias("in_order"),
        )
    )
