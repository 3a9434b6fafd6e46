"""Writers for the source text formats. Each overwrites a folder with UTF-8 files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.fields import join_fields, replace_newlines
from assaylake.functions.times import DATE_FORMAT


def write_csv(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write CSV with a header, one record per line, empty fields for nulls and minimal quoting."""
    sanitized = {
        name: replace_newlines(F.col(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    df.withColumns(sanitized).write.save(
        folder,
        format="csv",
        partitionBy=partition_by,
        mode="overwrite",
        header=True,
        escape='"',
        dateFormat=DATE_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_jsonl(df: DataFrame, folder: str) -> None:
    """Write one JSON object per line, including nulls so that every line has every field."""
    df.write.json(folder, mode="overwrite", ignoreNullFields=False)


def write_delimited(
    df: DataFrame,
    columns: Sequence[str],
    folder: str,
    separator: str = ",",
    partition_by: str | None = None,
) -> None:
    """Write delimited text with no header or quoting, optionally partitioned by `partition_by`."""
    line = join_fields([F.col(name) for name in columns], separator)
    if partition_by is None:
        writer = df.select(line).write
    else:
        lines = df.select(partition_by, line).hint("rebalance", partition_by)
        writer = lines.write.partitionBy(partition_by).option(
            "partitionOverwriteMode", "static"
        )
    writer.mode("overwrite").text(folder)
