"""Readers for source files. Line-based readers split a large file across many tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.session import shuffle_partitions
from assaylake.sources.inference import with_inferred_types

LINES_SCHEMA = "source_file string, split_start bigint, line_id bigint, line string"
LINES_PER_BLOCK = 4096
CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Spark accepts these extensions by default, but they are not valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read all lines of the files at `path`, including empty ones. Raises if the path is missing.

    Lines end at LF, CRLF or CR, and a file's leading byte order mark is dropped. `line_id` is
    unique within the read and increases monotonically within each `source_file`, because Spark
    assigns a file's splits to partitions in order.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file, for inputs with many small files. A rewritten file gets a new ID.

    All columns except `content` come from file metadata, so a filter on `file_id` opens only the
    matching files.
    """
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "modification_time", "size")
    )
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True).select(
        F.xxhash64(*metadata_cols).alias("file_id"),
        F.col("modificationTime").alias("received_at"),
        F.col("path").alias("file_name"),
        F.col("content").cast("string"),
    )


def split_content_into_lines(files: DataFrame, file_key: str) -> DataFrame:
    """Explode each file's `content` text into lines, with the same columns as `read_lines`.

    The lines are repartitioned in blocks, so that a large file is processed in parallel.
    """
    line_array = F.split(F.regexp_replace("content", "\\A\ufeff", ""), "\r\n?|\n")
    lines = files.select(
        F.col(file_key).alias("source_file"),
        F.lit(0).alias("split_start"),
        F.posexplode(line_array).alias("line_id", "line"),
    )
    block_id = F.floor(F.col("line_id") / LINES_PER_BLOCK)
    return lines.repartition(
        shuffle_partitions(files.sparkSession), "source_file", block_id
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files that share one header. Without a schema, an extra pass infers the types.

    For files whose headers differ, see `assaylake.sources.csv_records`.
    """
    df = spark.read.csv(
        path, schema=schema, header=True, escape='"', recursiveFileLookup=True
    )
    return with_inferred_types(df) if schema is None else df


def read_jsonl(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    keep_corrupt_text: bool = False,
) -> DataFrame:
    """Read JSON Lines files as one row per line. Without a schema, an extra pass infers one.

    A line that is not a single complete object gets null fields and is flagged `corrupt`. With
    `keep_corrupt_text`, its raw text is returned in `_corrupt_record` instead of the flag. Spark's
    built-in reader would drop a blank line and expand an array into several rows.
    """
    if schema is None:
        inferred = spark.read.options(**STRICT_JSON_OPTIONS).json(
            path, recursiveFileLookup=True
        )
        schema = inferred.drop(CORRUPT_RECORD_COLUMN).schema.toDDL()
    json_schema = ", ".join(filter(None, [schema, f"{CORRUPT_RECORD_COLUMN} string"]))
    is_corrupt = (
        F.col("json").isNull() | F.col(f"json.{CORRUPT_RECORD_COLUMN}").isNotNull()
    )
    parsed = read_lines(spark, path).withColumn(
        "json", F.from_json("line", json_schema, STRICT_JSON_OPTIONS)
    )
    if keep_corrupt_text:
        flattened = parsed.select(
            "json.*",
            F.when(is_corrupt, F.col("line")).alias(f"{CORRUPT_RECORD_COLUMN}_line"),
        )
        return flattened.drop(CORRUPT_RECORD_COLUMN).withColumnRenamed(
            f"{CORRUPT_RECORD_COLUMN}_line", CORRUPT_RECORD_COLUMN
        )
    return parsed.select("json.*", is_corrupt.alias("corrupt")).drop(
        CORRUPT_RECORD_COLUMN
    )
