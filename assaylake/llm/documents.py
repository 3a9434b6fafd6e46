"""Column and DataFrame helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup_join
from assaylake.scratch import materialize

DOC_KEY_SCHEMA = "doc struct<doc_id: bigint, checksum: int>"


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_key() -> Column:
    """Return the join key `doc`, whose checksum distinguishes texts with null or duplicate IDs."""
    return F.struct(doc_id(), F.hash(text()).alias("checksum")).alias("doc")


def assign_fold(n_folds: int) -> Column:
    """Assign each ID a deterministic fold in [0, `n_folds`) for train/holdout splits."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def ascii_lower(column: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def run_boundaries(positions: Column) -> Column:
    """Return the sorted starts and exclusive ends of the runs of consecutive integers in a set."""
    next_positions = F.transform(positions, lambda position: position + 1)
    return F.sort_array(
        F.concat(
            F.array_except(positions, next_positions),
            F.array_except(next_positions, positions),
        )
    )


def wrap_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a `row` struct so they cannot collide with the added `columns`."""
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand the `row` struct and add `extra_columns`, which replace fields of the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return df.select(
        *(columns | {name: F.col(name) for name in extra_columns}).values()
    )


def exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows whose `doc_key` is in the `doc` column of `excluded`, preserving all columns."""
    excluded = materialize(excluded.select("doc").distinct())
    return unwrap_row(
        lookup_join(wrap_row(docs, doc_key()), excluded, ["doc"], "left_anti")
    )
