"""Detect duplicate sales, duplicate clients and product name variants."""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.feeds import SALES
from assaylake.feeds.sales import with_total
from assaylake.functions.names import normalize_unicode, normalize_name
from assaylake.operators.components import connected_components
from assaylake.operators.grouping import count_by_key, reduce_by_key
from assaylake.operators.joins import lookup_join
from assaylake.reports.revenue import sales_totals
from assaylake.scratch import materialize

# Sales are duplicates when their typed values match in all of these columns.
SALE_DEDUP_KEYS = SALES.text_columns
MIN_NAME_LENGTH = 5


def keep_first_occurrences(sales: DataFrame) -> DataFrame:
    """Keep each sale's first occurrence, with `n_copies`. Sales without an id are all kept."""
    null_id_key = F.when(F.col("transaction_id").isNull(), F.col("line_id")).alias(
        "own_group"
    )
    # Pack `received_at` and `line_id` into one decimal, as min() over a struct requires a sort.
    radix = F.lit(Decimal(2**64))
    min_long = F.lit(Decimal(-(2**63)))
    micros = F.unix_micros("received_at").cast("decimal(18,0)")
    arrival_key = micros * radix + (F.col("line_id") - min_long)
    line_id_offset = F.pmod("first", radix)
    first_micros = ((F.col("first") - line_id_offset) / radix).cast("long")
    keys = [*SALE_DEDUP_KEYS, "own_group"]

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(
            F.min(arrival_key).alias("first"), F.count("*").alias("n_copies")
        )

    return reduce_by_key(
        sales.select("*", null_id_key), keys, aggregate_duplicates
    ).select(
        (line_id_offset + min_long).cast("long").alias("line_id"),
        F.timestamp_micros(first_micros).alias("received_at"),
        *SALE_DEDUP_KEYS,
        "n_copies",
    )


def dedup_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate sales. `n_versions` exceeds 1 where different sales share a transaction id."""
    materialized = materialize(sales.select("line_id", "received_at", *SALE_DEDUP_KEYS))
    deduped = materialize(keep_first_occurrences(materialized).drop("received_at"))
    conflicts = (
        count_by_key(
            deduped.where(F.col("transaction_id").isNotNull()), ["transaction_id"]
        )
        .withColumnRenamed("count", "n_versions")
        .where(F.col("n_versions") > 1)
    )
    with_versions = lookup_join(
        deduped, materialize(conflicts), ["transaction_id"], "left"
    )
    return with_total(with_versions.fillna(1, "n_versions")).select(
        "line_id", *SALES.value_types, "n_copies", "n_versions"
    )


def product_name_variants(sales: DataFrame) -> DataFrame:
    """Map spellings that differ only in case, spacing or Unicode form to the best-selling one."""
    normalized_name = normalize_name(normalize_unicode(F.col("product")))
    spellings = materialize(
        sales_totals(sales, "product").withColumn("normal_form", normalized_name)
    )
    groups = (
        spellings.groupBy("normal_form")
        .agg(
            F.min_by("product", F.struct(-F.col("n_sales"), "product")).alias(
                "canonical"
            ),
            F.count("*").alias("n_spellings"),
        )
        .where(F.col("n_spellings") > 1)
    )
    variants = lookup_join(spellings, groups, ["normal_form"])
    return variants.select("product", "canonical", "n_sales", "revenue")


def duplicate_clients(clients: DataFrame) -> DataFrame:
    """Transitively group same-country clients whose normalized names are within edit distance 1.

    Clients with identical names are collapsed into one `node` first, so even a placeholder name
    shared by a third of them causes no skew in matching.
    """
    eligible_clients = clients.select(
        "client_id", "country", normalize_name(F.col("name")).alias("name")
    ).where((F.col("country") != "") & (F.length("name") >= MIN_NAME_LENGTH))
    names = materialize(
        eligible_clients.groupBy("country", "name").agg(
            F.min("client_id").alias("node"), F.count("*").alias("n_clients")
        )
    )
    matched_names = materialize(
        names.join(connected_components(_edit_distance_edges(names)), "node", "left")
        .where(F.col("component").isNotNull() | (F.col("n_clients") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = matched_names.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("n_clients").alias("group_size")
    )
    grouped_names = materialize(lookup_join(matched_names, groups, ["component"]))
    members = lookup_join(eligible_clients, grouped_names, ["country", "name"])
    return members.select("client_id", "group_id", "group_size")


def _edit_distance_edges(names: DataFrame) -> DataFrame:
    """Build enough edges to connect names within edit distance 1, without pairwise comparison.

    A name's blocking keys are the name itself (`cut` 0) and each variant with the character at
    `cut` deleted. Names with the same variant and `cut` differ by one substitution, and a name
    equal to the variant is one deletion from all of them. Each links to a single representative
    of its block. A block has at most one name per position and character, regardless of the
    number of clients.
    """
    blocking_keys = ("stub_high", "stub_low")
    representative = F.coalesce(
        F.min(F.when(F.col("cut") == 0, F.col("node"))).over(
            Window.partitionBy(*blocking_keys)
        ),
        F.min("node").over(Window.partitionBy(*blocking_keys, "cut")),
    )
    return _deletion_variant_hashes(names).select(
        F.col("node").alias("a"), representative.alias("b")
    )


def _deletion_variant_hashes(names: DataFrame) -> DataFrame:
    """Return a 128-bit hash of the country and deletion variant for each `node` and `cut`.

    A string's hash is the sum of one pseudorandom value per (character, position) pair. A
    variant's hash is then a prefix sum plus a suffix sum shifted by one position, so hashing all
    variants is linear rather than quadratic in the name length.
    """

    def hash_variants(
        code_points: np.ndarray, positions: np.ndarray, lengths: np.ndarray, seed: int
    ) -> np.ndarray:
        char_hashes, shifted_hashes = (
            pd.util.hash_array(((positions - shift) << 22 | code_points) << 1 | seed)
            for shift in (0, 1)
        )
        prefix = np.cumsum(char_hashes) - char_hashes
        shifted_prefix = np.cumsum(shifted_hashes)
        end_idx = np.repeat(np.cumsum(lengths) - 1, lengths)
        start_sums = (prefix + char_hashes)[np.arange(len(positions)) - positions]
        sums = np.where(
            positions == 0,
            (prefix + char_hashes)[end_idx],
            prefix + shifted_prefix[end_idx] - shifted_prefix,
        )
        return (sums - start_sums).view(np.int64)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            # The leading space reserves position 0 for the unmodified name.
            padded = [f" {name}" for name in batch["name"].to_pylist()]
            lengths = np.array([len(name) for name in padded])
            code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
            positions = np.arange(len(code_points)) - np.repeat(
                np.cumsum(lengths) - lengths, lengths
            )
            node, country_high, country_low = (
                np.repeat(batch[column].to_numpy(), lengths)
                for column in ("node", "high", "low")
            )
            yield pa.record_batch(
                {
                    "node": node,
                    "cut": positions,
                    "stub_high": country_high
                    + hash_variants(code_points, positions, lengths, seed=0),
                    "stub_low": country_low
                    + hash_variants(code_points, positions, lengths, seed=1),
                }
            )

    country_hashes = {
        "high": F.xxhash64("country"),
        "low": F.xxhash64(F.lit(1), "country"),
    }
    hashed = names.withColumns(country_hashes).select("node", "name", *country_hashes)
    return hashed.mapInArrow(
        hash_batches, "node bigint, cut bigint, stub_high bigint, stub_low bigint"
    )
