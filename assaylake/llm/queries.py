"""Queries that run the corpus operators on full tables with production parameters.

Large outputs such as texts, spans and token ids are reported as digests. Rows with a null id are
scored but excluded from training, and their `held_out` is null.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm import (
    language_model,
    line_dedup,
    neighbours,
    packing,
    sharding,
    toxicity,
)
from assaylake.llm.decontamination import find_contamination
from assaylake.llm.documents import doc_id, assign_fold, text
from assaylake.llm.jaccard import find_near_duplicates
from assaylake.llm.pii import model as span_model
from assaylake.llm.pii.examples import generate_synthetic_examples
from assaylake.llm.pii.redaction import find_spans
from assaylake.llm.tables import read_table
from assaylake.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from assaylake.scratch import materialize, create_scratch_folder

N_SHARDS = 24
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1


def train_toxicity(docs_df: DataFrame, labels_df: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity model, holding out one of five folds."""
    return toxicity.train(docs_df, labels_df.filter(assign_fold(5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out of training."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs_df, read_table(spark, data_dir, "labels"))
    return toxicity.score_documents(docs_df, model).select(
        "doc_id", (assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at 0.85 Jaccard similarity of 4-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class-based language model.

    The model is trained on six of seven folds.
    """
    docs_df = read_table(spark, data_dir, "documents")
    model = language_model.train(docs_df.filter(assign_fold(7) != 2))
    return language_model.score_documents(docs_df, model).select(
        "doc_id",
        (assign_fold(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position (`slot`) in one of 24 shards balanced by byte size."""
    records_df = materialize(
        read_table(spark, data_dir, "documents").select(
            doc_id(), sharding.record_size(), F.crc32(text()).alias("text_crc32")
        )
    )
    store = sharding.SlotMapStore(spark, create_scratch_folder(spark, "slot-maps"))
    slot_map = store.update(records_df, F.col("size"), N_SHARDS)
    return sharding.assign_shards(records_df, slot_map).select(
        *records_df.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching rule and verdict, which defaults to allow."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, build_rule_table(spark, URL_RULES)).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark's 10-grams and the matched items."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return find_contamination(docs_df, benchmark_df, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked `certain`."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    model = span_model.train(generate_synthetic_examples(spark))
    return find_spans(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the retained text."""
    docs_df = read_table(spark, data_dir, "documents")
    deduped_df = line_dedup.apply_bitmaps(
        docs_df, line_dedup.build_keep_bitmaps(docs_df, min_length=10)
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th vector by quantized inner product."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", neighbours.quantize(F.col("embedding"), scale=256).alias("vector")
    )
    return neighbours.top_k(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )


def tokenize_documents(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of token ids. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.split_into_pieces(docs_df, tokenizer_file, END_ID)


def build_packing_plan(docs_df: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with a checksum instead of token ids."""
    pieces_df = tokenize_documents(docs_df).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(pieces_df)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))
