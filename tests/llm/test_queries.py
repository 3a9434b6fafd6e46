"""Tests for the corpus queries on a realistic dataset."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assaylake.llm import queries
from assaylake.llm.tables import read_table
from assaylake.scratch import materialize
from tests.comparing import SQL_STATEMENTS, assert_matches
from tests.conftest import data_folder

QUERIES_WITH_SQL = [
    queries.near_duplicate_groups,
    queries.url_verdicts,
    queries.benchmark_overlap,
    queries.deduplicated_lines,
    queries.nearest_embeddings,
]
QUERIES_WITHOUT_SQL = [
    queries.language_model_scores,
    queries.shard_assignment,
    queries.personal_data_spans,
]


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    """Materialize each query's result concurrently, as queries on small tables are mostly idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            query: pool.submit(
                lambda query: materialize(query(spark, medium_dir)), query
            )
            for query in QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL
        }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(spark, medium_dir) -> dict[int, str]:
    return dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, medium_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").to_view(name)
        expected = pa.table(connection.sql(SQL_STATEMENTS[query.__name__]))
    assert_matches(result(query), expected)


@pytest.mark.parametrize("folder, hits_per_error", [("sf0.01", 3), ("sf0.1", 9)])
def test_toxicity_is_predicted_for_held_out_documents(spark, folder, hits_per_error):
    labels = read_table(spark, data_folder(folder), "labels")
    scored = (
        queries.toxicity_scores(spark, data_folder(folder))
        .join(labels, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored if row.held_out
    )
    assert confusion_matrix[1, 1] >= max(
        hits_per_error * (confusion_matrix[1, 0] + confusion_matrix[0, 1]), 1
    )


def test_class_model_outperforms_unigram_model_on_held_out_documents(result):
    held_out_df = result(queries.language_model_scores).filter("held_out")
    (gain,) = held_out_df.agg(
        F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    ).first()
    assert gain > 0.1


def test_shards_are_balanced_by_byte_size(result, texts):
    rows = result(queries.shard_assignment).collect()
    shard_sizes = Counter()
    for row in rows:
        content = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 8, zlib.crc32(content))
        shard_sizes[row.shard] += row.size
    assert len(rows) == len(texts) and sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
