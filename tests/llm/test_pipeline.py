"""End-to-end tests for the corpus pipeline on synthetic text, with one test case per stage."""

import random

import pytest

import corpus_pipeline
from assaylake.scratch import materialize
from tests.comparing import in_order, collect_sorted_rows
from tests.llm.test_toxicity import add_toxic_words
from tests.llm.texts import random_text

TOXIC = 1000
FOOTED = 1001
NEAR_COPY = 1002
LEAKED = 1003
FOOTER = "all rights reserved"


@pytest.fixture(scope="module")
def corpus_dir(documents, frame, tmp_path_factory) -> str:
    rng = random.Random(17)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [random_text(rng, 80) for _ in range(200)]
    question = random_text(rng, 14)
    texts[::5] = [add_toxic_words(rng, text) for text in texts[::5]]
    texts[1] += f"\n{FOOTER}"
    rows = [
        *enumerate(texts),
        (TOXIC, add_toxic_words(rng, random_text(rng, 3000))),
        (FOOTED, f"kalo mine\n{FOOTER}"),
        (NEAR_COPY, f"{texts[2]} rusa"),
        (LEAKED, f"{random_text(rng, 50)} {question}"),
        *[
            (2000, None),
            (2001, ""),
            (None, texts[3]),
            (2002, random_text(rng, 30_000)),
            (4, texts[4]),
        ],
    ]
    docs = documents(rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = frame(
        "doc_id bigint, toxic int", [(i, int(i % 5 == 0)) for i in range(200)]
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    frame("item_id bigint, text string", [(1, question)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, corpus_dir):
    input_df = docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids = collect_sorted_rows(docs.select("doc_id"))
    removed_ids_by_stage = [{TOXIC, *range(0, 200, 5)}, set(), {NEAR_COPY}, {LEAKED}]
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(filters, removed_ids_by_stage, strict=True):
        docs = materialize(stage(spark, docs, corpus_dir))
        expected_ids = [row for row in expected_ids if row[0] not in removed_ids]
        assert (
            docs.dtypes == input_df.dtypes
            and collect_sorted_rows(docs.select("doc_id")) == expected_ids
        ), name
    assert collect_sorted_rows(
        docs.filter(docs.doc_id == FOOTED).select("text", "n_chars")
    ) == [("kalo mine", 9)]
    pieces = pack(spark, docs, corpus_dir).collect()
    assert (
        in_order((piece.doc_id,) for piece in pieces if piece.start == 0)
        == expected_ids
    )
    assert sum(p.length for p in pieces) == sum(
        p.doc_tokens for p in pieces if p.start == 0
    )


def test_pipeline_handles_empty_tables(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{corpus_dir}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
