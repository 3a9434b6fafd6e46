"""Test line deduplication against a reference that maps each line to its first document."""

import random

from assaylake.llm.line_dedup import (
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from assaylake.session import temporary_settings
from tests.comparing import in_order, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, lower, random_text


def brute_force(rows: list[tuple]) -> list[tuple]:
    first_doc_ids, results = {}, []
    for doc_id, text in in_order(rows):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            key = lower(line.strip(" \t\n\v\f\r"))
            if (
                doc_id is None
                or len(key) < 10
                or first_doc_ids.setdefault(key, doc_id) == doc_id
            ):
                retained_lines.append(line)
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return in_order(results)


def test_keeps_duplicate_line_only_in_first_document(spark, documents, as_if_large):
    rng = random.Random(13)
    lines = [random_text(rng, 4) for _ in range(150)] + [
        "",
        "é" * 9,
        "é" * 10,
        "É" * 10,
        "😀" * 9,
    ]
    lines += [
        "All rights reserved",
        "\tall RIGHTS reserved\r",
        "\u00a0all rights reserved",
    ] * 25
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(200)),
    ]
    rows = [*zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)]
    rows += [*rows[-30:], (None, texts[-1]), (rows[-1][0], texts[-2])]
    rows.append((900, "\n".join(rng.choices(lines, k=50_000))))
    docs = documents(rows)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert collect_sorted_rows(
            apply_bitmaps(docs, build_keep_bitmaps(docs))
        ) == brute_force(rows)


def test_bitmap_encodes_each_run_as_two_offsets(documents):
    shared_line = "a shared line\n"
    docs = documents(
        [(1, shared_line), (2, f"own\n{shared_line * 5000}own\n{shared_line}")]
    )
    assert collect_sorted_rows(build_keep_bitmaps(docs).drop("checksum")) == [
        (2, [1, 5001, 5002, 5003], 5001)
    ]


def test_preserves_all_rows_and_columns(documents):
    docs = documents([(1, "the same line"), (2, "the same line"), (3, None)])
    result_df = drop_repeated_lines(docs)
    assert result_df.columns == docs.columns
    assert [row[1:3] for row in collect_sorted_rows(result_df)] == [
        (text, "extra") for text in ("the same line", "", None)
    ]
    assert drop_repeated_lines(documents([])).isEmpty()
