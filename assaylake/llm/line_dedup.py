"""Cross-document line deduplication, for boilerplate such as menus and licence notices.

Duplicate detection shuffles 128-bit hashes instead of text and produces a run-length encoded
bitmap per document. The bitmaps can be stored and applied wherever the texts are read next.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.batches import (
    lengths_to_segment_ids,
    concat_ranges,
    chunk_text_batches,
)
from assaylake.llm.documents import doc_id, text, unwrap_row, wrap_row
from assaylake.llm.words import WHITESPACE
from assaylake.scratch import materialize

_LINE_SCHEMA = (
    "key binary, doc_id bigint, checksum int, position int, is_repeat boolean"
)
_SORT_COLUMNS = ("key", "doc_id", "position")
_CHUNK_BYTES = 8 << 20


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return `doc_id`, text `checksum`, `flips` and `n_dropped` for documents with lines to drop.

    Lines are split on \\n and compared after trimming ASCII whitespace and lowercasing A-Z. A line
    of at least `min_length` code points is kept only in the document with the smallest id that
    contains it, where all its occurrences are kept. `flips` encodes the bitmap: lines are kept up
    to the first position, dropped up to the second, and so on. Rows that share an id count as one
    document, and rows with a null id are excluded from deduplication.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            lines = pc.split_pattern(chunk["text"], "\n")
            n_lines = pc.list_value_length(lines).to_numpy()
            keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITESPACE.decode()))
            eligible_indices = np.flatnonzero(
                pc.utf8_length(keys).to_numpy() >= min_length
            )
            key_bytes = keys.take(eligible_indices).cast(pa.large_binary()).to_pylist()
            row_indices = lengths_to_segment_ids(n_lines)[eligible_indices]
            columns = {
                "key": pa.array(map(xxhash.xxh3_128_digest, key_bytes), pa.binary()),
                "doc_id": chunk["doc_id"].take(row_indices),
                "checksum": chunk["checksum"].take(row_indices),
                "position": concat_ranges(0, n_lines)[eligible_indices].astype(
                    np.int32
                ),
            }
            sorted_batch = pa.record_batch(columns).sort_by(
                [(name, "ascending") for name in _SORT_COLUMNS]
            )
            yield from _mark_duplicates([sorted_batch])

    lines = materialize(
        docs.select(doc_id(), F.hash(text()).alias("checksum"), text())
        .filter(F.col("doc_id").isNotNull())
        .mapInArrow(hash_lines, _LINE_SCHEMA)
    )
    # Duplicates within a chunk are already marked, which limits skew: a hot key is shuffled to its
    # range partition for only one document per chunk.
    globally_marked = (
        lines.filter(~F.col("is_repeat"))
        .drop("is_repeat")
        .repartitionByRange("key")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(_mark_duplicates, _LINE_SCHEMA)
    )
    # A dropped line adds a flip before and after it; flips between adjacent dropped lines cancel.
    position = F.col("position")
    return (
        lines.union(globally_marked)
        .filter("is_repeat")
        .select("doc_id", "checksum", "position")
        .repartition("doc_id", "checksum")
        .distinct()
        .withColumn("flip", F.explode(F.array(position, position + 1)))
        .groupBy("doc_id", "checksum", "flip")
        .count()
        .groupBy("doc_id", "checksum")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("count") == 1, F.col("flip")))
            ).alias("flips"),
            (F.sum("count") / 2).cast("long").alias("n_dropped"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `n_lines`, `n_dropped` and `text` filtered by its bitmap.

    A null or empty text counts as one empty line. If every line is dropped, the text is empty.
    """
    deduplicated = _remove_lines(docs.select(doc_id(), text()), bitmaps)
    return deduplicated.select("doc_id", "n_lines", "n_dropped", "text")


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove duplicate lines from `text`, preserving all rows and columns. Null text stays null."""
    return unwrap_row(
        _remove_lines(
            wrap_row(docs, doc_id(), "text"), build_keep_bitmaps(docs, min_length)
        ),
        "text",
    )


def _mark_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark lines outside their key's first document. The input must be sorted by key and id."""
    last_key, last_owner_id = None, 0
    for batch in filter(len, batches):
        keys = batch["key"]
        doc_ids = batch["doc_id"].to_numpy()
        is_first = np.append(
            keys[0].as_py() != last_key, pc.not_equal(keys[1:], keys[:-1])
        )
        owner_ids = np.append(last_owner_id, doc_ids[is_first])[np.cumsum(is_first)]
        last_key = keys[-1].as_py()
        last_owner_id = owner_ids[-1]
        yield batch.append_column("is_repeat", pa.array(doc_ids != owner_ids))


def _remove_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    lines = F.split(text(), "\n")
    flips = F.col("flips")
    run_lengths = F.zip_with(
        F.array_prepend(flips, 0),
        F.array_append(flips, F.col("n_lines")),
        lambda a, b: b - a,
    )
    keep_mask = F.flatten(
        F.transform(run_lengths, lambda n, i: F.array_repeat(i % 2 == 0, n))
    )
    filtered_text = F.array_join(
        F.zip_with(lines, keep_mask, lambda line, keep: F.when(keep, line)), "\n"
    )
    return (
        docs.withColumns({"checksum": F.hash(text()), "n_lines": F.size(lines)})
        .join(bitmaps, ["doc_id", "checksum"], "left")
        .withColumns(
            {
                "text": F.when(flips.isNull(), F.col("text")).otherwise(filtered_text),
                "n_lines": F.col("n_lines").cast("long"),
                "n_dropped": F.coalesce("n_dropped", F.lit(0)),
            }
        )
    )
