"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns, including extra ones. Null and empty texts pass every filter unless
classified as toxic, rows with a null id are never treated as duplicates, identical rows are kept
or dropped together, and empty input produces empty output.

Run `corpus_pipeline.py DATA_DIR OUTPUT` to write the assembled sequences.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.decontamination import drop_contaminated
from assaylake.llm.jaccard import drop_near_duplicates
from assaylake.llm.line_dedup import drop_repeated_lines
from assaylake.llm.packing import assemble_sequences, pack_pieces
from assaylake.llm.queries import build_packing_plan, tokenize_documents, train_toxicity
from assaylake.llm.tables import read_table
from assaylake.llm.toxicity import drop_toxic
from assaylake.scratch import materialize
from assaylake.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop the documents that it flags."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep duplicate lines only in their first document. Preserve all rows and update `n_chars`."""
    deduped_df = drop_repeated_lines(docs, min_length=10)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity of 5-word shingles."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every token to a 2,048-token sequence and return one row per document chunk."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    return _apply_stages(STAGES, spark, data_dir)


def write_sequences(
    spark: SparkSession, data_dir: str, output: str, pad_id: int = 0
) -> None:
    """Clean and pack as `run` does, and write the sequences' token ids to a new Parquet table."""
    chunks = tokenize_documents(_apply_stages(STAGES[:-1], spark, data_dir))
    assemble_sequences(pack_pieces(chunks), pad_id).write.parquet(output)


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, data_dir: str
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=write_sequences.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    write_sequences(build_session(), arguments.data_dir, arguments.output)
