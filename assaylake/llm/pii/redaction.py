"""Find the PII spans in each document and redact them from its text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.documents import doc_key, unwrap_row, wrap_row
from assaylake.llm.pii.candidates import KINDS, find_candidates
from assaylake.llm.pii.model import SpanModel

# Texts are split into blocks of this many code points, so that the cost of a substring depends on
# its length rather than its offset.
_BLOCK_SIZE = 1024


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's `doc_id` and `spans`, sorted by start and then in the order of `KINDS`.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and is `certain` if it
    matched a strict pattern and passed its validator. All `certain` spans are kept, even if they
    overlap. Spans selected by the model are added unless contained in another span. A null or
    empty text has no spans, and a row with a null or duplicate id is evaluated on its own text.
    Other columns are ignored.
    """
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", rank, "end", "kind", "certain"))
    )
    spans_by_doc = (
        _select_spans(docs, model)
        .groupBy("doc")
        .agg(
            F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
                "spans"
            )
        )
    )
    return (
        docs.select(doc_key())
        .join(spans_by_doc, "doc", "left")
        .select("doc.doc_id", F.coalesce("spans", F.array()).alias("spans"))
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged and tagged with the kind of the first. A null text stays null.
    """
    start = F.col("start")
    prev_end = F.coalesce("covered", F.lit(0))
    redaction = F.struct(
        prev_end.alias("kept_from"), start, F.upper("kind").alias("kind")
    )
    redactions_by_doc = (
        _select_spans(docs, model)
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.when(start >= prev_end, redaction))).alias(
                "cuts"
            ),
            F.max("end").cast("int").alias("last_end"),
        )
    )

    def render_segment(segment: Column) -> Column:
        offset = segment["kept_from"]
        length = segment["start"] - segment["kept_from"]
        n_blocks = (length / _BLOCK_SIZE + 2).cast("int")
        blocks = F.slice("blocks", (offset / _BLOCK_SIZE + 1).cast("int"), n_blocks)
        preceding_text = F.substr(
            F.array_join(blocks, ""), offset % _BLOCK_SIZE + 1, length
        )
        return F.concat(preceding_text, F.lit("["), segment["kind"], F.lit("]"))

    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}+"), 0)
    redacted_text = F.concat(
        F.array_join(F.transform("cuts", render_segment), ""),
        F.substr("text", F.col("last_end") + 1),
    )
    redacted_docs = (
        wrap_row(docs, doc_key(), "text")
        .join(redactions_by_doc, "doc", "left")
        .withColumn(
            "blocks", F.explode(F.array(F.when(F.col("cuts").isNotNull(), blocks)))
        )
        .withColumn("text", F.coalesce(redacted_text, "text"))
    )
    return unwrap_row(redacted_docs, "text")


def _select_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return the selected spans, with `covered` set to the maximum `end` of the preceding spans."""
    preceding_spans = (
        Window.partitionBy("doc")
        .orderBy("start", F.desc("end"), F.desc("certain"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        model.select(find_candidates(docs))
        .withColumn("covered", F.max("end").over(preceding_spans))
        .filter(
            F.col("certain")
            | F.col("covered").isNull()
            | (F.col("end") > F.col("covered"))
        )
    )
