"""Gradient-boosted trees that score candidate spans by their format and context."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.documents import doc_key
from assaylake.llm.pii.candidates import KINDS, find_candidates
from assaylake.llm.pii.checksums import passes_luhn, passes_mod97
from assaylake.scratch import materialize

# Count features: the number of matches of each pattern in a candidate.
COUNT_PATTERNS = (
    "(?s).",
    "[0-9]",
    "[0-9]+",
    "[A-Z]",
    "[a-z]",
    "[g-zG-Z]",
    " ",
    r"\.",
    "-",
    ":",
    "_",
)

# Binary format features: dialling prefixes, dates, thousands separators, well-known key prefixes.
FORMAT_PATTERNS = (
    r"^[+(]",
    r"^0",
    r"^[3-6]",
    r"[ .-][0-9]{4}$",
    r"^(19|20)[0-9]{2}[ .-][01][0-9]|^[0-3]?[0-9][.-][01]?[0-9][.-](19|20)[0-9]{2}$",
    r"^[0-9]{1,3}([ .][0-9]{3})+$",
    r"^(AKIA|ASIA|AIza|gh[opsu]_|[sr]k[_-]|xox[abp]-)",
    r"\p{L}{2}$",
)

# Keywords shortly before a candidate that indicate contact data, a credential, or neither.
CONTEXT_PATTERNS = (
    "phone|tel|mobile|fax|call|contact|mail|card|visa|iban|account|ssn|security|passport|ip|host",
    "password|passwd|pwd|secret|token|key|bearer",
    "order|invoice|ref|sku|isbn|serial|tracking|version|commit|sha|md5|checksum|total|date|page",
)
UNIT_PATTERN = r"(?i)^ ?([%€$£]|(eur|usd|km|kg|ms|bytes)\b)"

# Minimum intersection over union (IoU) with a labelled span for a candidate to count as positive.
MIN_OVERLAP = 0.8


def extract_features() -> Column:
    """Return the format and context features of a candidate as an array of doubles."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    columns = [
        *(F.col("kind") == kind for kind in KINDS),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in FORMAT_PATTERNS),
        (F.col("kind") == "card") & passes_luhn(value),
        (F.col("kind") == "iban") & passes_mod97(value),
        *(
            before.rlike(rf"(?i)(?<!\p{{L}})({pattern})(?!\p{{L}}).{{0,12}}\z")
            for pattern in CONTEXT_PATTERNS
        ),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[\w/#.-]\z"),
        after.rlike(r"^[/.-]?\w"),
        after.rlike(UNIT_PATTERN),
    ]
    return F.array(*(column.cast("double") for column in columns)).alias("features")


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble as a SQL expression over `features`, with a margin threshold per kind."""

    margin_sql: str
    thresholds: Mapping[str, float]

    def select(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that are `certain` or reach their kind's threshold, if it has one."""
        threshold_cases = (
            F.when(F.col("kind") == kind, cutoff)
            for kind, cutoff in self.thresholds.items()
        )
        threshold = F.coalesce(*threshold_cases, F.lit(float("inf")))
        # Explode stops the optimizer from inlining the features and recomputing one at every node.
        featurized = candidates.withColumn(
            "features", F.explode(F.array(extract_features()))
        )
        selected = featurized.filter(
            F.col("certain") | (F.expr(self.margin_sql) >= threshold)
        )
        return selected.drop("features")


def train(
    labelled: DataFrame,
    n_trees: int = 12,
    depth: int = 6,
    miss_cost: float = 2.0,
    max_examples: int = 100_000,
) -> SpanModel:
    """Fit a model on documents with ground-truth `spans`, each with a `start` and an `end`.

    Candidates are sampled by hash down to about `max_examples`. The trees are trained on three
    quarters of the documents. The holdout set calibrates the thresholds, with a false negative
    costing `miss_cost` false positives. Without training examples, the model selects only
    `certain` spans.
    """

    def matches_span(span: Column) -> Column:
        intersection = F.least(span["end"], "end") - F.greatest(span["start"], "start")
        union = F.greatest(span["end"], "end") - F.least(span["start"], "start")
        return intersection >= MIN_OVERLAP * union

    examples = materialize(
        find_candidates(labelled)
        .filter(~F.col("certain"))
        .join(labelled.select(doc_key(), "spans").dropDuplicates(["doc"]), "doc")
        .select(
            "kind",
            extract_features(),
            F.coalesce(F.exists("spans", matches_span), F.lit(False))
            .cast("int")
            .alias("label"),
            F.xxhash64("doc").alias("draw"),
        )
    )
    sample_fraction = max_examples / max(examples.count(), 1)
    examples = examples.filter(F.col("draw") / 2.0**64 + 0.5 <= sample_fraction)
    is_held_out = F.pmod("draw", F.lit(4)) == 0
    # Features have low cardinality, so train on distinct rows weighted by their counts.
    train_df = examples.filter(~is_held_out).groupBy("features", "label").count()
    train_df = materialize(
        train_df.repartition(1).sortWithinPartitions("features", "label")
    )
    if train_df.isEmpty():
        return SpanModel("0D", {})
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.3, weightCol="count"
    )
    gbt_model = classifier.setSeed(0).fit(
        train_df.withColumn("features", array_to_vector("features"))
    )
    margin_sql = " + ".join(
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights, strict=True)
    )
    scored = examples.filter(is_held_out).withColumn("margin", F.expr(margin_sql))
    return SpanModel(margin_sql, calibrate_thresholds(scored, miss_cost))


def calibrate_thresholds(scored: DataFrame, miss_cost: float) -> dict[str, float]:
    """Return the `margin` threshold per `kind` that minimizes the cost against `label`.

    A threshold lies halfway between the lowest accepted margin and the next one, or 1 below the
    minimum if all are accepted. A kind is omitted if no threshold beats redacting nothing.
    """
    by_margin_desc = Window.partitionBy("kind").orderBy(F.desc("margin"))
    margin = F.col("margin")
    cutoffs = (
        scored.groupBy("kind", "margin")
        .agg(F.sum(F.when(F.col("label") == 1, miss_cost).otherwise(-1)).alias("gain"))
        .select(
            "kind",
            F.sum("gain").over(by_margin_desc).alias("gain"),
            F.coalesce(
                (margin + F.lead(margin).over(by_margin_desc)) / 2, margin - 1
            ).alias("cut"),
        )
        .filter(F.col("gain") > 0)
    )
    return dict(
        cutoffs.groupBy("kind").agg(F.max(F.struct("gain", "cut"))["cut"]).collect()
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the subtree starting at the next line of a tree's debug string to nested SQL IFs."""
    line = next(lines)
    split = re.search(r"If \(feature (\d+) <= (\S+)\)", line)
    if not split:
        return f"({line.split()[-1]}D)"
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"IF(features[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"
