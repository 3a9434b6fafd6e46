"""Predict each client's segment from their purchases using leave-one-out naive Bayes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup_join
from assaylake.scratch import materialize

# Laplace smoothing: every segment gets a pseudocount of one in each of this many bands.
SMOOTHING_BANDS = 64
# Each client's counts are capped at roughly this total so no single client dominates a segment.
CLIENT_WEIGHT = 200


def predict_segments(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the stored `segment` and the `predicted_segment` of each known client with sales.

    The features are a client's sale counts per price band and quantity band. The model consists
    only of counts, so subtracting a client's own counts before scoring yields leave-one-out
    predictions in a single pass, without label leakage. The candidates are all segments with sales
    in one of the client's bands; if there are none, the most common segment is predicted.
    """
    features_df = materialize(
        _count_sales_by_band(sales).join(
            clients.select("client_id", "segment"), "client_id"
        )
    )
    labelled_df = features_df.filter(F.col("segment").isNotNull()).withColumnRenamed(
        "segment", "label"
    )
    label_totals_df = materialize(
        labelled_df.groupBy("label").agg(
            F.count("*").alias("n_clients"), F.sum("n_marks").alias("label_marks")
        )
    )
    by_band_and_label = labelled_df.select("label", F.inline("bands")).groupBy(
        "band", "label"
    )
    model_df = materialize(
        by_band_and_label.agg(F.sum("n").alias("label_n")).join(
            label_totals_df, "label"
        )
    )

    is_own_label = _matches_segment(F.col("label"))
    loo_band_count = F.col("label_n") - is_own_label * F.col("n")
    smoothed_total = (
        F.col("label_marks") - is_own_label * F.col("n_marks") + SMOOTHING_BANDS
    )
    base_score = F.log(F.col("n_clients") - is_own_label) - F.col("n_marks") * F.log(
        smoothed_total
    )
    # Round so that floating-point summation order cannot break a tie.
    cost = F.round(-F.max(base_score) - F.sum(F.col("n") * F.log1p(loo_band_count)), 6)
    best_label_df = (
        lookup_join(
            features_df.select("*", F.inline("bands")).drop("bands"), model_df, ["band"]
        )
        .filter(loo_band_count > 0)
        .groupBy("client_id", "label")
        .agg(cost.alias("cost"))
        .groupBy("client_id")
        .agg(F.min(F.struct("cost", "label"))["label"].alias("best"))
    )
    # With one client left out, the most common segment is always one of the overall top two.
    top_labels_df = label_totals_df.orderBy(F.desc("n_clients"), "label").limit(2)
    fallback_candidates = F.transform(
        F.filter("leaders", lambda x: x.n_clients > _matches_segment(x.label)),
        lambda x: F.struct(
            _matches_segment(x.label) - x.n_clients, x.label.alias("label")
        ),
    )
    prediction = F.coalesce("best", F.array_min(fallback_candidates)["label"])
    return (
        features_df.join(best_label_df, "client_id", "left")
        .withColumn(
            "leaders", top_labels_df.agg(F.collect_list(F.struct("*"))).scalar()
        )
        .select("client_id", "segment", prediction.alias("predicted_segment"))
    )


def _matches_segment(label: Column) -> Column:
    return label.eqNullSafe(F.col("segment")).cast("int")


def _count_sales_by_band(sales: DataFrame) -> DataFrame:
    """Return each client's `bands` with their scaled sale counts `n`.

    Bands are logarithmic bins, two per doubling, so there are fewer than 200 of them.
    """

    def to_band(column: str, parity: int) -> Column:
        return F.floor(F.log2(column) * 2) * 2 + parity

    scale = F.least(
        CLIENT_WEIGHT / F.sum("count").over(Window.partitionBy("client_id")), F.lit(1)
    )
    return (
        sales.withColumn(
            "band", F.explode(F.array(to_band("price", 0), to_band("quantity", 1)))
        )
        .groupBy("client_id", "band")
        .count()
        .withColumn("n", F.ceil(F.col("count") * scale))
        .groupBy("client_id")
        .agg(
            F.collect_list(F.struct("band", "n")).alias("bands"),
            F.sum("n").alias("n_marks"),
        )
    )
