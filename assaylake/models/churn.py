"""Churn prediction by logistic regression: the probability of no purchase in the coming weeks."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.figures import sum_if
from assaylake.scratch import materialize

HORIZON_DAYS = 28


def client_churn(
    sales: DataFrame, today: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the `churn_chance` and actual outcome for each client with a sale before `today`.

    The model is trained on a snapshot from one horizon earlier, whose labels are all known before
    `today`. Sales on or after `today` are used only to compute `churned`.
    """
    snapshots = materialize(
        sales.select("client_id", "sale_date")
        .distinct()
        .groupBy("client_id")
        .agg(
            _features_as_of(today - timedelta(days=horizon), horizon).alias("then"),
            _features_as_of(today, horizon).alias("now"),
        )
    )

    def select_snapshot(name: str) -> DataFrame:
        return snapshots.select("client_id", f"{name}.*").filter(
            F.col("recency_days").isNotNull()
        )

    probability = _fit(select_snapshot("then").drop("client_id"), horizon).alias(
        "churn_chance"
    )
    return select_snapshot("now").select(
        "client_id", "recency_days", "churned", probability
    )


def _features_as_of(as_of_date: date, horizon: int) -> Column:
    """Aggregate a client's purchase dates into point-in-time features and the churn label."""
    age_days = F.datediff(F.lit(as_of_date), "sale_date")
    return F.struct(
        F.min(F.when(age_days > 0, age_days)).alias("recency_days"),
        F.count_if(age_days.between(1, horizon)).alias("days_in_last"),
        F.count_if(age_days.between(horizon + 1, 2 * horizon)).alias(
            "days_in_previous"
        ),
        (F.count_if(age_days.between(1 - horizon, 0)) == 0).alias("churned"),
    )


def _fit(examples: DataFrame, horizon: int) -> Column:
    """Fit the model and return churn probability as an expression over `_features_as_of` columns.

    The features are small integers, so identical examples are collapsed into weighted rows. This
    bounds the size of the training set regardless of the number of clients.
    """
    weighted = materialize(examples.groupBy(*examples.columns).count())
    churned = F.col("churned")
    n_churned, n_retained = (
        weighted.agg(sum_if(churned, "count"), sum_if(~churned, "count"))
        .fillna(0)
        .first()
    )
    if not (n_churned and n_retained):
        return F.lit((n_churned + 1) / (n_churned + n_retained + 2))
    features = [
        F.log1p("recency_days"),
        F.least(F.col("recency_days") / horizon, F.lit(3.0)),
        F.log1p("days_in_last"),
        F.log1p("days_in_previous"),
    ]
    training = weighted.select(
        array_to_vector(F.array(*features)).alias("features"),
        churned.cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        training
    )
    terms = (
        weight * x
        for weight, x in zip(model.coefficients.tolist(), features, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
