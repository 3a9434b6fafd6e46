"""Anomaly detection on each service's log volume and log level distribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.reports.services import LEVELS, service_error_rates
from assaylake.scratch import materialize

HOUR = timedelta(hours=1)

# Thresholds in standard deviations. A period is reported at MIN_SCORE or above. An hour is excluded
# from the second fit above TRIM_SCORE, and extends a period at PROLONG_SCORE or above.
MIN_SCORE = 5.0
TRIM_SCORE = 3.0
PROLONG_SCORE = 2.0
# Lines with outlying timestamps are included in the recording span if their activity, averaged over
# them and the intervening gap, reaches this fraction of the usual level. Otherwise they are
# reported as 'stray'.
MIN_SPAN_ACTIVITY = 0.05
# Pseudo-counts that shrink the seasonal factor of a sparse hour or weekday towards 1, and the level
# distribution of a low-volume service towards that of all services.
PRIOR_LINES = 5.0
# Converts a median absolute deviation to a standard deviation.
MAD_TO_SIGMA = 1.4826

_SERIES_KEYS = ("service", "signal")


def detect_log_anomalies(logs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each service's anomalous periods, with `observed` and `expected` lines and a `score`.

    `signal` is 'volume' for a spike in line count or, with a negative score, a drop. It is a log
    level when that level makes up too large a share of the period's actual lines. Every hour of the
    recording span is scored, even if no service logged anything. Lines with timestamps far outside
    the span are reported per day as 'stray', without a score. Fitting runs on hourly counts, so its
    cost depends on the time span rather than on log volume.
    """
    counts = materialize(service_error_rates(logs))
    with_span = counts.withColumn(
        "span", materialize(_find_recording_span(counts)).scalar()
    )
    in_span = F.col("hour_start").between(F.col("span.first"), F.col("span.last"))
    base, score = F.col("base"), F.col("score")
    # Downweight bursts so that they influence the fit no more than a median hour does.
    weight = F.least(
        F.median(base).over(Window.partitionBy(*_SERIES_KEYS)) / base, F.lit(1.0)
    )
    initial_fit = _fit_seasonal_baseline(
        _build_signals(_hourly_counts(with_span.filter(in_span))).withColumn(
            "weight", weight
        )
    )
    trimmed_weight = F.when(F.abs(score) <= TRIM_SCORE, F.col("weight")).otherwise(0)
    periods = _merge_anomalous_hours(
        _fit_seasonal_baseline(initial_fit.withColumn("weight", trimmed_weight))
    )
    anomalies = periods.filter(
        (score >= min_score) | ((score <= -min_score) & _is_volume())
    )
    return anomalies.unionByName(
        _find_out_of_span_periods(with_span.filter(~in_span)), allowMissingColumns=True
    )


def _is_volume() -> Column:
    return F.col("signal") == "volume"


def _find_recording_span(counts: DataFrame) -> DataFrame:
    """Return the `first` and `last` hour in which the feed was being recorded, as one struct.

    This is a maximum subarray search: each calendar hour contributes its number of active services,
    minus a small fraction of the typical number. The resulting span bridges outages but excludes
    distant outliers, such as timestamps in the wrong year. The unpartitioned windows process only
    one row per hour.
    """
    hours = counts.groupBy(
        "hour_start", (F.unix_seconds("hour_start") / 3600).alias("at")
    ).count()
    q1, q3 = (F.percentile("at", quantile, F.col("count")) for quantile in (0.25, 0.75))
    hourly_cost = hours.agg(
        MIN_SPAN_ACTIVITY * F.sum("count") / 2 / (q3 - q1 + 1)
    ).scalar()
    time_window = Window.orderBy("at")
    span_start = F.struct(
        (F.col("balance") - F.col("count")).alias("balance"), "hour_start"
    )
    span = F.struct(
        F.col("lowest.hour_start").alias("first"), F.col("hour_start").alias("last")
    )
    return (
        hours.withColumn("cost", hourly_cost)
        .withColumn(
            "balance", F.sum("count").over(time_window) - F.col("cost") * F.col("at")
        )
        .withColumn("lowest", F.min(span_start).over(time_window))
        .agg(F.max_by(span, F.col("balance") - F.col("lowest.balance")).alias("span"))
    )


def _hourly_counts(counts: DataFrame) -> DataFrame:
    """Return line counts per service and hour, zero-filling gaps after each service's first line."""
    return (
        counts.groupBy("service")
        .agg(
            F.sequence(F.min("hour_start"), F.max("span.last"), F.lit(HOUR)).alias(
                "hours"
            )
        )
        .select("service", F.explode("hours").alias("hour_start"))
        .join(counts, ["service", "hour_start"], "left")
        .fillna(0)
    )


def _find_out_of_span_periods(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("service", F.to_date("hour_start").alias("day"))
        .agg(
            F.lit("stray").alias("signal"),
            F.min("hour_start").alias("period_start"),
            (F.max("hour_start") + HOUR).alias("period_end"),
            F.sum("n_logs").alias("observed"),
            F.lit(0.0).alias("expected"),
        )
        .drop("day")
    )


def _build_signals(counts: DataFrame) -> DataFrame:
    """Unpivot the counts to one row per service, hour and signal.

    `observed` is the line count and `base` is the exposure: 1 for the volume signal, or the hour's
    total lines for a level signal.
    """
    levels = [*map(str.lower, LEVELS), "other"]
    shares = (
        ((F.sum(f"n_{name}") + 0.5) / (F.sum("n_logs") + 1)).alias(name)
        for name in levels
    )
    signals = [
        F.lit("volume"),
        F.col("n_logs"),
        F.lit(1).cast("bigint"),
        F.lit(0.5),
        F.lit(1.0),
    ]
    for level in levels:
        prior = [F.col("pooled")[level] * PRIOR_LINES, F.lit(PRIOR_LINES)]
        signals += [F.lit(level), F.col(f"n_{level}"), F.col("n_logs"), *prior]
    column_names = ("signal", "observed", "base", "prior_observed", "prior_base")
    return (
        counts.withColumn("pooled", counts.agg(F.struct(*shares)).scalar())
        .select(
            "service",
            "hour_start",
            F.stack(F.lit(1 + len(levels)), *signals).alias(*column_names),
        )
        .filter(F.col("base") > 0)
    )


def _fit_seasonal_baseline(series: DataFrame) -> DataFrame:
    """Fit rate * hour factor * weekday factor to the weighted hours, and score every hour."""

    def weighted_sum(column: str, *period: Column) -> Column:
        return F.sum(F.col(column) * F.col("weight")).over(
            Window.partitionBy(*_SERIES_KEYS, *period)
        )

    def seasonal_factor(period: Column) -> Column:
        predicted = F.col("rate") * weighted_sum("base", period)
        return (weighted_sum("observed", period) + PRIOR_LINES) / (
            predicted + PRIOR_LINES
        )

    seasonality = seasonal_factor(F.hour("hour_start")) * seasonal_factor(
        F.weekday("hour_start")
    )
    # High-volume services are overdispersed, so scale scores by each series' robust spread.
    spread = (
        F.median(F.abs("residual")).over(Window.partitionBy(*_SERIES_KEYS))
        * MAD_TO_SIGMA
    )
    rate = (weighted_sum("observed") + F.col("prior_observed")) / (
        weighted_sum("base") + F.col("prior_base")
    )
    return (
        series.withColumn("rate", rate)
        .withColumn("expected", F.col("base") * F.col("rate") * seasonality)
        .withColumn("residual", _poisson_residual(F.col("observed"), F.col("expected")))
        .withColumn("spread", F.greatest(spread, F.lit(1.0)))
        .withColumn("score", F.col("residual") / F.col("spread"))
    )


def _merge_anomalous_hours(hours: DataFrame) -> DataFrame:
    """Merge consecutive hours that deviate in the same direction, and score each merged period.

    This is needed to detect outages of low-volume services, where no single empty hour is
    statistically significant.
    """
    score, hour = F.col("score"), F.col("hour_start")
    is_candidate = (F.abs(score) >= PROLONG_SCORE) | (
        _is_volume() & (F.col("observed") == 0)
    )
    time_window = Window.partitionBy(*_SERIES_KEYS, "direction").orderBy(hour)
    period_score = _poisson_residual(F.sum("observed"), F.sum("expected")) / F.max(
        "spread"
    )
    return (
        hours.filter(is_candidate)
        .withColumn("direction", F.when(score > 0, 1).otherwise(-1))
        .withColumn("after_break", hour > F.lag(hour).over(time_window) + HOUR)
        .withColumn("period", F.count_if("after_break").over(time_window))
        .groupBy(*_SERIES_KEYS, "direction", "period")
        .agg(
            F.min(hour).alias("period_start"),
            (F.max(hour) + HOUR).alias("period_end"),
            F.sum("observed").alias("observed"),
            F.sum("expected").alias("expected"),
            (
                F.col("direction")
                * F.greatest(F.abs(period_score), F.max(F.abs(score)))
            ).alias("score"),
        )
        .drop("direction", "period")
    )


def _poisson_residual(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, which is approximately normal even for small counts."""
    log_term = F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
    deviance = F.greatest(2 * (log_term - observed + expected), F.lit(0.0))
    return F.signum(observed - expected) * F.sqrt(deviance)
