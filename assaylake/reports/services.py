"""Service health reports derived from logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.feeds.events import is_event_type
from assaylake.feeds.logs import is_error
from assaylake.functions.figures import percent, sum_if
from assaylake.functions.times import floor_time
from assaylake.operators.joins import lookup_join
from assaylake.operators.ranking import top_n_per_group
from assaylake.operators.windows import BucketedWindow
from assaylake.scratch import materialize

# Log levels that services are expected to emit.
LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR")

INCIDENT_WINDOW = timedelta(minutes=5)
INCIDENT_MIN_ERRORS = 3
TOP_LOG_GAPS = 3


def service_error_rates(logs: DataFrame) -> DataFrame:
    """Return log counts by level and the error rate for each service and hour with logs."""
    level = F.col("level")
    return logs.groupBy(
        "service", floor_time(F.col("ts"), timedelta(hours=1)).alias("hour_start")
    ).agg(
        *(F.count_if(level == name).alias(f"n_{name.lower()}") for name in LEVELS),
        F.count_if(~level.isin(*LEVELS)).alias("n_other"),
        F.count("*").alias("n_logs"),
        percent(F.count_if(is_error()), F.count("*")).alias("error_pct"),
    )


def error_incidents(
    logs: DataFrame, min_errors: int = INCIDENT_MIN_ERRORS
) -> DataFrame:
    """Merge a service's consecutive 5-minute windows with at least 50% errors into incidents."""
    start = F.col("start")
    n_errors = F.col("n_errors")
    by_service = Window.partitionBy("service").orderBy(start)
    is_new_incident = start > F.lag(start).over(by_service) + INCIDENT_WINDOW
    return (
        logs.groupBy("service", floor_time(F.col("ts"), INCIDENT_WINDOW).alias("start"))
        .agg(F.count("*").alias("n_logs"), F.count_if(is_error()).alias("n_errors"))
        .filter((n_errors >= min_errors) & (n_errors * 2 >= F.col("n_logs")))
        .withColumn("incident", F.count_if(is_new_incident).over(by_service))
        .groupBy("service", "incident")
        .agg(
            F.min(start).alias("incident_start"),
            (F.max(start) + INCIDENT_WINDOW).alias("incident_end"),
            F.sum("n_logs").alias("n_logs"),
            F.sum(n_errors).alias("n_errors"),
            F.max(n_errors).alias("peak_errors"),
        )
        .drop("incident")
    )


def events_during_incidents(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Return site activity during each incident and purchases in an equal period just before it.

    Incidents align with window boundaries, so the range join becomes an equi-join on the window.
    """
    incident_keys = ["service", "incident_start", "incident_end"]
    start = F.col("incident_start")
    end = F.col("incident_end")
    window_starts = F.sequence(
        start - (end - start), end - INCIDENT_WINDOW, F.lit(INCIDENT_WINDOW)
    )
    windows = materialize(
        incidents.select(*incident_keys, F.explode(window_starts).alias("window"))
    )
    windowed_events = events.withColumn(
        "window", floor_time(F.col("ts"), INCIDENT_WINDOW)
    )
    activity = (
        lookup_join(
            windowed_events,
            windows.select("window").distinct(),
            ["window"],
            "left_semi",
        )
        .groupBy("window", "user_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(is_event_type("purchase")).alias("n_purchases"),
        )
    )
    in_incident = F.col("window") >= start
    return (
        activity.join(windows, "window")
        # Union the windows back in to preserve incidents with no matching events.
        .unionByName(windows, allowMissingColumns=True)
        .groupBy(*incident_keys)
        .agg(
            sum_if(in_incident, "n_events").alias("n_events"),
            F.count_distinct(F.when(in_incident, F.col("user_id"))).alias("n_users"),
            sum_if(in_incident, "n_purchases").alias("n_purchases"),
            sum_if(~in_incident, "n_purchases").alias("n_purchases_before"),
        )
    )


def service_silences(logs: DataFrame, n: int = TOP_LOG_GAPS) -> DataFrame:
    """Return each service's `n` longest gaps between consecutive log lines."""
    gap_end = F.col("silent_to")
    by_time = BucketedWindow(
        ["service"], ["silent_to"], floor_time(gap_end, timedelta(minutes=10))
    )
    timestamps = materialize(
        logs.select("service", F.col("ts").alias("silent_to")).distinct()
    )
    gaps = (
        by_time.add(timestamps, lag={"silent_from": gap_end})
        .filter(F.col("silent_from").isNotNull())
        .withColumn("micros", F.unix_micros(gap_end) - F.unix_micros("silent_from"))
    )
    return top_n_per_group(
        gaps, ["service"], [F.desc("micros"), "silent_from"], n
    ).select(
        "service",
        "position",
        "silent_from",
        gap_end,
        F.expr("micros div 1000000 AS seconds"),
    )
