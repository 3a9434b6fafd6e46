"""Daily summary metrics across all three feeds."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from assaylake.feeds.events import is_event_type
from assaylake.feeds.logs import is_error
from assaylake.functions.figures import money_sum

_COUNTS = (
    "n_sales",
    "n_events",
    "n_users",
    "n_purchases",
    "n_logs",
    "n_errors",
    "n_rejected",
)


def daily_overview(sales: DataFrame, events: DataFrame, logs: DataFrame) -> DataFrame:
    """Aggregate sales, site activity, errors and rejects per day from each feed's `judged` rows.

    Valid rows are grouped by event date. Rejected rows may lack one, so they use the arrival date.
    """
    is_valid = F.col("is_valid")
    n_rejected = F.count_if(~is_valid).alias("n_rejected")

    def group_by_day(df: DataFrame, event_time_col: str) -> GroupedData:
        day = F.when(is_valid, F.to_date(event_time_col)).otherwise(
            F.to_date("received_at")
        )
        return df.groupBy(day.alias("day"))

    daily_sales = group_by_day(sales, "sale_date").agg(
        money_sum(F.when(is_valid, F.col("total"))).alias("revenue"),
        F.count_if(is_valid).alias("n_sales"),
        n_rejected,
    )
    daily_events = group_by_day(events, "ts").agg(
        F.count_if(is_valid).alias("n_events"),
        F.count_distinct(F.when(is_valid, F.col("user_id"))).alias("n_users"),
        F.count_if(is_valid & is_event_type("purchase")).alias("n_purchases"),
        n_rejected,
    )
    daily_logs = group_by_day(logs, "ts").agg(
        F.count_if(is_valid).alias("n_logs"),
        F.count_if(is_valid & is_error()).alias("n_errors"),
        n_rejected,
    )
    return (
        daily_sales.unionByName(daily_events, allowMissingColumns=True)
        .unionByName(daily_logs, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            money_sum("revenue").alias("revenue"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNTS),
        )
    )
