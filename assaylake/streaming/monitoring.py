"""Streaming jobs that monitor feed data quality and service error rates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assaylake.feeds import FEEDS, LOGS
from assaylake.feeds.logs import is_error
from assaylake.functions.figures import percent
from assaylake.functions.times import floor_time
from assaylake.operators.joins import union_all
from assaylake.plans.lake import Lake
from assaylake.streaming.inbox import LandingZone
from assaylake.streaming.job import StreamJob, append_stream_to_table

ALERT_WINDOW = "15 minutes"
ALERT_SLIDE = "5 minutes"
ALERT_MIN_ERRORS = 5
ALERT_MIN_ERROR_PCT = 25


class FeedHealth(StreamJob):
    """Tracks the percentage of valid rows per feed and arrival hour.

    The state is two counts per feed and hour. That is small enough to keep without a watermark,
    so it does not matter how far one feed runs ahead of another.
    """

    def __init__(self, inbox: LandingZone, lake: Lake):
        super().__init__(inbox, lake)
        schema = (
            "feed string, hour_start timestamp, n_valid bigint, n_quarantined bigint, "
            "health_pct double, month date"
        )
        self.table = lake.table("gold", "hourly_health", schema, partition_by="month")

    def writers(self) -> dict[str, DataStreamWriter]:
        hour_start = floor_time(F.col("received_at"), timedelta(hours=1)).alias(
            "hour_start"
        )
        validated_df = union_all(
            feed.judged(self.inbox.raw(feed)).select("feed", hour_start, "is_valid")
            for feed in FEEDS
        )
        n_valid = F.count_if("is_valid")
        n_rows = F.count("*")
        health_df = validated_df.groupBy("feed", "hour_start").agg(
            n_valid.alias("n_valid"),
            (n_rows - n_valid).alias("n_quarantined"),
            percent(n_valid, n_rows).alias("health_pct"),
        )
        return {
            "feed_health": health_df.writeStream.outputMode("update").foreachBatch(
                self.store
            )
        }

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the hourly metrics updated by one micro-batch."""

        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, ["feed", "hour_start"], "left_anti"
            ).unionByName(updates_df)

        self.table.merge(
            batch_df.withColumn("month", F.trunc("hour_start", "month")), upsert
        )

    def read(self) -> DataFrame:
        return self.table.read_or_empty().drop("month")


class ErrorAlerts(StreamJob):
    """Writes one alert per service and sliding window with a high error count and error rate.

    A window is evaluated only after it closes, because later log lines could lower its error rate.
    """

    def __init__(self, inbox: LandingZone, lake: Lake):
        super().__init__(inbox, lake)
        schema = (
            "service string, window_start timestamp, n_logs bigint, n_errors bigint"
        )
        self.table = lake.table("gold", "error_alerts", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        n_logs = F.col("n_logs")
        n_errors = F.col("n_errors")
        alerts = (
            self.inbox.watermarked(LOGS)
            .groupBy("service", F.window("ts", ALERT_WINDOW, ALERT_SLIDE))
            .agg(F.count("*").alias("n_logs"), F.count_if(is_error()).alias("n_errors"))
            .filter(n_errors >= ALERT_MIN_ERRORS)
            .filter(n_errors * 100 >= n_logs * ALERT_MIN_ERROR_PCT)
            .select(
                "service", F.col("window.start").alias("window_start"), n_logs, n_errors
            )
        )
        return {"error_alerts": append_stream_to_table(self.table, alerts)}

    def read(self) -> DataFrame:
        return self.table.read_or_empty()
