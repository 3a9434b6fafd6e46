"""Streaming jobs that aggregate site activity by event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assaylake.feeds import EVENTS
from assaylake.feeds.events import is_event_type
from assaylake.functions.times import format_interval
from assaylake.plans.lake import Lake
from assaylake.reports.site import SESSION_GAP
from assaylake.streaming.inbox import LandingZone, is_on_time
from assaylake.streaming.job import StreamJob, append_stream_to_table

COUNT_WINDOW = "10 minutes"


class EventCounts(StreamJob):
    """Writes event counts and exact distinct user counts per event type and window.

    Late events are written to a separate table. Users are counted with two chained aggregations,
    so no state row holds a window's full set of users.
    """

    def __init__(self, inbox: LandingZone, lake: Lake):
        super().__init__(inbox, lake)
        schema = (
            "window_start timestamp, event_type string, n_events bigint, n_users bigint"
        )
        self.table = lake.table("gold", "event_counts", schema)
        self.set_aside = lake.table("held", "untimely_events", EVENTS.silver_schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        counts = (
            self.inbox.watermarked(EVENTS)
            .groupBy(F.window("ts", COUNT_WINDOW), "event_type", "user_id")
            .agg(F.count("line_id").alias("n_events"))
            .groupBy("window", "event_type")
            .agg(
                F.sum("n_events").alias("n_events"), F.count("user_id").alias("n_users")
            )
            .filter(F.col("n_events") > 0)
            .select(F.col("window.start").alias("window_start"), "*")
            .drop("window")
        )
        quarantined_events = EVENTS.valid(self.inbox.raw(EVENTS)).filter(~is_on_time())
        return {
            "event_counts": append_stream_to_table(self.table, counts),
            "untimely_events": append_stream_to_table(
                self.set_aside, quarantined_events
            ),
        }

    def read(self) -> DataFrame:
        return self.table.read_or_empty()


class UserSessions(StreamJob):
    """Writes each session once no late event can extend it or merge it with another."""

    # Merging sessions before the shuffle reduces a crawler's events to a few rows per task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(self, inbox: LandingZone, lake: Lake):
        super().__init__(inbox, lake)
        schema = (
            "user_id bigint, session_start timestamp, session_end timestamp, "
            "n_events bigint, n_purchases bigint"
        )
        self.table = lake.table("gold", "user_sessions", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        sessions = (
            self.inbox.watermarked(EVENTS)
            .groupBy("user_id", F.session_window("ts", format_interval(SESSION_GAP)))
            .agg(
                F.min("ts").alias("session_start"),
                F.max("ts").alias("session_end"),
                F.count("line_id").alias("n_events"),
                F.count_if(is_event_type("purchase")).alias("n_purchases"),
            )
            .filter(F.col("n_events") > 0)
            .drop("session_window")
        )
        return {"user_sessions": append_stream_to_table(self.table, sessions)}

    def read(self) -> DataFrame:
        return self.table.read_or_empty()
