"""Streaming sources over the landing zone that receives the feed files."""

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.feeds import Feed
from assaylake.functions.times import format_interval
from assaylake.sources import filesystem
from assaylake.sources.tables import SCHEMAS

# Maximum difference between event time and arrival time for a row to count as on time.
ARRIVAL_TOLERANCE = timedelta(hours=1)
# The max event time may lead arrival time by one tolerance, and the next row may lag it by one.
WATERMARK_DELAY = 2 * ARRIVAL_TOLERANCE + timedelta(seconds=1)


def is_on_time() -> Column:
    """Check whether a valid event or log line arrived within `ARRIVAL_TOLERANCE` of its `ts`."""
    return F.col("ts").between(
        F.col("received_at") - ARRIVAL_TOLERANCE,
        F.col("received_at") + ARRIVAL_TOLERANCE,
    )


@dataclass(frozen=True)
class LandingZone:
    """Parquet deliveries under `<root>/<feed name>`, with the schema of the feed's raw table.

    Event-time jobs require each delivery to be received no earlier than the previous one. Rows
    within a delivery may be in any order. A row with a null `line_id` is a heartbeat.

    `max_bytes` splits a backlog into micro-batches of about that size, oldest files first. It only
    applies to `raw` streams, since splitting a delivery could leave rows behind the watermark.
    """

    spark: SparkSession
    root: str
    max_bytes: int | None = None

    def deliver(self, feed: Feed, df: DataFrame) -> None:
        """Add raw rows to a feed atomically by writing a hidden directory and renaming it."""
        feed_dir = f"{self.root}/{feed.name}"
        name = f"delivery-{uuid.uuid4().hex}"
        df.write.parquet(f"{feed_dir}/.{name}")
        filesystem.rename(self.spark, f"{feed_dir}/.{name}", f"{feed_dir}/{name}")

    def mark_complete(self, feed: Feed, until: datetime) -> None:
        """Signal that all rows received before `until` (timezone-aware) have been delivered.

        Event time only advances with new rows. This heartbeat advances it for a feed that is idle
        or has ended, so that the final windows and sessions close.
        """
        single_row_df = self.spark.range(1, numPartitions=1)
        self.deliver(feed, single_row_df.select(F.lit(until).alias("received_at")))

    def raw(self, feed: Feed) -> DataFrame:
        """Return a stream of the feed's raw rows, excluding heartbeats."""
        options = {"maxBytesPerTrigger": self.max_bytes} if self.max_bytes else {}
        return self._stream(feed, **options).filter(F.col("line_id").isNotNull())

    def on_time(self, feed: Feed) -> DataFrame:
        """Return a stream of valid, on-time rows, plus heartbeats with `received_at` as `ts`."""
        stream_df = self._stream(feed)
        heartbeats = stream_df.filter(F.col("line_id").isNull()).select("received_at")
        on_time_df = feed.valid(stream_df).filter(is_on_time())
        return on_time_df.unionByName(
            heartbeats.withColumn("ts", heartbeats.received_at),
            allowMissingColumns=True,
        )

    def watermarked(self, feed: Feed) -> DataFrame:
        """Return `on_time` with a watermark that drops no rows, regardless of batch boundaries."""
        return self.on_time(feed).withWatermark("ts", format_interval(WATERMARK_DELAY))

    def _stream(self, feed: Feed, **options: int) -> DataFrame:
        feed_dir = f"{self.root}/{feed.name}"
        filesystem.make_folder(self.spark, feed_dir)
        reader = self.spark.readStream.schema(SCHEMAS[feed.raw_table]).options(
            **options
        )
        return reader.parquet(feed_dir, recursiveFileLookup=True)
