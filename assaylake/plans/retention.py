"""Quarantine retention: purge old batches to limit storage while keeping their row counts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.feeds import Feed
from assaylake.functions.parsing import is_date, parse_date
from assaylake.plans.lake import Lake
from assaylake.scratch import materialize

RETENTION_DAYS = 30


class QuarantineRetention:
    """Expires a feed's quarantine batches. Only batches whose id is a date can expire."""

    def __init__(self, lake: Lake, feed: Feed):
        self.feed = feed
        self.quarantine = lake.quarantine(feed)
        self.summary = lake.table(
            "control",
            f"{feed.name}_reject_counts",
            "batch_id string, n_rejected bigint, expired boolean, run int",
        )

    def expire(self, today: date, retention_days: int = RETENTION_DAYS) -> list[str]:
        """Purge batches dated at least `retention_days` before `today` and return their ids.

        Row counts are appended to the summary before any row is deleted, so they survive a
        failure at any point.
        """
        recorded_counts = self._latest_counts()
        batch_id = F.col("batch_id")
        is_expired = is_date(batch_id) & (
            F.datediff(F.lit(today), parse_date(batch_id)) >= retention_days
        )
        counts = materialize(
            self._stored_counts("n_rejected").withColumn("expired", is_expired)
        )
        next_run = (
            F.coalesce(
                self.summary.read_or_empty().agg(F.max("run")).scalar(), F.lit(0)
            )
            + 1
        )
        self.summary.append(
            counts.join(recorded_counts, counts.columns, "left_anti").withColumn(
                "run", next_run
            )
        )
        expired_ids = self.quarantine.partitions_of(counts.filter("expired"))
        self.quarantine.empty_partitions(expired_ids)
        return sorted(expired_ids)

    def report(self) -> DataFrame:
        """Return the recorded `n_rejected` and current `n_stored` of each batch in the summary."""
        return (
            self._latest_counts()
            .join(self._stored_counts("n_stored"), "batch_id", "left")
            .fillna(0, "n_stored")
            .select(
                F.lit(self.feed.name).alias("feed"),
                "batch_id",
                "expired",
                "n_rejected",
                "n_stored",
            )
        )

    def _stored_counts(self, count_col: str) -> DataFrame:
        return (
            self.quarantine.read_or_empty()
            .groupBy("batch_id")
            .agg(F.count("*").alias(count_col))
        )

    def _latest_counts(self) -> DataFrame:
        latest_values = (
            F.max_by(name, "run").alias(name) for name in ("n_rejected", "expired")
        )
        return self.summary.read_or_empty().groupBy("batch_id").agg(*latest_values)
