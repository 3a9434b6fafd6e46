"""Batch-level quality gate: a high failure rate makes a batch's valid rows suspect too."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.feeds import Feed
from assaylake.feeds.feed import batch_date, with_metadata_columns
from assaylake.functions.figures import percent
from assaylake.operators.joins import union_all
from assaylake.plans.lake import Lake
from assaylake.plans.silver import batch_ids_to_df
from assaylake.scratch import materialize
from assaylake.session import run_concurrently
from assaylake.sources import filesystem
from assaylake.sources.parquet import ParquetTable

MIN_HEALTH_PCT = 80

VERDICT_SCHEMA = (
    "feed string, n_total bigint, n_valid bigint, health_pct double, "
    "verdict string, worst_rule string"
)


def evaluate_batch_quality(
    feed: Feed, raw_df: DataFrame, min_health_pct: int = MIN_HEALTH_PCT
) -> DataFrame:
    """Return each daily batch's valid-row percentage, pass/hold verdict and most violated rule."""
    failed_rules = F.col("failed_rules")
    rule_sort_keys = [
        F.struct(
            -F.count_if(F.find_in_set(F.lit(rule.name), failed_rules) > 0),
            F.lit(rule.name),
        )
        for rule in feed.rules()
    ]
    n_total = F.count("*")
    n_valid = F.count_if("is_valid")
    meets_threshold = n_valid * 100 >= n_total * min_health_pct
    return (
        feed.judged(raw_df)
        .groupBy("feed", batch_date())
        .agg(
            n_total.alias("n_total"),
            n_valid.alias("n_valid"),
            percent(n_valid, n_total).alias("health_pct"),
            F.when(meets_threshold, "pass").otherwise("hold").alias("verdict"),
            F.when(
                n_valid < n_total, F.array_min(F.array(*rule_sort_keys))["col2"]
            ).alias("worst_rule"),
        )
    )


class QualityGate:
    """Loads a feed's passing batches into silver and holds all raw rows of the rest for review.

    Its tables, including the feed's silver table, are partitioned by batch, so a delivery or
    release writes only its own partitions. Verdicts are written last; retry any call that fails.
    """

    def __init__(self, lake: Lake, feed: Feed):
        def define_batch_table(zone: str, name: str, schema: str) -> ParquetTable:
            return lake.table(zone, name, f"{schema}, batch_date date", "batch_date")

        self.lake = lake
        self.feed = feed
        self.verdicts = define_batch_table(
            "control", f"{feed.name}_verdicts", VERDICT_SCHEMA
        )
        self.held = define_batch_table("held", feed.name, feed.raw_schema)
        self.silver = define_batch_table("silver", feed.name, lake.silver(feed).schema)

    def admit(self, raw_df: DataFrame, min_health_pct: int = MIN_HEALTH_PCT) -> None:
        """Publish or hold each batch in `raw_df`. Redelivered ones are replaced and re-evaluated."""
        if filesystem.exists(self.lake.spark, f"{self.silver.path}/{{part-,month=}}*"):
            raise ValueError(f"{self.silver.path} was not built batch by batch")
        verdicts = materialize(
            evaluate_batch_quality(self.feed, raw_df, min_health_pct)
        )
        # At most one row per day, so this is safe to collect to the driver.
        verdict_by_day = dict(verdicts.select("batch_date", "verdict").collect())
        dated_df = with_metadata_columns(raw_df).withColumn("batch_date", batch_date())
        is_held = F.col("batch_date").isin(
            [day for day in verdict_by_day if verdict_by_day[day] == "hold"]
        )
        run_concurrently(
            self.lake.spark,
            [
                partial(
                    self.held.replace_partitions,
                    dated_df.filter(is_held),
                    covering=verdict_by_day,
                ),
                partial(self._publish, dated_df.filter(~is_held), list(verdict_by_day)),
            ],
        )
        self.verdicts.replace_partitions(verdicts)

    def release(self, day: date) -> None:
        """Publish a held batch as if it had passed. This operation is idempotent."""
        self.verdicts.finish_rewrite()
        verdict_df = self.verdicts.read_partitions([day])
        stored_verdicts = [row.verdict for row in verdict_df.collect()]
        if stored_verdicts == ["hold"]:
            self._publish(self.held.read_partitions([day]), [day])
            self.verdicts.rewrite_partitions(
                verdict_df.withColumn("verdict", F.lit("released"))
            )
        elif stored_verdicts != ["released"]:
            raise ValueError(f"the gate holds no {self.feed.name} batch of {day}")
        if not self.held.read_partitions([day]).isEmpty():
            self.held.empty_partitions([day])

    def report(self) -> DataFrame:
        """Return each batch's stored verdict with its published, quarantined and held row counts."""
        verdicts = self.verdicts.read_or_empty()
        rejected_df = self.lake.quarantine(self.feed).read_or_empty()
        zones = {
            "n_published": self.silver.read_or_empty(),
            "n_quarantined": rejected_df.withColumn(
                "batch_date", F.col("batch_id").try_cast("date")
            ),
            "n_held": self.held.read_or_empty(),
        }
        counts = (
            union_all(
                zones[zone].select("batch_date", F.lit(zone).alias("zone"))
                for zone in zones
            )
            .groupBy("batch_date")
            .agg(*(F.count_if(F.col("zone") == zone).alias(zone) for zone in zones))
        )
        report_df = verdicts.join(counts, "batch_date", "left").fillna(0, list(zones))
        return report_df.select(
            "feed", *(name for name in report_df.columns if name != "feed")
        )

    def _publish(self, raw_df: DataFrame, days: list[date]) -> None:
        valid_df = self.feed.valid(raw_df, keep=["source_file", "batch_date"])
        rejected_df = self.feed.rejected(raw_df).withColumn("batch_id", batch_date())
        batch_ids = batch_ids_to_df(self.lake.spark, days)
        run_concurrently(
            self.lake.spark,
            [
                partial(self.silver.replace_partitions, valid_df, covering=days),
                partial(
                    self.lake.quarantine(self.feed).replace_partitions,
                    rejected_df,
                    covering=days,
                ),
                partial(self.lake.current_batches(self.feed).append, batch_ids),
            ],
        )
