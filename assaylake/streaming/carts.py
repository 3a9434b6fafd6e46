"""Streaming jobs that track each user's cart.

Both store state as table rows rather than as a single value per user. A crawler that adds items
but never purchases would otherwise make that value, and the task updating it, grow without bound.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assaylake.feeds import EVENTS
from assaylake.feeds.events import is_event_type
from assaylake.functions.times import floor_time
from assaylake.operators.joins import lookup_join
from assaylake.operators.ranking import last_per_key
from assaylake.plans.lake import Lake
from assaylake.session import cached
from assaylake.sources.keyed import KeyedTable
from assaylake.streaming.inbox import ARRIVAL_TOLERANCE, LandingZone
from assaylake.streaming.job import StreamJob

ABANDONMENT_TIMEOUT = timedelta(minutes=30)


def find_abandoned_additions(additions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return cart additions with no purchase by the same user in the next `ABANDONMENT_TIMEOUT`.

    With time bucketed into periods of that length, only two purchases matter: the last in the
    addition's own period and the first in the next. Each addition thus joins to at most one row.
    """
    ts, period = F.col("ts"), F.col("period")
    event_period = floor_time(ts, ABANDONMENT_TIMEOUT)
    purchase_bounds = (
        purchases.withColumn(
            "period",
            F.explode(F.array(event_period, event_period - ABANDONMENT_TIMEOUT)),
        )
        .groupBy("user_id", period)
        .agg(
            F.max(F.when(event_period == period, ts)).alias("last_in_period"),
            F.min(F.when(event_period > period, ts)).alias("first_in_next"),
        )
    )
    has_purchase = (F.col("last_in_period") >= ts) | (
        F.col("first_in_next") <= ts + ABANDONMENT_TIMEOUT
    )
    bucketed_additions = additions.withColumn("period", event_period)
    joined = lookup_join(
        bucketed_additions, purchase_bounds, ["user_id", "period"], "left"
    )
    return joined.filter(~has_purchase.eqNullSafe(True)).select(*additions.columns)


class AbandonedCarts(StreamJob):
    """Records a cart addition as abandoned once a matching purchase can no longer arrive.

    Pending events are stored in two alternating slots, so a retried micro-batch reads the state
    exactly as the previous batch wrote it.
    """

    def __init__(self, inbox: LandingZone, lake: Lake):
        super().__init__(inbox, lake)
        schema = "line_id bigint, user_id bigint, added_at timestamp"
        self.table = self.batch_table("gold", "abandoned_carts", schema)
        self.waiting = lake.table(
            "state", "waiting_cart_events", f"{EVENTS.silver_schema}, slot int", "slot"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "abandoned_carts": self.inbox.on_time(EVENTS).writeStream.foreachBatch(
                self.store
            )
        }

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write expired additions with no purchase, and save pending events for the next batch."""
        pending_events = self.waiting.read_or_empty().filter(
            F.col("slot") == (batch_id - 1) % 2
        )
        with cached(batch_df.unionByName(pending_events.drop("slot"))) as events:
            latest_arrival = events.agg(F.unix_micros(F.max("received_at"))).first()[0]
            as_of = F.timestamp_micros(F.lit(latest_arrival).cast("bigint"))
            is_expired = F.col("ts") + (ABANDONMENT_TIMEOUT + ARRIVAL_TOLERANCE) < as_of
            abandoned = find_abandoned_additions(
                events.filter(is_event_type("add_to_cart") & is_expired),
                events.filter(is_event_type("purchase")),
            )
            self.table.replace_partition(
                batch_id, abandoned.withColumnRenamed("ts", "added_at")
            )
            is_add_or_purchase = is_event_type("add_to_cart") | is_event_type(
                "purchase"
            )
            self.waiting.replace_partition(
                batch_id % 2, events.filter(is_add_or_purchase & ~is_expired)
            )

    def read(self) -> DataFrame:
        return self.table.read_or_empty().drop("batch_id")


class OpenCarts(StreamJob):
    """Tracks each user's last event, last purchase and items added since, in any arrival order.

    A late purchase can fall between any two cart changes, so changes after the last purchase are
    retained alongside the user's summary record; earlier ones can be safely discarded. A
    micro-batch writes these two row types only for the users it contains.
    """

    def __init__(self, inbox: LandingZone, lake: Lake):
        super().__init__(inbox, lake)
        schema = (
            "user_id bigint, ts timestamp, line_id bigint, event_type string, "
            "last_purchase timestamp, cart_items bigint, is_record boolean"
        )
        self.table = KeyedTable(
            lake.table("gold", "open_carts", schema), "user_id", _compact_cart_state
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        events = EVENTS.valid(self.inbox.raw(EVENTS))
        return {"open_carts": events.writeStream.foreachBatch(self.store)}

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Events are identified by `line_id`, so retries are idempotent."""
        state_cols = {
            "last_purchase": F.when(is_event_type("purchase"), F.col("ts")),
            "cart_items": F.lit(None),
            "is_record": F.lit(False),
        }
        with cached(batch_df):
            self.table.merge(batch_df.withColumns(state_cols))

    def read(self) -> DataFrame:
        summaries = self.table.read().filter("is_record")
        return summaries.select(
            "user_id",
            F.col("ts").alias("last_seen"),
            F.col("event_type").alias("last_event_type"),
            "last_purchase",
            "cart_items",
        )


def _cart_item_delta() -> Column:
    return F.when(is_event_type("add_to_cart"), 1).when(
        is_event_type("remove_from_cart"), -1
    )


def _compact_cart_state(rows: DataFrame) -> DataFrame:
    """Return one summary record per user, plus the cart changes since their last purchase."""
    latest_per_user = last_per_key(
        rows.drop("cart_items", "is_record"),
        keys=["user_id"],
        order=["ts", "line_id"],
        aggregates={"last_purchase": F.max("last_purchase")},
    )
    last_purchases = (
        rows.filter(F.col("last_purchase").isNotNull())
        .groupBy("user_id")
        .agg(F.max("last_purchase").alias("cleared_until"))
    )
    cart_changes = rows.filter(~F.col("is_record") & _cart_item_delta().isNotNull())
    open_changes = (
        lookup_join(cart_changes, last_purchases, ["user_id"], "left")
        .filter(F.coalesce(F.col("ts") > F.col("cleared_until"), F.lit(True)))
        .select("user_id", "ts", "line_id", "event_type")
        .distinct()
    )
    item_counts = open_changes.groupBy("user_id").agg(
        F.sum(_cart_item_delta()).alias("cart_items")
    )
    summaries = latest_per_user.join(item_counts, "user_id", "left").withColumns(
        {"cart_items": F.greatest("cart_items", F.lit(0)), "is_record": F.lit(True)}
    )
    return summaries.unionByName(
        open_changes.withColumn("is_record", F.lit(False)), allowMissingColumns=True
    )
