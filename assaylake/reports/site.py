"""Clickstream reports: sessions, funnels, active users and event transitions.

A single crawler can heavily skew the events, so no window here sorts all of a user's raw events.
They are first pre-aggregated into time periods or split into range buckets.
"""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.feeds.events import is_event_type
from assaylake.functions.figures import percent, sum_if
from assaylake.functions.times import floor_time
from assaylake.operators.windows import BucketedWindow, with_range_buckets

SESSION_GAP = timedelta(minutes=30)
ROLLING_DAYS = (7, 28)


def user_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session, where inactivity longer than `gap` ends a session."""
    periods = events.groupBy("user_id", floor_time(F.col("ts"), gap)).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_events"),
        F.count_if(is_event_type("purchase")).alias("n_purchases"),
    )
    return (
        _assign_session_numbers(periods, gap)
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_purchases").alias("n_purchases"),
        )
        .drop("session")
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count sessions reaching the view, add-to-cart and purchase stages, by session start date.

    A session converts if its first add-to-cart at or after its first view is no later than its last
    purchase. That add-to-cart is either in the same minute as the view or the first in a later
    minute, so two add-to-cart timestamps per user and minute are enough to find it.
    """
    ts = F.col("ts")

    def event_ts(event_type: str) -> Column:
        return F.when(is_event_type(event_type), ts)

    per_minute = (
        events.select("user_id", "event_type", ts)
        .distinct()
        .withColumn("minute", floor_time(ts, timedelta(minutes=1)))
        .withColumn(
            "view",
            F.min(event_ts("view")).over(Window.partitionBy("user_id", "minute")),
        )
        .groupBy("user_id", "minute")
        .agg(
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            F.min("view").alias("view"),
            F.min(event_ts("add_to_cart")).alias("add"),
            F.min(F.when(ts >= F.col("view"), event_ts("add_to_cart"))).alias(
                "add_after_view"
            ),
            F.max(event_ts("purchase")).alias("purchase"),
        )
    )
    first_view = F.min("view").over(Window.partitionBy("user_id", "session"))
    cart_ts = F.when(F.col("add") >= first_view, F.col("add")).otherwise(
        F.col("add_after_view")
    )
    n_purchased = F.count_if(F.col("purchase") >= F.col("carted"))
    return (
        _assign_session_numbers(per_minute, SESSION_GAP)
        .withColumn("carted", cart_ts)
        .groupBy("user_id", "session")
        .agg(
            F.to_date(F.min("first_ts")).alias("day"),
            F.min("view").alias("view"),
            F.min("carted").alias("carted"),
            F.max("purchase").alias("purchase"),
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("n_sessions"),
            F.count("view").alias("n_viewed"),
            F.count("carted").alias("n_carted"),
            n_purchased.alias("n_purchased"),
            percent(n_purchased, F.count("view")).alias("conversion_pct"),
        )
    )


def active_users(events: DataFrame, spans: Sequence[int] = ROLLING_DAYS) -> DataFrame:
    """Return exact daily, new and rolling user counts, with `spans` as window lengths in days.

    Each active day opens an interval that lasts until the span ends or the user is next active.
    Rolling counts are then running sums of interval starts minus interval ends by date, which
    avoids exploding each row once per day of the span.
    """
    day = F.col("day")
    by_user = Window.partitionBy("user_id").orderBy(day)
    intervals = (
        events.select("user_id", F.to_date("ts").alias("day"))
        .distinct()
        .select(
            day,
            F.lag(day).over(by_user).isNull().alias("is_new"),
            F.least(
                F.datediff(F.lead(day).over(by_user), day), F.lit(max(spans))
            ).alias("stay"),
        )
        .groupBy(day, "is_new", "stay")
        .count()
    )
    # Span 0 marks the interval start. Every other span marks the end for its own rolling count.
    is_start = F.col("span") == 0
    rolling_spans = {f"n_users_{span}d": span for span in spans}
    return (
        intervals.withColumn("span", F.explode(F.lit([0, *spans])))
        .groupBy(F.date_add(day, F.least("span", "stay")).alias("day"))
        .agg(
            sum_if(is_start, "count").alias("n_users"),
            sum_if(is_start & F.col("is_new"), "count").alias("n_new"),
            *(
                (
                    sum_if(is_start, "count") - sum_if(F.col("span") == span, "count")
                ).alias(name)
                for name, span in rolling_spans.items()
            ),
        )
        .withColumns(
            {name: F.sum(name).over(Window.orderBy(day)) for name in rolling_spans}
        )
        .filter(F.col("n_users") > 0)
    )


def event_transitions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count transitions from `event_type` to `successor`, which is null at the end of a session."""
    order = ["user_id", "ts", "line_id"]
    bucketed = with_range_buckets(events.select(*order, "event_type"), order, "slice")
    with_next_event = BucketedWindow(
        ["user_id"], ["ts", "line_id"], F.col("slice")
    ).add(bucketed, lead={"next_ts": F.col("ts"), "next_type": F.col("event_type")})
    successor = F.when(F.col("next_ts") <= F.col("ts") + gap, F.col("next_type"))
    return with_next_event.groupBy("event_type", successor.alias("successor")).count()


def purchase_probabilities(transitions: DataFrame) -> DataFrame:
    """Return each event type's probability of leading to a purchase before the session ends.

    The output of `event_transitions` is modeled as an absorbing Markov chain. Validation allows
    five event types, so `transitions` has at most 30 rows and the chain is solved on the driver.
    """
    counts = {
        (row.event_type, row.successor): row["count"]
        for row in transitions.filter(~is_event_type("purchase")).collect()
    }
    types = sorted({event_type for event_type, _ in counts})
    targets = [*types, "purchase", None]
    matrix = np.array(
        [[counts.get((a, b), 0) for b in targets] for a in types], dtype=np.int64
    )
    matrix = matrix.reshape(len(types), len(targets))
    n_events = matrix.sum(axis=1)
    p_transient = matrix[:, : len(types)] / n_events[:, None]
    p_direct = matrix[:, -2] / n_events
    identity = np.eye(len(types))
    can_reach = (
        np.linalg.matrix_power(identity + p_transient, len(types)) @ p_direct > 0
    )
    p_purchase = (
        np.clip(np.linalg.solve(identity - p_transient, p_direct), p_direct, 1)
        * can_reach
    )
    return transitions.sparkSession.createDataFrame(
        list(
            zip(
                types,
                n_events.tolist(),
                p_direct.tolist(),
                p_purchase.tolist(),
                strict=True,
            )
        ),
        "event_type string, n_events bigint, next_purchase double, purchase_chance double",
    )


def _assign_session_numbers(periods: DataFrame, gap: timedelta) -> DataFrame:
    """Number each user's sessions. No period (`first_ts` to `last_ts`) may be longer than `gap`."""
    by_user = Window.partitionBy("user_id").orderBy("first_ts")
    is_new_session = F.col("first_ts") > F.lag("last_ts").over(by_user) + gap
    return periods.withColumn("session", F.count_if(is_new_session).over(by_user))
