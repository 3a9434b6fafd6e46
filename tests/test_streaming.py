"""Tests for streaming jobs with restarts, replayed micro-batches and late-arriving data."""

import json
from dataclasses import replace
from datetime import UTC, date
from pathlib import Path

import pytest

from assaylake.cli import main
from assaylake.feeds import EVENTS, LOGS, SALES
from assaylake.plans.silver import promote_clients
from assaylake.streaming.activity import EventCounts, UserSessions
from assaylake.streaming.carts import AbandonedCarts, OpenCarts
from assaylake.streaming.inbox import LandingZone
from assaylake.streaming.monitoring import ErrorAlerts, FeedHealth
from assaylake.streaming.sales import CountryRevenue, SalesCleaning, SalesDeduplication
from tests.comparing import (
    parse_timestamp,
    collect_rows,
    count_rows_written,
    collect_sorted_rows,
)

SALE_DATE = date(2026, 5, 1)


def make_sale(
    received_at: str, transaction: int | None = 1, price: str = "10", client: int = 1
) -> tuple:
    return (
        parse_timestamp(received_at),
        transaction,
        str(SALE_DATE),
        client,
        "Lamp",
        price,
        "1",
    )


def make_event(received_at: str, user_id: int, event_type: str, ts: str) -> tuple:
    payload = {
        "user_id": user_id,
        "event": event_type,
        "timestamp": str(parse_timestamp(ts)),
    }
    return parse_timestamp(received_at), json.dumps(payload)


def make_log(received_at: str, level: str, ts: str) -> tuple:
    return parse_timestamp(received_at), f"{parse_timestamp(ts)},{level},api"


@pytest.fixture
def inbox(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "inbox"))


@pytest.fixture
def run(inbox, lake, frame):
    """Run a job on batches of rows, with line IDs starting at 1, then mark the feed complete.

    After each batch, delete the latest checkpoint commit to simulate a crash between the last
    write and the commit, so that Spark replays that micro-batch on restart.
    """

    def run_job(job_cls, feed, *batches: list[tuple]):
        n_lines = 0
        for rows in batches:
            numbered_rows = [
                (line_id, *row) for line_id, row in enumerate(rows, start=n_lines + 1)
            ]
            n_lines += len(rows)
            inbox.deliver(feed, frame(feed.raw_table, numbered_rows))
            job_cls(inbox, lake).catch_up()
            for commits_dir in Path(lake.root).glob("checkpoints/*/commits"):
                last_batch_id = max(
                    int(file.name) for file in commits_dir.glob("[0-9]*")
                )
                (commits_dir / str(last_batch_id)).unlink()
                (commits_dir / f".{last_batch_id}.crc").unlink()
        inbox.mark_complete(feed, parse_timestamp("2027-01-01").replace(tzinfo=UTC))
        job = job_cls(inbox, lake)
        job.catch_up()
        return job

    return run_job


def test_each_sale_is_written_to_silver_or_quarantine_exactly_once(run):
    job = run(
        SalesCleaning,
        SALES,
        [make_sale("10:00"), make_sale("10:00", price="0")],
        [make_sale("11:00")],
    )
    assert collect_sorted_rows(job.read()) == [
        (1, "silver", SALE_DATE, 10, None),
        (2, "quarantine", None, None, "price_positive"),
        (3, "silver", SALE_DATE, 10, None),
    ]


def test_removes_duplicates_arriving_months_later(run):
    later = "2026-12-01"
    job = run(
        SalesDeduplication,
        SALES,
        [make_sale("10:00"), make_sale("10:00"), make_sale("10:00", transaction=None)],
        [
            make_sale(later, price="010.0"),
            make_sale(later, price="11"),
            make_sale(later, transaction=None),
        ],
    )
    deduplicated_df = job.read().select("transaction_id", "price")
    assert collect_sorted_rows(deduplicated_df) == [
        (None, 10),
        (None, 10),
        (1, 10),
        (1, 11),
    ]


def test_country_revenue_groups_late_sales_by_sale_date_and_keeps_null_country(
    run, lake, frame
):
    promote_clients(lake, frame("crm_clients", [(1, "Ann", None, None)]))
    job = run(
        CountryRevenue,
        SALES,
        [make_sale("10:00"), make_sale("10:00", client=9)],
        [make_sale("2026-12-01")],
    )
    assert collect_rows(job.read()) == [(SALE_DATE, None, 20, 2)]


def test_feed_health_counts_rows_from_lagging_feed(run, inbox, frame):
    inbox.deliver(
        LOGS, frame("log_feed", [(1, parse_timestamp("2026-12-01"), "garbled")])
    )
    job = run(FeedHealth, SALES, [make_sale("10:00")], [make_sale("10:59", price="0")])
    assert collect_sorted_rows(job.read()) == [
        ("logs", parse_timestamp("2026-12-01"), 0, 1, 0.0),
        ("sales", parse_timestamp("10:00"), 1, 1, 50.0),
    ]


def test_error_alerts_wait_for_final_window_counts(run):
    job = run(
        ErrorAlerts,
        LOGS,
        [make_log("10:00", "ERROR", "10:00")] * 5,
        [make_log("11:05", "INFO", "10:05")] * 15
        + [make_log("11:10", "INFO", "10:10")],
    )
    assert collect_sorted_rows(job.read()) == [
        ("api", parse_timestamp("09:50"), 5, 5),
        ("api", parse_timestamp("09:55"), 20, 5),
    ]


def test_hour_early_event_does_not_advance_watermark_past_hour_late_event(run):
    job = run(
        EventCounts,
        EVENTS,
        [
            make_event("10:00", 1, "view", "10:00"),
            make_event("11:09:59", 2, "click", "12:09:59"),
        ],
        [
            make_event("11:09:59", 1, "view", "10:09:59"),
            make_event("11:09:59", 3, "view", "10:09:58"),
        ],
    )
    assert collect_sorted_rows(job.read()) == [
        (parse_timestamp("10:00"), "view", 2, 1),
        (parse_timestamp("12:00"), "click", 1, 1),
    ]
    assert collect_rows(job.set_aside.read().select("line_id")) == [(4,)]


def test_late_event_merges_two_sessions(run):
    first_batch = [
        make_event("10:00", 1, "view", "10:00"),
        make_event("11:00", 1, "purchase", "11:00"),
        make_event("11:30", 1, "view", "11:30:00.000001"),
        make_event("11:30", 2, "view", "12:30"),
    ]
    job = run(
        UserSessions, EVENTS, first_batch, [make_event("11:30", 1, "click", "10:30")]
    )
    assert collect_sorted_rows(job.read()) == [
        (1, parse_timestamp("10:00"), parse_timestamp("11:00"), 3, 1),
        (
            1,
            parse_timestamp("11:30:00.000001"),
            parse_timestamp("11:30:00.000001"),
            1,
            0,
        ),
        (2, parse_timestamp("12:30"), parse_timestamp("12:30"), 1, 0),
    ]


def test_purchase_clears_cart_addition_regardless_of_arrival_order(run):
    first_batch = [
        make_event("10:00", 1, "add_to_cart", "10:00"),
        make_event("10:00", 2, "add_to_cart", "10:00"),
        make_event("11:30", 3, "purchase", "10:30"),
    ]
    second_batch = [
        make_event("11:30", 1, "purchase", "10:30"),
        make_event("11:30", 2, "purchase", "10:30:00.000001"),
        make_event("11:30", 3, "add_to_cart", "10:30"),
        make_event("11:30", 3, "add_to_cart", "10:31"),
    ]
    job = run(AbandonedCarts, EVENTS, first_batch, second_batch)
    assert collect_sorted_rows(job.read()) == [
        (2, 2, parse_timestamp("10:00")),
        (7, 3, parse_timestamp("10:31")),
    ]


def test_late_purchase_clears_only_cart_additions_up_to_its_event_time(run):
    event_times = ["10:00", "10:05", "10:10", "10:10"]
    cart_additions = [make_event("12:00", 1, "add_to_cart", ts) for ts in event_times]
    late_events = [
        make_event("2026-07-01", 1, "purchase", "10:05"),
        make_event("2026-07-01", 1, "view", "10:10"),
        make_event("2026-07-01", 2, "remove_from_cart", "09:00"),
    ]
    assert collect_sorted_rows(
        run(OpenCarts, EVENTS, cart_additions, late_events).read()
    ) == [
        (1, parse_timestamp("10:10"), "view", parse_timestamp("10:05"), 2),
        (2, parse_timestamp("09:00"), "remove_from_cart", None, 0),
    ]


def test_cli_stream_command_runs_job(inbox, lake, frame):
    inbox.deliver(SALES, frame("sales_feed", [(1, *make_sale("10:00"))]))
    main(["stream", "silver_sales", "--inbox", inbox.root, "--lake", lake.root])
    assert SalesCleaning(inbox, lake).read().count() == 1


def test_open_carts_writes_only_users_in_batch(spark, inbox, lake):
    def make_view_events(step: int, hour: int):
        return spark.range(0, 100_000, step).selectExpr(
            "id AS user_id",
            "id AS line_id",
            f"timestamp_seconds({hour} * 3600) AS ts",
            "'view' AS event_type",
        )

    job = OpenCarts(inbox, lake)
    job.store(make_view_events(1, hour=1), 0)
    assert (
        count_rows_written(
            lake.root, lambda: job.store(make_view_events(1000, hour=2), 1)
        )
        == 100
    )
    assert [
        n for _, n in collect_sorted_rows(job.read().groupBy("last_seen").count())
    ] == [99_900, 100]


def test_deduplication_prunes_day_partitions_not_in_batch(
    inbox, lake, frame, as_if_large
):
    def store_batch(batch_id: int, *days: str) -> None:
        raw_rows = [
            (n, parse_timestamp("10:00"), 1, day, 1, "Lamp", "10", "1")
            for n, day in enumerate(days)
        ]
        job.store(SALES.valid(frame("sales_feed", raw_rows)), batch_id)

    job = SalesDeduplication(inbox, lake)
    store_batch(0, "2026-05-01", "2026-05-02")
    for file in Path(job.table.path).glob("day=2026-05-01/*.parquet"):
        file.write_text("deliberately corrupted, so that opening it would fail")
    assert (
        count_rows_written(
            job.table.path, lambda: store_batch(1, "2026-05-02", "2026-05-03")
        )
        == 1
    )


def test_max_bytes_splits_backlog_into_micro_batches(inbox, lake, frame):
    for line_id in (1, 2, 3):
        inbox.deliver(
            SALES, frame("sales_feed", [(line_id, *make_sale("10:00"))]).coalesce(1)
        )
    job = SalesCleaning(replace(inbox, max_bytes=1), lake)
    job.catch_up()
    assert collect_sorted_rows(job.silver.read().select("line_id", "batch_id")) == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]
