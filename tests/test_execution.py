"""Tests for query execution: physical plans and storage of intermediate results."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from assaylake.catalog import QUERIES
from assaylake.feeds import EVENTS, LOGS, SALES, Feed
from assaylake.feeds.clients import read_clients
from assaylake.plans import gold
from assaylake.reports import queries
from assaylake.reports.duplicates import duplicate_clients
from assaylake.scratch import CHECKPOINT_SETTING, materialize, scratch_root
from assaylake.session import run_concurrently
from assaylake.sources.filesystem import make_temporary_folder


def executed_plan(df: DataFrame) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("== Initial Plan ==")[0] or plan


@pytest.mark.parametrize(
    "feed, calls",
    [
        (SALES, {"try_cast(": 3}),
        (EVENTS, {"try_cast(": 2, "from_json(": 1}),
        (LOGS, {"try_cast(": 1, "split(": 1}),
    ],
    ids=["sales", "events", "logs"],
)
def test_validation_parses_each_value_once_without_a_shuffle(
    spark, small_dir, feed, calls
):
    raw_df = feed.read(spark, small_dir)
    for transform in (feed.valid, feed.rejected, feed.judged):
        plan = executed_plan(transform(raw_df))
        assert {call: plan.count(call) for call in calls} == calls
        assert not re.search("Exchange|Python", plan)


def test_very_long_names_match_at_edit_distance_one(frame):
    name = "".join(map(str, range(50_000)))[:200_000]
    names = [name, name[:99_999] + name[100_000:], f"xx{name[2:]}"]
    clients = frame(
        "crm_clients", [(n, text, "X", None) for n, text in enumerate(names)]
    )
    assert sorted(map(tuple, duplicate_clients(clients).collect())) == [
        (0, 0, 2),
        (1, 0, 2),
    ]


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = executed_plan(gold.daily_sales(SALES.read_valid(spark, small_dir)))
    scan = plan[plan.index("FileScan") :]
    assert "IsNotNull(client_id)" in scan
    assert not re.search("line_id|received_at|transaction_id", scan)


def test_sales_are_aggregated_per_client_before_the_join(spark, small_dir, as_if_large):
    sales = SALES.read_valid(spark, small_dir)
    clients = read_clients(spark, small_dir)
    plan = executed_plan(gold.revenue_by_country(sales, clients))
    assert plan.index("Join") < plan.index("HashAggregate(keys=[client_id")


@pytest.mark.parametrize("query", [queries.latest_events, queries.quarantine_sample])
def test_top_n_avoids_global_sort(spark, small_dir, query):
    plan = executed_plan(query(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query", [queries.service_silences, queries.top_products_by_country]
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", executed_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        *[
            "country_share",
            "top_products_by_country",
            "client_revenue_concentration",
            "client_rfm",
        ],
        *["dedup_sales", "arrival_lag", "purchase_funnel", "purchase_chance_by_event"],
        *["events_during_incidents", "service_silences", "daily_sales_forecast"],
    ],
)
def test_report_with_branching_plan_validates_each_row_once(
    spark, small_dir, monkeypatch, name
):
    rows_processed = spark.sparkContext.accumulator(0)
    row_counts = []
    read_valid = Feed.read_valid

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    def read_and_count(feed, *args):
        valid_df = read_valid(feed, *args)
        row_counts.append(valid_df.count())
        return valid_df.mapInArrow(count_rows, valid_df.schema)

    monkeypatch.setattr(Feed, "read_valid", read_and_count)
    QUERIES[name](spark, small_dir).collect()
    assert rows_processed.value == sum(row_counts) > 0


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_make_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        make_temporary_folder(spark, str(tmp_path))


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
