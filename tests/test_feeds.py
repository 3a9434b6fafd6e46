"""Tests for validation rules, defect injection and the three feeds. Invalid rows are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from assaylake.feeds import EVENTS, FEEDS, LOGS, SALES
from assaylake.feeds.sales import DEFECT_SPECS
from assaylake.operators import rules
from assaylake.operators.defects import DefectSpec, inject_defects
from assaylake.sources.files import read_lines
from tests.comparing import parse_timestamp, collect_rows, collect_sorted_rows

RAW_SALES_SCHEMA = ", ".join(f"{name} string" for name in SALES.text_columns)


def collect_failed_rules(feed, raw_df) -> list[str]:
    return [
        failed for (failed,) in collect_rows(feed.judged(raw_df).select("failed_rules"))
    ]


def test_null_rule_result_rejects_row_instead_of_dropping_it(frame):
    df = frame("n int, kind string", [(1, "a"), (None, "a"), (1, None), (0, "B")])
    checks = [
        rules.positive("n_positive", F.col("n")),
        rules.in_set("known", F.col("kind"), "ab"),
    ]
    valid_df, rejected_df = rules.split_valid(df, checks)
    assert collect_rows(valid_df) == [(1, "a")]
    assert collect_rows(rules.tag_rejects(rejected_df, checks, "bad")) == [
        (None, "a", "bad", "n_positive"),
        (1, None, "bad", "known"),
        (0, "B", "bad", "n_positive,known"),
    ]


def test_sales_rules(frame):
    cases = {
        "1,2025-01-05,3,Lamp,40,2": "",
        "x,2025-1-5,999, ,40,+02": "",
        "2,2025-01-05,3,Lamp,0.004,2": "price_positive",
        "3,2025-01-05,3,Lamp,40,2.0": "quantity_positive",
        "4,2025-01-05,3,,-1,2": "price_positive,product_non_empty",
        "5,2025-01-05,guest,Lamp,40,2": "client_present",
        "6,12:30:00,3,Lamp,40,2": "date_parses",
    }
    raw_df = frame(RAW_SALES_SCHEMA, [tuple(line.split(",")) for line in cases])
    assert collect_failed_rules(SALES, raw_df) == list(cases.values())


def test_max_total_keeps_full_precision(frame):
    price = Decimal("9999999999999999.99")
    quantity = 2**31 - 1
    raw_df = frame(
        RAW_SALES_SCHEMA, [("x", "2025-1-5", " 3", "Lamp", str(price), str(quantity))]
    )
    assert collect_rows(SALES.valid(raw_df).select(*SALES.value_types)) == [
        (None, date(2025, 1, 5), 3, "Lamp", price, quantity, price * quantity)
    ]


def test_event_rules(frame):
    all_rules = "user_present,type_known,ts_parses"
    cases = {
        '{"timestamp":"2026-06-01T12:00:00+02:00","event":"\\u0076iew","user_id":"7","x":[]}': "",
        '{"user_id":12.5,"event":"view","timestamp":"2026"}': "user_present",
        '{"user_id":1,"event":"VIEW","timestamp":"2026"}': "type_known",
        '{"user_id":1,"timestamp":"2026"}': "type_known",
        '{"user_id":1,"event":"view","timestamp":1780805705198}': "ts_parses",
        '{"user_id":1,"event":"view","timestamp":"2026"': all_rules,
        '{"user_id":1,"event":"view","timestamp":"2026","x":NaN}': all_rules,
        "": all_rules,
    }
    raw_df = frame("line string", [(line,) for line in cases])
    assert collect_failed_rules(EVENTS, raw_df) == list(cases.values())
    assert collect_rows(EVENTS.valid(raw_df).select(*EVENTS.value_types)) == [
        (7, "view", parse_timestamp("10:00"))
    ]


def test_truncated_event_parses_to_null_fields(frame):
    line = (
        '{"user_id": 1, "event": "view", "timestamp": "2026", "more": {"a": [1, "b"]}}'
    )
    raw_df = frame("line string", [(line[:end],) for end in range(len(line))])
    fields_df = EVENTS.rejected(raw_df).select("user_id", "event_type", "ts")
    assert collect_rows(fields_df) == [(None, None, None)] * len(line)


def test_rejected_event_preserves_numeric_literals(frame):
    lines = [
        '{"x": {"user_id": 1}, "user_id": 12.50, "event": "say \\"1.0\\"", "timestamp": 1.78e12}',
        '{"user_id": -0, "event": "1.0", "timestamp": 1e999}',
    ]
    rejected_df = EVENTS.rejected(frame("line string", [(line,) for line in lines]))
    assert collect_rows(rejected_df.select("user_id", "event_type", "ts")) == [
        ("12.50", 'say "1.0"', "1.78e12"),
        ("-0", "1.0", "1e999"),
    ]


def test_log_rules(frame):
    cases = {
        "2025-01-05 10:00:00,TRACE,api": "",
        "2025-01-05 10:00:00,,": "",
        "2025-01-05 10:00:00,INFO,api,": "three_fields",
        "later,INFO,api": "ts_parses",
        "": "three_fields,ts_parses",
    }
    raw_df = frame("line string", [(line,) for line in cases])
    assert collect_failed_rules(LOGS, raw_df) == list(cases.values())
    assert collect_rows(LOGS.rejected(raw_df).select(*LOGS.text_columns))[-1] == (
        "",
        None,
        None,
        "",
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_valid_and_rejected_rows_match_schemas_and_reconcile_with_input(
    spark, odd_dir, feed
):
    raw_df = feed.read(spark, odd_dir)
    valid_df = feed.valid(raw_df)
    rejected_df = feed.rejected(raw_df)
    assert ", ".join(map(" ".join, valid_df.dtypes)) == feed.silver_schema
    assert ", ".join(map(" ".join, rejected_df.dtypes)) == feed.quarantine_schema
    combined_df = valid_df.select("line_id").union(rejected_df.select("line_id"))
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        raw_df.select("line_id")
    )


def test_sales_rules_reject_all_injected_defects(spark, small_dir):
    raw_df = SALES.read(spark, small_dir)
    corrupted_df = inject_defects(raw_df, "line_id", DEFECT_SPECS).filter(
        F.col("defect").isNotNull()
    )
    assert corrupted_df.count() == raw_df.count() // 10
    assert SALES.valid(corrupted_df).isEmpty()


@pytest.mark.parametrize(
    "feed, band",
    [
        (EVENTS, DefectSpec("user_id", None, percent=3)),
        (EVENTS, DefectSpec("event_type", "unlisted", percent=3)),
        (LOGS, DefectSpec("service", "one,too many", percent=5)),
    ],
)
def test_defects_in_exported_events_and_logs_are_rejected(
    spark, small_dir, tmp_path, feed, band
):
    corrupted_df = inject_defects(feed.read_valid(spark, small_dir), "line_id", [band])
    feed.export(corrupted_df, str(tmp_path / "drill"))
    rejected_df = feed.rejected(read_lines(spark, str(tmp_path / "drill")))
    assert (
        rejected_df.count()
        == corrupted_df.filter(F.col("defect").isNotNull()).count()
        > 0
    )


def test_defect_specs_can_share_a_column_but_cannot_exceed_100_percent(spark):
    df = spark.range(-100, 100).withColumn("n", F.lit(5))
    corrupted_df = inject_defects(
        df, "id", [DefectSpec("n", 0, percent=1), DefectSpec("n", None, percent=3)]
    )
    assert collect_sorted_rows(corrupted_df.groupBy("n").count()) == [
        (None, 6),
        (0, 2),
        (5, 192),
    ]
    with pytest.raises(ValueError, match="100 percent"):
        inject_defects(df, "id", [DefectSpec("n", 0, percent=101)])


def test_rejected_event_values_preserve_raw_json_text(frame):
    cases = {
        '{"user_id":[1e3,1.50]}': "[1e3,1.50]",
        '{"user_id":"12.50","x":{"user_id":12.5}}': "12.50",
        '{"x": {"user_id": 1.0, "y": "\\",}"}, "user_id" : 1.00 , "z": [{"user_id": 1e0}]}': "1.00",
        '{"user_id": {"a": -0, "b": "}"}}': '{"a": -0, "b": "}"}',
        '{"user_id": "[1e3]"}': "[1e3]",
        '{"user_id": 1e999}': "1e999",
    }
    rejected_df = EVENTS.rejected(frame("line string", [(line,) for line in cases]))
    assert dict(collect_rows(rejected_df.select("raw_line", "user_id"))) == cases
