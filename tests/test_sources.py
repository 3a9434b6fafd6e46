"""Tests for readers, writers and schema inference."""

import re
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from assaylake.feeds import EVENTS, LOGS
from assaylake.sources import queries
from assaylake.sources.files import read_csv, read_jsonl, read_lines
from tests.comparing import parse_timestamp, in_order, collect_rows, collect_sorted_rows


def test_read_lines_handles_mixed_line_endings_and_strips_only_leading_bom(
    spark, tmp_path
):
    (tmp_path / "a.txt").write_bytes("\ufeff a \r\n\rb\n\ufeffc".encode())
    lines_df = read_lines(spark, str(tmp_path)).orderBy("line_id").select("line")
    assert collect_rows(lines_df) == [(" a ",), ("",), ("b",), ("\ufeffc",)]


def narrowest_type(values: list[str]) -> str:
    def is_datetime(text: str, *formats: str) -> bool:
        for time_format in formats:
            try:
                return bool(datetime.strptime(text, time_format))
            except ValueError:
                continue
        return False

    type_checks = {
        "int": lambda v: re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31,
        "bigint": lambda v: re.fullmatch(r"[+-]?[0-9]+", v)
        and -(2**63) <= int(v) < 2**63,
        "double": lambda v: re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v
        ),
        "date": lambda v: is_datetime(v, "%Y-%m-%d"),
        "timestamp": lambda v: is_datetime(
            v, "%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"
        ),
    }
    matching_types = (
        name
        for name, check in type_checks.items()
        if all(check(v.strip()) for v in values)
    )
    return next(matching_types, "string") if values else "string"


def test_read_csv_infers_schema_unless_provided(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,text\n1,"a ""b"""\n2\n')
    assert collect_rows(read_csv(spark, str(tmp_path))) == [(1, 'a "b"'), (2, None)]
    assert collect_rows(read_csv(spark, str(tmp_path), "n string, text string"))[1] == (
        "2",
        None,
    )


def test_read_jsonl_returns_one_row_per_line(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"n": 1}\n{"n": \n\n[{"n": 2}, {"n": 3}]\n{}\n')
    expected = [(1, False), (None, True), (None, True), (None, True), (None, False)]
    assert collect_rows(read_jsonl(spark, str(tmp_path))) == expected
    assert collect_rows(read_jsonl(spark, str(tmp_path), "n int")) == expected


@pytest.mark.parametrize(
    "feed, values",
    [
        (EVENTS, (-(2**63), "view", parse_timestamp("10:00"))),
        (LOGS, (parse_timestamp("10:00"), "", ' "api" ')),
    ],
    ids=["events", "logs"],
)
def test_export_overwrites_previous_output_and_round_trips(
    spark, frame, tmp_path, feed, values
):
    df = frame(feed.silver_schema, [(1, None, *values)] * 2)
    output_dir = str(tmp_path / "out")
    feed.export(df, output_dir)
    feed.export(df, output_dir)
    assert (
        collect_rows(
            feed.valid(read_lines(spark, output_dir)).select(*feed.value_types)
        )
        == [values] * 2
    )


def test_read_or_empty_falls_back_only_for_missing_table(lake, tmp_path):
    table = lake.table("zone", "name", "n int")
    assert table.read_or_empty().dtypes == [("n", "int")]
    assert table.read_or_empty().isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read()
    (tmp_path / "lake/zone/name").mkdir(parents=True)
    (tmp_path / "lake/zone/name/part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Py4JJavaError):
        table.read_or_empty().count()


def test_replace_partitions_clears_covered_partitions_and_preserves_others(lake, frame):
    table = lake.table("zone", "name", "n int, part string", partition_by="part")
    table.replace(frame(table.schema, [(1, "01"), (2, "b"), (3, "c")]))
    table.replace_partitions(
        frame(table.schema, [(4, "b"), (5, "d")]), covering=["b", "c", "e"]
    )
    assert collect_sorted_rows(table.read()) == [(1, "01"), (4, "b"), (5, "d")]


@pytest.mark.parametrize("value", ["", "a/../..", "a b"])
def test_replace_partition_rejects_unsafe_partition_values(lake, value):
    table = lake.table("zone", "name", "n int, part string", partition_by="part")
    with pytest.raises(ValueError, match="names a folder"):
        table.replace_partition(value, table.no_rows())
