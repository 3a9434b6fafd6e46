"""Reference parser for branch sales files, using Python's csv module to verify Spark's output."""

import csv
import re

from assaylake.feeds.sales import CSV_COLUMNS
from tests.comparing import run_sql


def parse_csv_files(data_dir: str) -> dict[int, list[list[str]]]:
    """Return each file's header and records, keyed by file id. Blank files are skipped."""
    rows_by_file = {}
    for file in run_sql(
        "SELECT file_id, content FROM sales_files", data_dir
    ).to_pylist():
        lines = re.split("[\r\n]", file["content"].removeprefix("\ufeff"))
        if rows := list(csv.reader(line for line in lines if line.strip(" "))):
            rows_by_file[file["file_id"]] = rows
    return rows_by_file


def records_by_header(data_dir: str) -> list[tuple]:
    """Return each record's file id, its six sales fields, and whether it is malformed."""

    def get_field(header: list[str], record: list[str], name: str) -> str | None:
        values = [
            value
            for column, value in zip(header, record, strict=False)
            if column == name
        ]
        return (values[0] or None) if values else None

    return [
        (
            file_id,
            *(get_field(header, row, name) for name in CSV_COLUMNS),
            len(row) != len(header),
        )
        for file_id, (header, *rows) in parse_csv_files(data_dir).items()
        for row in rows
    ]
