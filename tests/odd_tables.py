"""Generators for small raw tables of edge-case rows. All values are synthetic.

Values are sampled from short lists, so ties, duplicates, hot keys and boundary cases are common.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from assaylake.feeds.events import EVENT_TYPES
from assaylake.feeds.sales import CSV_COLUMNS
from assaylake.sources.tables import SCHEMAS

LOWEST, HIGHEST = -(2**63), 2**63 - 1
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}

DAYS = [
    "2026-03-31",
    "2026-04-01",
    "2026-05-10",
    "2026-06-01",
    "2026-06-15",
    "2026-06-23",
]
EDGE_CASE_TIMES = [
    "2026",
    "2026-6",
    "2026-6-1",
    " 2026-06-01\t",
    "2026-06-01T7",
    "2026-06-01 7:5",
    "2026-06-01T23:30:00-02:00",
    "2026-06-01 10:00:00.1234567Z",
    "2024-02-29",
    "1969-12-31 23:59",
    "2026-02-30",
    "2026-06-01 24:00",
    "2026-06-01 10:00Z",
    "2026-06-01T",
    "2026-06-01 tbc",
    "14/03/2026",
    "31/02/2026",
    "09:15:00",
    "0000-01-01",
    "26-06-01",
    "٢٠٢٦",
    "\x012026",
    "now",
    "",
]
EDGE_CASE_PRICES = [
    "0.005",
    "0.004",
    "1e2",
    "1.5E-1",
    ".5",
    "5.",
    "+7",
    " 007.50 ",
    "400",
    "9999999999999999.99",
    "1e16",
    "12,50",
    "12,505",
    "n/a",
    "-3",
    "0",
    "NaN",
    "1 0",
    "1.2.3",
    "５",
    "\x017",
    "",
    None,
]
EDGE_CASE_QUANTITIES = [
    "+2",
    "02",
    " 3\t",
    "2147483647",
    "2147483648",
    "2.0",
    "0",
    "-1",
    "1e1",
    "3 pcs",
    "\x012",
    "",
    None,
]
PRODUCTS = ["Lamp", "Desk", "Café", "Chair", "Rug"]
EDGE_CASE_PRODUCTS = [
    "lamp",
    " Lamp ",
    "Cafe\u0301",
    "CAFÉ",
    " ",
    "  ",
    'Rug 13"',
    "Rug, red",
    '"',
    "a\\b",
    "#1",
    "two\nlines",
    "tab\tbed",
    "\U0001f600",
    "～",
    "x" * 5000,
    "",
    None,
]
NAMES = [
    "Anna Berg",
    "ANNA  BERG ",
    "Anna Borg",
    "Anna Bork",
    "Ana Bork",
    "Anna Bergs",
    "Anna Breg",
    "Zoë Lund",
    "Zoe Lund",
    "Zo\U0001f600 Lund",
    "Abcd",
    "Abcde",
    "Otto Kern",
    "n/a",
    "",
    None,
]
COUNTRIES = ["Veldoria"] * 5 + ["veldoria", "Brénovie", "Bre\u0301novie", "", None]
SEGMENTS = ["Basic", "Plus", "Trade", "basic", "", None]
CLIENT_IDS = [LOWEST, HIGHEST, *range(-2, 38)]
MALFORMED_EVENTS = [
    "",
    " ",
    "null",
    "7",
    "{}",
    '[{"user_id": 1}]',
    "not json",
    '{"user_id": 1, "event": "vi',
    '{"User_id": 1, "event": {"a":[1,2]}, "timestamp": 1780000000000, '
    '"big": 123456789012345678901}',
    '{"user\\u005fid": " +7 ", "event": "\\u0076iew", "timestamp": "2026-06-01", "scroll": 1.0}',
    '{"user_id": 12.5, "event": null, "timestamp": true, "context": {"event": "view"}, "": []}',
    '{"user_id": 9223372036854775808, "event": "VIEW", "timestamp": "2026-06-01 10:00"}',
]
MALFORMED_LOGS = [
    "",
    ",",
    ",,",
    "\tat a.b(line 1)",
    "2026-06-01,INFO",
    "2026-06-01,INFO,api,",
    "x" * 9000,
    '2026-06-01,"ERROR,api"',
    "2026-06-01,IN\nFO,a\rpi",
    "[2026-06-01],INFO,api",
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table to `folder` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        column_types = dict(column.split() for column in ddl.split(", "))
        schema = pa.schema(
            (column, ARROW_TYPES[dtype]) for column, dtype in column_types.items()
        )
        rows = [
            dict(zip(column_types, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all six raw tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "sales_feed": _add_duplicates_and_ids(
            rng, [(_random_arrival_time(rng), *_random_sale(rng)) for _ in range(900)]
        ),
        "sales_files": _add_duplicates_and_ids(
            rng,
            [(_random_arrival_time(rng), "a.csv", _random_csv(rng)) for _ in range(24)],
        ),
        "event_feed": _add_duplicates_and_ids(
            rng, [_random_event(rng) for _ in range(900)]
        ),
        "log_feed": _add_duplicates_and_ids(
            rng, [_random_log(rng) for _ in range(900)]
        ),
        "crm_clients": [
            (client_id, *_random_client_attributes(rng))
            for client_id in CLIENT_IDS[:-6]
        ],
        "crm_edits": _random_client_edits(rng),
    }


def _sample_with_edge_cases(rng: random.Random, typical_values: list, edge_cases: list):
    return rng.choice(edge_cases if rng.random() < 0.2 else typical_values)


def _add_duplicates_and_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add 20% duplicate rows, shuffle, and prepend sequential IDs starting below zero."""
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows, start=-len(rows) // 5)]


def _random_arrival_time(rng: random.Random) -> datetime:
    return datetime.fromisoformat(rng.choice(DAYS)) + timedelta(
        hours=rng.choice([0, 12, 23.99])
    )


def _random_sale(rng: random.Random) -> tuple:
    return (
        _sample_with_edge_cases(
            rng, list(range(-200, 500)), [None, None, 7, 7, LOWEST, HIGHEST]
        ),
        _sample_with_edge_cases(rng, DAYS, [*EDGE_CASE_TIMES, None]),
        _sample_with_edge_cases(rng, CLIENT_IDS, [1, 1, 1, None]),
        _sample_with_edge_cases(rng, PRODUCTS, EDGE_CASE_PRODUCTS),
        _sample_with_edge_cases(rng, ["40", "39.90", "8", "200"], EDGE_CASE_PRICES),
        _sample_with_edge_cases(rng, ["1", "2", "3"], EDGE_CASE_QUANTITIES),
    )


def _random_csv(rng: random.Random) -> str:
    if rng.random() < 0.2:
        return rng.choice(["", "\ufeff", " \r\n\n"])
    header = rng.sample([*CSV_COLUMNS, "remarque", "prix", ""], k=rng.randint(5, 9))
    lines = [header]
    for _ in range(rng.choice([0, 1, 3, 12])):
        sale = dict(zip(CSV_COLUMNS, _random_sale(rng), strict=True))
        fields = [sale.get(name) for name in header]
        lines.append(
            _sample_with_edge_cases(
                rng, [fields], [fields[:2], [*fields, "more"], header, [], ["  "]]
            )
        )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n", "\r"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows(
        [str(f).replace("\n", " ") if f else f for f in line] for line in lines
    )
    content = rng.choice(["", "\ufeff"]) + rng.choice(["", "\n \n"]) + buffer.getvalue()
    return rng.choice([content, content.rstrip("\r\n")])


def _random_arrival_and_event_time(
    rng: random.Random, n_steps: int
) -> tuple[datetime, str]:
    """Sample arrival and event times on a grid that crosses midnight and covers all boundaries."""
    ts = datetime(2026, 6, 14, 23) + timedelta(
        days=_sample_with_edge_cases(rng, [0], [-31, -28, -7, -6, 1]),
        minutes=5 * rng.randrange(n_steps),
        seconds=_sample_with_edge_cases(rng, [0, 0, 20, 40], [0.000001, -0.000001]),
    )
    delay = _sample_with_edge_cases(
        rng, [0, 60, 3000, 3600, -3600], [3601, -3601, 200_000]
    )
    raw_ts = _sample_with_edge_cases(
        rng, [ts.isoformat()], [f"{ts}Z"] * 30 + EDGE_CASE_TIMES
    )
    return ts + timedelta(seconds=delay), raw_ts


def _random_event(rng: random.Random) -> tuple:
    received_at, ts = _random_arrival_and_event_time(rng, n_steps=60)
    user_id = rng.choice([1, 1, 1, 1, "2", LOWEST, HIGHEST, *range(2, 12)])
    line = json.dumps(
        {"user_id": user_id, "event": rng.choice(EVENT_TYPES), "timestamp": ts}
    )
    return received_at, _sample_with_edge_cases(
        rng, [line], [line] * 9 + MALFORMED_EVENTS
    )


def _random_log(rng: random.Random) -> tuple:
    received_at, ts = _random_arrival_and_event_time(rng, n_steps=20)
    level = _sample_with_edge_cases(
        rng, ["ERROR", "ERROR", "ERROR", "INFO", "WARNING"], ["DEBUG", "error", ""]
    )
    line = f"{ts},{level},{_sample_with_edge_cases(rng, ['api', 'api', 'till'], ['API', 'api ', ''])}"
    return received_at, _sample_with_edge_cases(
        rng, [line], [line] * 9 + MALFORMED_LOGS
    )


def _random_client_attributes(rng: random.Random) -> tuple:
    return rng.choice(NAMES), rng.choice(COUNTRIES), rng.choice(SEGMENTS)


def _random_client_edits(rng: random.Random) -> list[tuple]:
    states = [
        (None, None, None),
        _random_client_attributes(rng),
        _random_client_attributes(rng),
    ]
    edits = [
        (
            edit_id,
            _random_arrival_time(rng) + timedelta(minutes=rng.choice([0, 0, 1, 2])),
            _sample_with_edge_cases(rng, ["insert", "update", "delete"], ["DELETE"]),
            rng.choice([1] * 10 + CLIENT_IDS[-20:]),
            *rng.choice(states),
        )
        for edit_id in range(150)
    ]
    return edits + rng.choices(edits, k=20)
