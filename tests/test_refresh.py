"""End-to-end tests from source files to the gold layer, through the library API and the CLI."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from assaylake.cli import main
from assaylake.feeds import SALES
from assaylake.plans.daily import DailyLoad
from assaylake.plans.erasure import erase_clients
from assaylake.plans.gold import refresh_gold
from assaylake.plans.silver import promote_clients
from assaylake.plans.upserts import ClientDimension
from assaylake.reports.dashboard import build_dashboard
from tests.comparing import parse_timestamp, collect_rows, collect_sorted_rows

HEADER = "transaction_id,date,client_id,produit,prix,quantite\n"
EXPECTED_ROW_COUNTS = {
    "bronze": {"sales": 5, "events": 4, "logs": 3, "clients": 2},
    "silver": {"sales": 3, "events": 2, "logs": 2, "clients": 2},
    "quarantine": {"sales": 2, "events": 2, "logs": 1},
    "gold": {
        "revenue_by_product": 2,
        "revenue_by_country": 1,
        "daily_sales": 2,
        "log_level_counts": 1,
    },
}
EXPECTED_SINGLE_RUN = {
    (zone, name): (n, "ok")
    for zone, counts in EXPECTED_ROW_COUNTS.items()
    for name, n in counts.items()
}
LOG_TABLES = [key for key in EXPECTED_SINGLE_RUN if key[1].startswith("log")]


def test_dashboard_shows_defaults_before_first_refresh(lake):
    panels = {
        name: collect_rows(panel) for name, panel in build_dashboard(lake).items()
    }
    assert panels.pop("business_kpis") == [(0, 0, 0.0, 0, "0 €", "0", "0.00 €")]
    assert {row[1:] for row in panels.pop("data_health")} == {(0, 0, 0, 100.0, "100%")}
    assert not any(panels.values())


def write_sales(source_dir: Path, files: dict[str, str]) -> str:
    source_dir.mkdir(exist_ok=True)
    for name, records in files.items():
        (source_dir / name).write_text(HEADER + records)
    return str(source_dir)


def test_daily_load_retracts_corrected_sales_exactly_once(
    lake, frame, tmp_path, monkeypatch
):
    promote_clients(
        lake, frame("crm_clients", [(1, "Ann", "X", None), (2, "Bo", "Y", None)])
    )
    job = DailyLoad(lake)
    first_batch = "1,2026-06-01,1,Lamp,10,1\n,2026-06-02,9,Rug,3,1\nbroken\n"
    source_dir = write_sales(tmp_path / "in", {"[shop] 2026-06-01.csv": first_batch})
    job.run(source_dir)
    second_batch = (
        "1,2026-06-01,1,Lamp,20,1\n1,2026-06-02,2,Rug,7,1\n1,2026-06-02,2,Rug,0,1\n"
    )
    write_sales(tmp_path / "in", {"2026-06-02.csv": second_batch})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DailyLoad, "_restate", lambda *args: 1 / 0)
        job.run(source_dir)
    main(["load", "--lake", lake.root, source_dir])
    files_before_rerun = set(Path(lake.root).rglob("*"))
    job.run(source_dir)
    assert set(Path(lake.root).rglob("*")) == files_before_rerun
    gold_rows = [collect_rows(table.read()) for table in job.gold.values()]
    assert gold_rows == [
        [("Rug", 10, 2)],
        [("Y", 7, 1)],
        [(parse_timestamp("2026-06-02"), 10, 2)],
    ]
    assert lake.current_rejects(SALES).count() == 2


def test_daily_load_restates_revenue_for_updated_and_late_arriving_clients(
    lake, frame, tmp_path
):
    promote_clients(lake, frame("crm_clients", [(1, "Ann", "X", None)]))
    job = DailyLoad(lake)
    first_batch = (
        "1,2026-06-01,1,Lamp,10,1\n2,2026-06-01,1,Rug,4,1\n3,2026-06-01,2,Rug,3,1\n"
    )
    job.run(write_sales(tmp_path / "in", {"2026-06-01.csv": first_batch}))
    assert collect_rows(job.gold["revenue_by_country"].read()) == [("X", 14, 2)]
    promote_clients(
        lake, frame("crm_clients", [(1, "Ann", "Y", None), (2, "Bo", "Z", None)])
    )
    job.run(
        write_sales(tmp_path / "in", {"2026-06-02.csv": "1,2026-06-01,1,Lamp,8,1\n"})
    )
    assert collect_sorted_rows(job.gold["revenue_by_country"].read()) == [
        ("Y", 12, 2),
        ("Z", 3, 1),
    ]


def dump_lake_contents(lake) -> str:
    files = Path(lake.root).rglob("*.parquet")
    return str([pq.ParquetFile(file).read().to_pylist() for file in files])


def test_erasure_covers_daily_load_and_client_dimension(lake, frame, tmp_path):
    clients = frame(
        "crm_clients", [(1, "Ann", "X", None), (77077, "Zoë", "Brénovie", None)]
    )
    promote_clients(lake, clients)
    job = DailyLoad(lake)
    client_dim = ClientDimension(lake)
    client_dim.load(clients)
    records_to_erase = "1,2026-06-01,77077,Lamp,10,1\n,2026-06-01,77077,Lamp,3,1\n2,never,77077,Lamp,3,1\n"
    job.run(
        write_sales(
            tmp_path / "in",
            {"2026-06-01.csv": f"{records_to_erase}3,2026-06-01,1,Rug,5,1\n"},
        )
    )
    erase_clients(lake, frame("client_id int", [(77077,)]))
    lake_contents = dump_lake_contents(lake)
    assert not any(
        value in lake_contents for value in ("Zoë", "Brénovie", "Lamp", "77077")
    )
    assert collect_rows(client_dim.read().select("name")) == [("Ann",)]

    job.run(
        write_sales(tmp_path / "in", {"2026-06-02.csv": "3,2026-06-01,1,Rug,6,1\n"})
    )
    gold_rows = [collect_rows(table.read()) for table in job.gold.values()]
    assert gold_rows == [
        [("Rug", 6, 1)],
        [("X", 6, 1)],
        [(parse_timestamp("2026-06-01"), 6, 1)],
    ]


def test_erasure_raises_when_lake_is_missing(lake, frame):
    with pytest.raises(FileNotFoundError):
        erase_clients(lake, frame("client_id int", [(1,)]))


def test_land_new_command_reports_landed_and_duplicate_files(lake, tmp_path, capsys):
    (tmp_path / "branches").mkdir()
    for name in ("monday.csv", "again.csv"):
        (tmp_path / "branches" / name).write_text("date,prix\n")
        main(["land-new", "--lake", lake.root, str(tmp_path / "branches")])
    assert "|duplicate|    1|\n|   landed|    1|" in capsys.readouterr().out


def test_list_and_query_commands(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "revenue_by_country" in capsys.readouterr().out
    main(["query", "latest_events", small_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 15
