"""Tests for idempotency and failure recovery in incremental jobs."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from assaylake.feeds import SALES
from assaylake.feeds.clients import CLIENT_ATTRIBUTES, read_clients
from assaylake.feeds.sales import with_integer_ids
from assaylake.plans.compaction import compact, describe_files
from assaylake.plans.deliveries import FileLanding
from assaylake.plans.gate import QualityGate
from assaylake.plans.gold import daily_sales
from assaylake.plans.incremental import DailyTotals
from assaylake.plans.lake import GOLD_SCHEMAS
from assaylake.plans.publishing import VersionedGoldStore
from assaylake.plans.replay import replay_quarantine
from assaylake.plans.retention import QuarantineRetention
from assaylake.plans.silver import clean_feed, promote_clients, quarantine_rejects
from assaylake.plans.upserts import ClientDimension, SalesLedger
from assaylake.sources import keyed
from assaylake.sources.files import read_whole_files
from assaylake.sources.parquet import ParquetTable
from tests.comparing import (
    parse_timestamp,
    collect_rows,
    count_rows_written,
    collect_sorted_rows,
)

MAY, JUNE = "2026-05-01", "2026-06-01"


def make_sale(
    line_id: int, received_at: str, price: str = "10", transaction=1, day: str = MAY
) -> tuple:
    return (
        line_id,
        parse_timestamp(received_at),
        transaction,
        day,
        1,
        "Lamp",
        price,
        "1",
    )


def list_table_files(table: ParquetTable, partition: str) -> set[Path]:
    files = set(Path(table.path, partition).glob("*.parquet"))
    assert files
    return files


def line_ids(table: ParquetTable) -> list[int]:
    return [
        line_id for (line_id,) in collect_sorted_rows(table.read().select("line_id"))
    ]


@pytest.fixture
def interrupted(monkeypatch):
    """Run a job with a ParquetTable write method patched to raise OSError."""

    def run_with_failure(method_name: str, job) -> None:
        def raise_storage_error(*args, **kwargs):
            raise OSError("storage is down")

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="storage is down"
        ):
            patch.setattr(ParquetTable, method_name, raise_storage_error)
            job()

    return run_with_failure


def test_corrected_batch_clears_only_its_own_quarantine_partition(lake, frame):
    quarantine = lake.quarantine(SALES)
    quarantine_rejects(
        lake,
        SALES,
        frame("sales_feed", [make_sale(1, MAY, "0"), make_sale(2, JUNE, "0")]),
    )
    may_files = list_table_files(quarantine, f"batch_id={MAY}")
    quarantine_rejects(lake, SALES, frame("sales_feed", [make_sale(2, JUNE)]))
    assert line_ids(quarantine) == [1]
    assert list_table_files(quarantine, f"batch_id={MAY}") == may_files


def test_merge_recovers_from_failed_partition_swap_without_data_loss(
    lake, frame, interrupted
):
    table = lake.table("zone", "name", "n int, part string", partition_by="part")

    def merge(*rows: tuple) -> None:
        table.merge(
            frame(table.schema, rows),
            lambda existing_df, new_df: existing_df.union(new_df).distinct(),
        )

    merge((1, "a"), (2, "b"))
    interrupted("_swap_in", lambda: merge((3, "a")))
    # Simulate a worst-case crash: the old files are deleted but the new ones are not in place yet.
    for file in list_table_files(table, "part=a"):
        file.unlink()
    merge((4, "b"))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, "a"), (4, "b")]


def test_promote_clients_overwrites_existing_clients(spark, lake, frame, small_dir):
    promote_clients(lake, read_clients(spark, small_dir))
    promote_clients(lake, frame("crm_clients", [(1, " ", "", None)]))
    assert collect_rows(lake.silver_clients().read()) == [(1, " ", "", None)]


def test_interrupted_quarantine_replay_completes_on_retry(lake, frame, interrupted):
    raw_rows = [
        make_sale(1, MAY),
        make_sale(2, MAY, "1,5"),
        make_sale(3, JUNE, "1,5"),
        make_sale(4, JUNE, "0,00"),
    ]
    clean_feed(lake, SALES, frame("sales_feed", raw_rows))
    interrupted("rewrite_partitions", lambda: replay_quarantine(lake))
    assert replay_quarantine(lake).count() == 2
    assert replay_quarantine(lake).count() == 0
    assert line_ids(lake.silver(SALES)) == [1, 2, 3]
    assert collect_rows(lake.quarantine(SALES).read().select("line_id", "price")) == [
        (4, "0,00")
    ]


def test_retention_preserves_counts_and_unexpired_batches(lake, frame, interrupted):
    raw_rows = [
        make_sale(1, MAY, "0"),
        make_sale(2, MAY, "0"),
        make_sale(3, "2026-05-02", "0"),
    ]
    quarantine_rejects(lake, SALES, frame("sales_feed", raw_rows))
    quarantine_rejects(
        lake, SALES, frame("sales_feed", [make_sale(4, MAY, "0")]), batch_id="1999"
    )
    retention = QuarantineRetention(lake, SALES)
    unexpired_files = list_table_files(retention.quarantine, "batch_id=2026-05-02")
    interrupted("empty_partitions", lambda: retention.expire(date(2026, 5, 31)))
    assert retention.expire(date(2026, 5, 31)) == [MAY]
    assert retention.expire(date(2026, 5, 31)) == []
    assert (
        list_table_files(retention.quarantine, "batch_id=2026-05-02") == unexpired_files
    )
    assert retention.expire(date(2026, 6, 1)) == ["2026-05-02"]
    assert collect_sorted_rows(retention.report().drop("feed")) == [
        ("1999", False, 1, 1),
        (MAY, True, 2, 0),
        ("2026-05-02", True, 1, 0),
    ]


def test_quality_gate_passes_at_80_percent_and_holds_entire_failing_batch(lake, frame):
    passing_batch = [make_sale(n, MAY, price) for n, price in enumerate("11110")]
    failing_batch = [
        make_sale(n, JUNE, price) for n, price in enumerate("1110", start=5)
    ]
    gate = QualityGate(lake, SALES)
    gate.admit(frame("sales_feed", passing_batch + failing_batch))
    assert line_ids(lake.silver(SALES)) == [0, 1, 2, 3]
    assert line_ids(lake.quarantine(SALES)) == [4]
    held_df = with_integer_ids(gate.held.read()).drop("source_file", "batch_date")
    assert collect_sorted_rows(held_df) == failing_batch


def test_held_batch_persists_across_loads_and_release_is_idempotent(
    lake, frame, interrupted
):
    gate = QualityGate(lake, SALES)
    held_date = date.fromisoformat(MAY)
    gate.admit(
        frame("sales_feed", [make_sale(n, MAY, price) for n, price in enumerate("100")])
    )
    gate.admit(frame("sales_feed", [make_sale(3, JUNE)]))

    def collect_report() -> list[tuple]:
        return collect_sorted_rows(
            gate.report().select("verdict", "n_published", "n_quarantined", "n_held")
        )

    assert collect_report() == [("hold", 0, 0, 3), ("pass", 1, 0, 0)]
    june_files = list_table_files(gate.silver, f"batch_date={JUNE}")
    interrupted("empty_partitions", lambda: gate.release(held_date))
    gate.release(held_date)
    all_files = set(Path(lake.root).rglob("*"))
    gate.release(held_date)
    assert collect_report() == [("pass", 1, 0, 0), ("released", 1, 2, 0)]
    assert june_files < set(Path(lake.root).rglob("*")) == all_files
    with pytest.raises(ValueError, match="holds no"):
        gate.release(date.fromisoformat(JUNE))


def test_readers_see_previous_version_until_publish_completes(lake, frame, interrupted):
    store = VersionedGoldStore(lake)
    v1_tables = {name: frame(schema, []) for name, schema in GOLD_SCHEMAS.items()}
    v2_tables = v1_tables | {
        "log_level_counts": frame(GOLD_SCHEMAS["log_level_counts"], [("INFO", 1)])
    }
    with pytest.raises(FileNotFoundError):
        store.read()
    with pytest.raises(ValueError, match="daily_sales"):
        store.publish({})
    store.publish(v1_tables)
    interrupted("append", lambda: store.publish(v2_tables))
    v1_snapshot = store.read()
    assert store.publish(v2_tables) == 2
    assert (v1_snapshot.version, v1_snapshot.tables["log_level_counts"].count()) == (
        1,
        0,
    )
    assert collect_rows(store.read().tables["log_level_counts"]) == [("INFO", 1)]


def test_file_landing_deduplicates_by_content(lake, frame):
    contents = ["a\n", "a\n", "", "a\r\n", "a\n"]
    files = [
        (n, parse_timestamp(MAY if n < 3 else JUNE), "same.csv", text)
        for n, text in enumerate(contents)
    ]
    landing = FileLanding(lake)
    landing.land(frame("sales_files", files[:3]))
    first_run_files = list_table_files(landing.files, "run=1")
    landing.land(frame("sales_files", files))
    landing.land(frame("sales_files", files))
    assert list_table_files(landing.files, "run=1") == first_run_files
    assert collect_sorted_rows(landing.files.read().select("run", "content")) == [
        (1, "a\n"),
        (2, "a\r\n"),
    ]
    assert landing.manifest.read().count() == len(files)


def test_file_landing_does_not_reread_ingested_files(
    spark, lake, tmp_path, as_if_large
):
    source_dir = tmp_path / "branches"
    landing = FileLanding(lake)
    source_dir.mkdir()
    (source_dir / "old.csv").write_text("old")
    landing.land(read_whole_files(spark, str(source_dir)))
    (source_dir / "new.csv").write_text("new")
    files_df = read_whole_files(spark, str(source_dir))
    # Replace the file with a directory: it stays in the file listing, but reading it would fail.
    (source_dir / "old.csv").unlink()
    (source_dir / "old.csv").mkdir()
    landing.land(files_df)
    assert collect_sorted_rows(landing.files.read().select("run", "content")) == [
        (1, "old"),
        (2, "new"),
    ]


def test_ledger_merges_out_of_order_runs_without_rewriting_existing_files(lake, frame):
    ledger = SalesLedger(lake)

    def merge(run_id: str, *raw_rows: tuple) -> None:
        ledger.merge(SALES.valid(frame("sales_feed", raw_rows)), run_id)

    merge(
        "june", make_sale(3, JUNE, "12", day=JUNE), make_sale(4, JUNE, transaction=25)
    )
    june_files = set(Path(lake.root).rglob("*.parquet"))
    merge("may", make_sale(1, MAY), make_sale(2, MAY, transaction=None))
    merge("may", make_sale(1, MAY), make_sale(2, MAY, transaction=None))
    assert collect_sorted_rows(
        ledger.read().select("line_id", "price", "first_batch")
    ) == [
        (3, 12, date(2026, 5, 1)),
        (4, 10, date(2026, 6, 1)),
    ]
    assert line_ids(ledger.unidentified) == [2]
    assert june_files < set(Path(lake.root).rglob("*.parquet"))


def test_ledger_rejects_sales_without_received_at(lake, frame):
    with pytest.raises(ValueError, match="received_at"):
        no_received_at_df = frame("sales_feed", [make_sale(1, MAY)]).drop("received_at")
        SalesLedger(lake).merge(SALES.valid(no_received_at_df), "1")


def test_merge_writes_only_changed_rows(spark, lake, as_if_large):
    def make_records(step: int, day: str):
        return spark.range(0, 100_000, step).selectExpr(
            *(
                f"id AS {name}"
                for name in ("transaction_id", "client_id", "line_id", "edit_id")
            ),
            *(
                f"'{day}' AS {name}"
                for name in ("sale_date", "product", *CLIENT_ATTRIBUTES)
            ),
            *(f"TIMESTAMP '{day}' AS {name}" for name in ("received_at", "edited_at")),
            *("'1' AS price", "'1' AS quantity", "'update' AS op"),
        )

    ledger = SalesLedger(lake)
    client_dim = ClientDimension(lake)
    ledger.merge(SALES.valid(make_records(1, MAY)), "may")
    client_dim.load(make_records(1, MAY))
    assert (
        count_rows_written(
            lake.root,
            lambda: ledger.merge(SALES.valid(make_records(1000, JUNE)), "june"),
        )
        == 100
    )
    assert (
        count_rows_written(
            lake.root, lambda: client_dim.merge(make_records(1000, JUNE))
        )
        == 100
    )
    for table, column in ((ledger, "product"), (client_dim, "name")):
        assert collect_sorted_rows(table.read().groupBy(column).count()) == [
            (MAY, 99_900),
            (JUNE, 100),
        ]


def test_runs_are_compacted_when_larger_than_base_table(
    lake, frame, interrupted, monkeypatch
):
    monkeypatch.setattr(keyed, "MIN_RUNS", 3)
    backing_table = lake.table("zone", "name", "key int, n int")
    table = keyed.KeyedTable(
        backing_table, "key", lambda df: df.groupBy("key").agg(F.max("n").alias("n"))
    )
    table.load(frame(backing_table.schema, [(1, 0), (2, 0)]))
    for n in (1, 2):
        table.merge(frame(backing_table.schema, [(1, n)]))
    interrupted("replace_partition", table.compact)
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 0)]
    table.merge(frame(backing_table.schema, [(1, 3)]))
    all_files_df = lake.spark.read.parquet(
        *map(str, Path(backing_table.path).rglob("*.parquet"))
    )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(all_files_df)
        == [(1, 3), (2, 0)]
    )


def test_stale_update_does_not_restore_deleted_client(lake, frame):
    client_dim = ClientDimension(lake)
    client_dim.load(frame("crm_clients", [(1, "Ann", "X", None), (2, "Bo", "X", None)]))
    client_dim.merge(
        frame("crm_edits", [(1, parse_timestamp(JUNE), "delete", 1, "Ann", "X", None)])
    )
    client_dim.merge(
        frame("crm_edits", [(2, parse_timestamp(MAY), "update", 1, "Anna", "Y", None)])
    )
    assert collect_rows(client_dim.read()) == [(2, "Bo", "X", None, None)]
    assert collect_sorted_rows(client_dim.table.read().select("name")) == [
        (None,),
        ("Bo",),
    ]


def test_daily_totals_restate_past_days_and_skip_already_applied_runs(lake, frame):
    totals = DailyTotals(lake, "daily")

    def apply_run(run_id: int, *days: str) -> None:
        raw_df = frame(
            "sales_feed", [make_sale(n, JUNE, day=day) for n, day in enumerate(days)]
        )
        totals.add(daily_sales(SALES.valid(raw_df)), run_id)

    apply_run(1, MAY, JUNE)
    june_files = list_table_files(totals.table, f"month={JUNE}")
    apply_run(2, MAY, "2026-05-02")
    assert list_table_files(totals.table, f"month={JUNE}") == june_files
    apply_run(1, MAY, JUNE)
    assert collect_sorted_rows(totals.read()) == [
        (parse_timestamp(MAY), 20, 2, 1, 2),
        (parse_timestamp("2026-05-02"), 10, 1, 2, 2),
        (parse_timestamp(JUNE), 10, 1, 1, 1),
    ]
    apply_run(4, MAY)
    with pytest.raises(ValueError, match="never applied"):
        apply_run(3, MAY)


def test_compaction_preserves_all_rows_when_interrupted(
    spark, lake, interrupted, as_if_large
):
    table = lake.table("zone", "name", "day date, n int, load int", partition_by="load")
    day_expr = "IF(id % 3 = 0, DATE '2026-05-09', DATE '2026-05-01' + nullif(int(id % 50), 7)) AS day"
    table.replace(
        spark.range(3000).selectExpr(day_expr, "id % 2 AS n", "id % 20 AS load")
    )
    expected = collect_sorted_rows(table.read())
    interrupted("_retire", lambda: compact(table, "day", max_file_rows=200))
    # Simulate a worst-case crash: the old files are deleted but only some new ones are in place.
    for file in list_table_files(table, f"month={MAY}"):
        file.unlink()
    assert collect_sorted_rows(table.read()) == expected
    for _ in range(2):
        compact(table, "day", max_file_rows=200)
        assert collect_sorted_rows(table.read().drop("month")) == expected
    monthly_stats = describe_files(table, "day").collect()
    assert len(monthly_stats) == 3 and not list(Path(table.path).glob("load=*"))
    for stats in monthly_stats:
        assert stats.in_order and stats.max_file_rows <= 200
        assert stats.n_files <= 2 * -(-stats.n_rows // 200)
