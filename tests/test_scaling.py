"""Scalability tests for shuffle volume and task parallelism on large tables.

All sales and client data is synthetic.
"""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.feeds import SALES
from assaylake.models import recommendations
from assaylake.operators.grouping import split_repeated
from assaylake.operators.ranking import last_per_key
from assaylake.plans import upserts
from assaylake.plans.daily import DailyLoad
from assaylake.plans.silver import promote_clients
from assaylake.plans.upserts import SalesLedger
from assaylake.reports.duplicates import dedup_sales, keep_first_occurrences
from assaylake.reports.quality import column_profile
from assaylake.reports.revenue import revenue_cube
from assaylake.scratch import materialize
from assaylake.sources.files import read_csv
from assaylake.sources.parquet import ParquetTable
from assaylake.streaming.inbox import LandingZone
from assaylake.streaming.sales import SalesCleaning, SalesDeduplication
from tests.comparing import parse_timestamp, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def final_plan(df: DataFrame) -> str:
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_shuffled_rows(df: DataFrame) -> float:
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", final_plan(df))
    return sum(map(float, counts))


def test_schema_inference_includes_last_row_of_large_file(spark, tmp_path):
    leading_rows = "1,1,1,2026-06-01,,\n" * 5000
    (tmp_path / "a.csv").write_text(
        f"a,b,c,d,e,f\n{leading_rows}{2**31},1.5,x,1,2026-06-01,\n"
    )
    dtypes = [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes]
    assert dtypes == ["bigint", "double", "string", "string", "date", "string"]


def make_sales(spark, n: int, **overrides: str) -> DataFrame:
    """Build `n` valid sales. `overrides` maps raw columns to SQL expressions over the row `id`."""
    defaults = {
        "line_id": "id",
        "received_at": "TIMESTAMP '2026-05-01'",
        "transaction_id": "id",
        "sale_date": "'2026-05-01'",
        "client_id": "1",
        "product": "'Lamp'",
        "price": "'10'",
        "quantity": "'1'",
    }
    select_exprs = [f"{sql} AS {name}" for name, sql in (defaults | overrides).items()]
    return SALES.valid(spark.range(n).selectExpr(select_exprs))


def test_ledger_shuffles_only_sales_with_duplicate_ids(spark, lake):
    ledger = SalesLedger(lake)
    ledger.merge(make_sales(spark, 20_000), "may")
    corrections = make_sales(
        spark,
        10,
        transaction_id="id * 1000",
        price="'12'",
        received_at="TIMESTAMP '2026-06-01'",
    )
    movement_counts = ledger.movements(corrections).groupBy("sign", "price").count()
    assert collect_sorted_rows(movement_counts) == [(-1, 10, 10), (1, 12, 10)]
    ledger.merge(corrections, "june")
    price_counts = ledger.read().groupBy("price", "first_batch").count()
    first_batch = date(2026, 5, 1)
    assert collect_sorted_rows(price_counts) == [
        (10, first_batch, 19_990),
        (12, first_batch, 10),
    ]
    assert 0 < count_shuffled_rows(price_counts) < 200


def test_bitmap_filter_collisions_do_not_affect_ledger(spark, lake, monkeypatch):
    monkeypatch.setattr("assaylake.operators.grouping.FILTER_BITS", 128)
    ledger = SalesLedger(lake)
    ledger.merge(make_sales(spark, 1100, transaction_id="id % 1000"), "may")
    expected = [(n, n + 1000 if n < 100 else n) for n in range(1000)]
    assert (
        collect_sorted_rows(ledger.read().select("transaction_id", "line_id"))
        == expected
    )


def test_daily_load_compresses_bronze_with_zstd(lake, frame, tmp_path):
    promote_clients(lake, frame("crm_clients", []))
    (tmp_path / "2026-06-01.csv").write_text("transaction_id,date\n1,2026-06-01\n")
    job = DailyLoad(lake)
    job.run(str(tmp_path / "2026-06-01.csv"))
    (file,) = Path(job.bronze.path).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def deliver(source_dir: Path, day: str, *records: str) -> str:
    source_dir.mkdir(exist_ok=True)
    header = "transaction_id,date,client_id,produit,prix,quantite"
    (source_dir / f"{day}.csv").write_text("\n".join([header, *records]))
    return str(source_dir)


def test_daily_load_checks_only_incoming_ids_for_duplicates_in_one_pass(
    lake, frame, tmp_path, monkeypatch
):
    input_counts = []

    def spy_split_repeated(df, *args):
        input_counts.append(df.count())
        return split_repeated(df, *args)

    monkeypatch.setattr(upserts, "split_repeated", spy_split_repeated)
    promote_clients(lake, frame("crm_clients", []))
    job = DailyLoad(lake)
    records = [f"{n},2026-06-01,1,Lamp,10,1" for n in range(1000)]
    job.run(deliver(tmp_path / "in", "2026-06-01", *records))
    assert sum(input_counts) == 1000
    job.run(deliver(tmp_path / "in", "2026-06-02", records[0], records[-1]))
    assert sum(input_counts) < 1010
    assert collect_sorted_rows(job.gold["revenue_by_product"].read()) == [
        ("Lamp", 10_000, 1000)
    ]


def test_daily_load_handles_late_files_duplicates_null_ids_and_empty_files(
    lake, frame, tmp_path
):
    promote_clients(lake, frame("crm_clients", [(1, "Ann", None, None)]))
    job, source_dir = DailyLoad(lake), tmp_path / "in"
    lamp = "1,2026-06-01,1,Lamp,10,1"
    rug = ",2026-06-01,1,Rug,3,2"
    job.run(deliver(source_dir, "2026-06-02"))
    job.run(
        deliver(source_dir, "2026-06-03", lamp, lamp, rug, rug, "1,2026-06-01,1,,5,1")
    )
    job.run(deliver(source_dir, "2026-06-01", "1,2026-05-31,1,Vase,99,1", rug))
    assert [collect_sorted_rows(table.read()) for table in job.gold.values()] == [
        [("Lamp", 10, 1), ("Rug", 18, 3)],
        [(None, 28, 4)],
        [(parse_timestamp("2026-06-01"), 28, 4)],
    ]
    ledger_df = job.ledger.read().select("product", "first_batch")
    assert collect_sorted_rows(ledger_df) == [("Lamp", date(2026, 6, 1))]
    assert (
        collect_sorted_rows(job.ledger.unidentified.read().select("total"))
        == [(6,)] * 3
    )


def test_ledger_revision_allows_empty_input_but_rejects_null_line_id(spark, lake):
    ledger = SalesLedger(lake)
    assert ledger.movements(make_sales(spark, 5).limit(0)).isEmpty()
    with pytest.raises(ValueError, match="line_id"):
        ledger.revise(make_sales(spark, 5, line_id="nullif(id, 3)"))


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("assaylake.operators.grouping.ROWS_PER_TASK", 1000)


def test_revenue_cube_is_exact_and_shuffles_each_sale_once(spark, small_tasks):
    sales = make_sales(
        spark,
        30_000,
        client_id="IF(id < 6000, 0, id % 2003)",
        sale_date="concat('2026-', 1 + pmod(hash(id), 3), '-9')",
        product="string(pmod(hash(id, 1), 5))",
    )
    clients = spark.range(2000).selectExpr(
        "id AS client_id",
        "string(nullif(id % 3, 0)) AS country",
        "IF(id < 9, 'A', NULL) segment",
    )
    dimensions = ["month", "country", "segment", "product"]
    expected_df = (
        sales.withColumn("month", F.trunc("sale_date", "month"))
        .join(clients, "client_id")
        .cube(*dimensions)
        .agg(
            F.grouping_id(), F.sum("total"), F.count("*"), F.count_distinct("client_id")
        )
    )
    cube_df = revenue_cube(sales, clients)
    agg_columns = ["rolled_up", "revenue", "n_sales", "n_clients"]
    assert collect_sorted_rows(
        cube_df.select(*dimensions, *agg_columns)
    ) == collect_sorted_rows(expected_df)
    assert 0 < count_shuffled_rows(cube_df) < 35_000


def test_als_item_block_count_does_not_grow_with_purchases(frame, monkeypatch):
    block_counts, original_fit = [], ALS.fit

    def spy_fit(als, ratings):
        block_counts.append((als.getNumUserBlocks(), als.getNumItemBlocks()))
        return original_fit(als, ratings)

    monkeypatch.setattr(ALS, "fit", spy_fit)
    monkeypatch.setattr(recommendations, "PURCHASES_PER_BLOCK", 40)
    purchases = [(c, f"p{c % 3}{n}") for c in range(30) for n in range(5) if n != c % 5]
    sales = frame("client_id bigint, product string", purchases)
    recs = collect_sorted_rows(recommendations.recommend_products(sales, n=1))
    assert [row[:3] for row in recs] == [(c, 1, f"p{c % 3}{c % 5}") for c in range(30)]
    assert block_counts == [(5, 2)]


def max_repartition_count(df: DataFrame) -> int:
    """Return the largest explicit repartition count in the executed plan, or 0 if there is none."""
    return max(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", final_plan(df))), default=0
    )


def test_column_profile_repartitions_rare_values_and_preaggregates_hot_values(
    spark, small_tasks
):
    df = spark.range(40_000).selectExpr("id", "IF(id % 4 = 0, NULL, '') AS note")
    profile_df = column_profile(df, ["id", "note"])
    assert collect_sorted_rows(profile_df) == [
        ("id", 0, 0, 40_000, 1, 5, "0", 1),
        ("note", 10_000, 30_000, 1, 0, 0, "", 30_000),
    ]
    assert max_repartition_count(profile_df) >= 30
    assert count_shuffled_rows(profile_df) < 41_000


def test_last_per_key_sorts_small_partitions_and_preaggregates_hot_keys(
    spark, small_tasks
):
    df = spark.range(60_000).selectExpr(
        "IF(id < 40000, id % 20000, NULL) AS key", "id AS seq"
    )
    latest_df = last_per_key(df, ["key"], ["seq"], {"n": F.count("*")})
    expected = [
        (None, 59_999, 20_000),
        *((key, key + 20_000, 2) for key in range(20_000)),
    ]
    assert collect_sorted_rows(latest_df) == expected
    assert max_repartition_count(latest_df) >= 30
    assert count_shuffled_rows(latest_df) < 41_000


def test_ledger_samples_ids_once_and_still_sorts_small_partitions(
    spark, lake, small_tasks, monkeypatch
):
    sales = make_sales(spark, 20_000, transaction_id="nullif(id, 0)")
    ledger = SalesLedger(lake)
    sample_calls = []
    original_sample = type(sales).sample

    def spy_sample(df, *args, **kwargs):
        sample_calls.append(df)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(type(sales), "sample", spy_sample)
    for _ in range(2):
        ledger.merge(sales, "may")
    ledger_df = ledger.read().select("transaction_id", "line_id")
    assert len(sample_calls) == 3
    assert collect_sorted_rows(ledger_df) == [(n, n) for n in range(1, 20_000)]
    assert collect_sorted_rows(ledger.unidentified.read().select("line_id")) == [(0,)]
    assert max_repartition_count(ledger_df) >= 39


@pytest.mark.parametrize("n_bits", [128, 2**26])
def test_split_repeated_profile_covers_hot_keys_and_bitmap_collisions(
    spark, monkeypatch, n_bits
):
    monkeypatch.setattr("assaylake.operators.grouping.FILTER_BITS", n_bits)
    key_expr = "CASE WHEN id < 40000 THEN id % 38000 WHEN id < 50000 THEN -1 END AS key"
    repeated_df, unique_df, profile = split_repeated(
        spark.range(50_001).selectExpr(key_expr), "key"
    )
    n_candidates, n_with_key = repeated_df.agg(F.count("*"), F.count("key")).first()
    assert (n_candidates - n_with_key, n_candidates + unique_df.count()) == (1, 50_001)
    assert profile.n_rows == pytest.approx(n_with_key, rel=0.15)
    assert len(profile.frequent) == 1


def test_deduplication_uses_small_partitions_and_preaggregates_large_groups(
    spark, small_tasks
):
    sales = make_sales(
        spark,
        60_000,
        transaction_id="CASE WHEN id < 2 THEN NULL WHEN id < 40000 THEN id ELSE 2 END",
        quantity="IF(id < 40000, '1', '2')",
    )
    groups = dedup_sales(sales).groupBy("n_copies", "n_versions")
    assert collect_sorted_rows(groups.agg(F.count("*"), F.min("line_id"))) == [
        (1, 1, 39_999, 0),
        (1, 2, 1, 2),
        (20_000, 2, 1, 40_000),
    ]
    deduplicated_df = keep_first_occurrences(materialize(sales))
    assert max_repartition_count(deduplicated_df) >= 30
    assert count_shuffled_rows(deduplicated_df) < 41_000


def test_stream_deduplication_reads_batch_once_and_joins_only_existing_dates(
    spark, lake, tmp_path, monkeypatch
):
    n_read = spark.sparkContext.accumulator(0)
    shuffle_counts = []
    original_append = ParquetTable.append

    def count_row(row):
        n_read.add(1)
        return row

    def spy_append(table, df):
        shuffle_counts.append(count_shuffled_rows(df))
        original_append(table, df)

    job = SalesDeduplication(LandingZone(spark, str(tmp_path / "inbox")), lake)
    job.store(make_sales(spark, 10), batch_id=0)
    sales = make_sales(spark, 5000, sale_date="IF(id < 20, '2026-05-01', '2026-05-02')")
    monkeypatch.setattr(ParquetTable, "append", spy_append)
    job.store(
        spark.createDataFrame(sales.coalesce(2).rdd.map(count_row), sales.schema),
        batch_id=1,
    )
    assert n_read.value == 5000
    assert shuffle_counts[0] < 5500
    assert collect_sorted_rows(job.read().select("transaction_id")) == [
        (n,) for n in range(5000)
    ]


def test_stream_deduplication_handles_null_ids_duplicates_and_empty_batches(
    spark, lake, tmp_path
):
    job = SalesDeduplication(LandingZone(spark, str(tmp_path / "inbox")), lake)
    sales = make_sales(spark, 4, transaction_id="IF(id < 2, NULL, 7)")
    for batch_id, batch_df in (
        (0, sales.limit(0)),
        (1, sales),
        (1, sales.union(sales)),
    ):
        job.store(batch_df, batch_id)
    deduplicated_df = job.read().select("transaction_id", "total")
    assert collect_sorted_rows(deduplicated_df) == [(None, 10), (None, 10), (7, 10)]


def test_stream_cleaning_does_not_cache_micro_batches(
    spark, lake, frame, tmp_path, monkeypatch
):
    plans = []
    original_replace_partition = ParquetTable.replace_partition

    def spy_replace_partition(table, value, df):
        plans.append(final_plan(df))
        original_replace_partition(table, value, df)

    monkeypatch.setattr(ParquetTable, "replace_partition", spy_replace_partition)
    raw_df = frame(
        "sales_feed",
        [(n, None, n, "2026-05-01", 1, "Lamp", str(n), "1") for n in (0, 1)],
    )
    job = SalesCleaning(LandingZone(spark, str(tmp_path / "inbox")), lake)
    job.store(raw_df, batch_id=0)
    assert collect_sorted_rows(job.read().select("line_id", "zone")) == [
        (0, "quarantine"),
        (1, "silver"),
    ]
    assert ["InMemoryRelation" in plan for plan in plans] == [False, False]
