"""Tests for model quality on held-out data and for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylake.feeds import SALES
from assaylake.feeds.clients import read_clients
from assaylake.models import (
    anomalies,
    churn,
    clusters,
    forecast,
    queries,
    recommendations,
    segments,
)
from tests.comparing import (
    parse_timestamp,
    reference_rows,
    collect_rows,
    collect_sorted_rows,
)

SALES_SCHEMA = "client_id bigint, sale_date date, price int, quantity int, total int"


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def has_patterns(data_dir, medium_dir) -> bool:
    """Only the medium dataset has learnable patterns; the others check output structure only."""
    return data_dir == medium_dir


def test_clusters_have_low_within_cluster_variance(spark, data_dir, has_patterns):
    rows = collect_sorted_rows(queries.client_clusters(spark, data_dir))
    sql = "SELECT client_id, n_sales, revenue, recency_days FROM client_activity"
    assert [row[:4] for row in rows] == reference_rows(sql, data_dir)
    labels = np.array([row[4] for row in rows])
    assert set(labels) == (set(range(5)) if rows else set())
    if has_patterns:
        points = np.array(
            [(math.log(n), math.log(revenue), days) for _, n, revenue, days, _ in rows]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == labels).mean() >= 0.95
        assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_identical_clients_share_a_cluster(frame):
    sales = frame(
        SALES_SCHEMA, [(client, date(2026, 6, 1), 7, 1, 7) for client in range(9)]
    )
    assert collect_rows(
        clusters.cluster_clients(sales).select("cluster").distinct()
    ) == [(0,)]


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_churn_model_beats_constant_baseline_and_matches_recency_auc(
    spark, data_dir, has_patterns
):
    rows = collect_sorted_rows(queries.client_churn(spark, data_dir))
    assert [row[:3] for row in rows] == reference_rows(
        """
        SELECT client_id, DATE '2026-06-08' - max(sale_date) FILTER (sale_date < '2026-06-08'),
               NOT bool_or(sale_date BETWEEN '2026-06-08' AND '2026-07-05')
        FROM valid_sales GROUP BY client_id HAVING min(sale_date) < '2026-06-08'
        """,
        data_dir,
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    if has_patterns:
        _, recency, churned, probability = map(np.array, zip(*rows, strict=True))
        assert ((probability - churned) ** 2).mean() <= 0.75 * churned.var()
        assert (
            area_under_curve(probability, churned)
            >= area_under_curve(recency, churned) - 0.02
        )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, has_patterns):
    start = date(2026, 6, 22)
    sql = "SELECT product, sale_date, count(*) FROM valid_sales GROUP BY ALL"
    daily_sales = reference_rows(sql, data_dir)
    counts = Counter(
        {(product, (day - start).days): n for product, day, n in daily_sales}
    )
    rows = collect_sorted_rows(queries.daily_sales_forecast(spark, data_dir))
    assert [row[:4] for row in rows] == [
        (
            product,
            start + timedelta(offset),
            counts[product, offset],
            counts[product, offset % 7 - 7],
        )
        for product in sorted({product for product, offset in counts if offset < 0})
        for offset in range(14)
    ]
    assert all(0 <= row[4] < math.inf for row in rows)
    if has_patterns:
        actual, baseline, predicted = np.array([row[2:] for row in rows]).T
        assert ((predicted - actual) ** 2).sum() <= 0.75 * (
            (baseline - actual) ** 2
        ).sum()
        assert (
            abs((predicted - actual).reshape(-1, 14).sum(axis=0)).sum()
            <= 0.2 * actual.sum()
        )


@pytest.mark.parametrize(
    "model, outcome",
    [(churn.client_churn, "churned"), (forecast.daily_sales_forecast, "actual")],
)
def test_future_sales_do_not_leak_into_predictions(spark, small_dir, model, outcome):
    cutoff = date(2026, 6, 8)
    sales = SALES.read_valid(spark, small_dir)
    with_future = collect_sorted_rows(model(sales, cutoff).drop(outcome))
    without_future = collect_sorted_rows(
        model(sales.filter(F.col("sale_date") < cutoff), cutoff).drop(outcome)
    )
    assert with_future == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-5)) for row in without_future
    ]


def test_recommendations_are_new_complete_and_beat_best_sellers(
    spark, data_dir, has_patterns
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    sql = (
        "SELECT DISTINCT client_id, product, sale_date < '2026-06-01' FROM valid_sales"
    )
    for client, product, is_train in reference_rows(sql, data_dir):
        (train if is_train else holdout)[client].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    recs = defaultdict(list)
    for client, *rec in collect_sorted_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        recs[client].append(rec)
    assert recs.keys() <= train.keys()

    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for client, purchased in train.items():
        candidates = [product for product in best_sellers if product not in purchased]
        ranks, products, scores = ([rec[i] for rec in recs[client]] for i in range(3))
        assert ranks == list(range(1, len(candidates[:5]) + 1))
        assert len(set(products) & set(candidates)) == len(ranks)
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
        hits += not holdout[client].isdisjoint(products)
        baseline_hits += not holdout[client].isdisjoint(candidates[:5])
    assert not has_patterns or hits >= 1.5 * baseline_hits > 0


def test_recommendations_do_not_depend_on_tile_size(frame):
    purchases = [
        (client, f"p{client % 3}{n}")
        for client in range(30)
        for n in range(5)
        if n != client % 5
    ]
    sales = frame("client_id bigint, product string", purchases)
    recs = collect_sorted_rows(
        recommendations.recommend_products(sales, n=1, tile_side=4)
    )
    assert [row[:3] for row in recs] == [(c, 1, f"p{c % 3}{c % 5}") for c in range(30)]


def test_forecast_covers_weekday_with_only_old_sales(frame):
    sales = frame("product string, sale_date date", [("Lamp", date(2026, 1, 5))] * 4)
    predictions = collect_sorted_rows(
        forecast.daily_sales_forecast(sales, date(2026, 6, 22), horizon=2)
    )
    assert [row[-1] for row in predictions] == [4, 0]


@pytest.mark.parametrize("n_segments", [17, 40])
def test_many_separable_segments_are_classified_correctly(frame, n_segments):
    ids = range(4 * n_segments)
    sales = frame(
        "client_id bigint, price bigint, quantity int",
        [(i, 2 ** (i // 4), 1) for i in ids] * 3,
    )
    labels = [f"S{i // 4}" for i in ids]

    def predict(train_labels: list[str]) -> list[str]:
        clients = frame(
            "client_id bigint, segment string", list(enumerate(train_labels))
        )
        return [
            row[2]
            for row in collect_sorted_rows(segments.predict_segments(sales, clients))
        ]

    assert predict(labels) == labels
    assert predict(["S9", *labels[1:]])[0] == "S0"


def test_client_label_does_not_leak_into_own_prediction(spark, small_dir):
    sales = SALES.read_valid(spark, small_dir)
    clients = read_clients(spark, small_dir)
    is_most_active = F.col("client_id") == sales.agg(F.mode("client_id")).first()[0]

    def predict_with_label(label: str | None) -> str:
        segment = F.when(is_most_active, F.lit(label)).otherwise(F.col("segment"))
        predictions = segments.predict_segments(
            sales, clients.withColumn("segment", segment)
        )
        return predictions.filter(is_most_active).first().predicted_segment

    assert len({predict_with_label(label) for label in (None, "Trade", "Unique")}) == 1


def test_sole_labelled_client_gets_null_prediction(frame):
    sales = frame(
        SALES_SCHEMA, [(client, date(2026, 6, 1), 7, 1, 7) for client in (1, 2)]
    )
    clients = frame("client_id bigint, segment string", [(1, "Plus"), (2, None)])
    predictions = segments.predict_segments(sales, clients)
    assert collect_sorted_rows(predictions) == [(1, "Plus", None), (2, None, "Plus")]


def detect_anomalies(frame, counts: list[tuple]):
    logs = frame("ts timestamp, level string, n int", counts)
    service = F.explode(F.array_repeat(F.lit("api"), F.col("n")))
    return anomalies.detect_log_anomalies(logs.withColumn("service", service))


def test_detects_injected_log_anomalies_and_ignores_seasonality(frame):
    rng = np.random.default_rng(3)
    outage = parse_timestamp("2026-06-09 14:00")
    surge = parse_timestamp("2026-06-17 03:00")
    burst = parse_timestamp("2026-06-20 10:00")
    counts = [(parse_timestamp("1999-01-01"), "INFO", 1)]
    for hour in (
        parse_timestamp("2026-06-01") + timedelta(hours=n) for n in range(28 * 24)
    ):
        baseline_rate = (100 if 8 <= hour.hour < 20 else 20) * (
            0.5 if hour.weekday() >= 5 else 1
        )
        n_lines = int(rng.poisson({outage: 0, surge: 100}.get(hour, baseline_rate)))
        n_errors = int(rng.binomial(n_lines, 0.5 if hour == burst else 0.03))
        counts += [(hour, "INFO", n_lines - n_errors), (hour, "ERROR", n_errors)]
    anomalies_df = detect_anomalies(frame, counts).select(
        "period_start", "signal", F.col("score") > 0
    )
    assert collect_sorted_rows(anomalies_df) == [
        (parse_timestamp("1999-01-01"), "stray", None),
        (outage, "volume", False),
        (surge, "volume", True),
        (burst, "error", True),
    ]


@pytest.mark.parametrize("first_hour, n_hours", [(8, 9), (18, 12), (0, 24), (0, 72)])
def test_detects_full_outage_as_single_period(frame, first_hour, n_hours):
    start = parse_timestamp("2026-06-10") + timedelta(hours=first_hour)
    end = start + timedelta(hours=n_hours)
    hours = [parse_timestamp("2026-06-01") + timedelta(hours=n) for n in range(28 * 24)]
    anomalies_df = detect_anomalies(
        frame, [(hour, "INFO", 3) for hour in hours if not start <= hour < end]
    )
    assert [row[:5] for row in collect_rows(anomalies_df)] == [
        ("api", "volume", start, end, 0)
    ]


def test_detects_burst_in_low_volume_service(frame):
    hours = [parse_timestamp("2026-06-01") + timedelta(hours=n) for n in range(28 * 24)]
    lines = [(hour, "INFO", "api") for hour in hours] + [
        (hours[n], "INFO", "cron") for n in (5, 99, 600)
    ]
    logs = frame(
        "ts timestamp, level string, service string",
        lines + [(hours[300], "ERROR", "cron")] * 12,
    )
    anomalies_df = (
        anomalies.detect_log_anomalies(logs)
        .select("service", "period_start", "observed")
        .distinct()
    )
    assert collect_rows(anomalies_df) == [("cron", hours[300], 12)]


def test_log_anomalies_are_rare_and_cover_large_incidents(
    spark, data_dir, has_patterns
):
    flagged = {
        (service, start + n * anomalies.HOUR)
        for service, _, start, end, *_ in collect_rows(
            queries.log_anomalies(spark, data_dir)
        )
        for n in range((end - start) // anomalies.HOUR)
    }
    if has_patterns:
        hourly_errors = reference_rows(
            "SELECT service, hour_start, n_error FROM service_error_rates", data_dir
        )
        bursts = {
            (service, hour)
            for service, hour, n_errors in hourly_errors
            if n_errors >= 15
        }
        assert len(flagged) < 0.05 * len(hourly_errors)
        assert len(bursts & flagged) >= 0.9 * len(bursts) > 0
