"""Tests for sampling, sketches and the Markov chain against exact reference results."""

from collections import defaultdict
from decimal import Decimal

import pytest

from assaylake.reports import queries
from assaylake.reports.site import purchase_probabilities
from assaylake.reports.sketches import basket_quantiles
from tests.comparing import reference_rows, collect_rows, collect_sorted_rows


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_estimated_users_are_within_five_percent(spark, data_dir):
    exact_counts = reference_rows(
        """
        SELECT grain, coalesce(start, min(ts))::DATE, count(*), count(DISTINCT user_id)
        FROM (SELECT *, if(grain = 'all', NULL, date_trunc(grain, ts)) AS start
              FROM valid_events, unnest(['day', 'week', 'month', 'all']) AS grains(grain))
        GROUP BY grain, start
        """,
        data_dir,
    )
    estimates = collect_sorted_rows(queries.approx_active_users(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    for (*_, estimate), (*_, exact) in zip(estimates, exact_counts, strict=True):
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_basket_quantiles_preserve_decimal_precision_for_large_totals(frame):
    total = Decimal("123456789012345678.91")
    sales = frame("client_id bigint, total decimal(29,2)", [(1, total)])
    quantiles = basket_quantiles(sales, frame("crm_clients", [(1, "", None, "")]), [50])
    assert collect_rows(quantiles) == [(None, 50, 1, total)]


def test_all_heavy_hitters_are_reported_within_error_bounds(spark, data_dir):
    exact_counts = reference_rows(
        """
        SELECT kind, item, count(*), (sum(count(*)) OVER (PARTITION BY kind))::BIGINT
        FROM (SELECT 'client' AS kind, client_id::VARCHAR AS item FROM valid_sales
              UNION ALL SELECT 'product', product FROM valid_sales
              UNION ALL SELECT 'user', user_id::VARCHAR FROM valid_events
              UNION ALL SELECT 'service', service FROM valid_logs)
        GROUP BY kind, item
        """,
        data_dir,
    )
    reported = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_heavy_hitters(spark, data_dir))
    }
    for kind, item, n, n_total in exact_counts:
        if (kind, item) in reported:
            estimate, reported_total = reported.pop((kind, item))
            assert reported_total == n_total and n >= 0.005 * n_total
            assert abs(estimate - n) <= max(1, 0.002 * n_total)
        else:
            assert n < 0.01 * n_total
    assert not reported


def test_audit_sample_is_stratified_uniform_and_deterministic(spark, data_dir):
    strata = reference_rows(
        "SELECT feed, failed_rules, list(line_id ORDER BY line_id) FROM judged_rows "
        "WHERE NOT is_valid GROUP BY ALL",
        data_dir,
    )
    sample = collect_sorted_rows(queries.quarantine_audit_sample(spark, data_dir))
    assert sample == collect_sorted_rows(
        queries.quarantine_audit_sample(spark, data_dir)
    )
    samples_by_stratum = defaultdict(set)
    for feed, line_id, failed_rules, n_stratum, weight in sample:
        samples_by_stratum[feed, failed_rules, n_stratum, weight].add(line_id)
    for feed, failed_rules, ids in strata:
        sample_size = min(len(ids), 50)
        sampled_ids = samples_by_stratum.pop(
            (feed, failed_rules, len(ids), len(ids) / sample_size)
        )
        assert len(sampled_ids) == sample_size and sampled_ids <= set(ids)
        assert (
            len(ids) < 200 or 10 <= len(sampled_ids & set(ids[: len(ids) // 2])) <= 40
        )
    assert not samples_by_stratum


def test_purchase_probabilities_match_fixed_point_iteration(spark, data_dir):
    transitions = defaultdict(dict)
    for event_type, successor, n in reference_rows(
        "SELECT * FROM event_steps", data_dir
    ):
        transitions[event_type][successor] = n
    transitions.pop("purchase", None)
    totals = {
        event_type: sum(counts.values()) for event_type, counts in transitions.items()
    }
    probs = defaultdict(float, purchase=1.0)
    for _ in range(2000):
        for event_type, counts in transitions.items():
            probs[event_type] = (
                sum(n * probs[target] for target, n in counts.items())
                / totals[event_type]
            )
    assert collect_sorted_rows(queries.purchase_chance_by_event(spark, data_dir)) == [
        (
            event_type,
            n,
            transitions[event_type].get("purchase", 0) / n,
            pytest.approx(probs[event_type]),
        )
        for event_type, n in totals.items()
    ]


def test_purchase_probability_is_zero_when_purchase_is_unreachable(frame):
    transitions = [
        ("view", "view", 2),
        ("view", "purchase", 1),
        ("view", "click", 1),
        ("click", None, 3),
    ]
    actual_df = purchase_probabilities(
        frame("event_type string, successor string, count bigint", transitions)
    )
    assert collect_rows(actual_df) == [("click", 3, 0.0, 0.0), ("view", 4, 0.25, 0.5)]
