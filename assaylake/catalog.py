"""Registry of the queries and streaming jobs that the CLI can run, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from assaylake.functions import queries as function_queries
from assaylake.models import queries as model_queries
from assaylake.operators import queries as rule_queries
from assaylake.plans import backfills
from assaylake.plans import queries as lake_queries
from assaylake.reports import queries as report_queries
from assaylake.sources import queries as source_queries
from assaylake.streaming.activity import EventCounts, UserSessions
from assaylake.streaming.carts import AbandonedCarts, OpenCarts
from assaylake.streaming.job import StreamJob
from assaylake.streaming.monitoring import ErrorAlerts, FeedHealth
from assaylake.streaming.sales import CountryRevenue, SalesCleaning, SalesDeduplication

Query = Callable[[SparkSession, str], DataFrame]


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    """Find public functions defined in `module` that take `data_dir` and return a DataFrame."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


QUERIES: dict[str, Query] = {
    **_discover_queries(lake_queries),
    **_discover_queries(backfills),
    **_discover_queries(source_queries),
    **_discover_queries(report_queries),
    **_discover_queries(model_queries),
    **_discover_queries(rule_queries),
    **_discover_queries(function_queries),
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "silver_sales": SalesCleaning,
    "dedup_sales": SalesDeduplication,
    "revenue_by_country": CountryRevenue,
    "data_health": FeedHealth,
    "error_alerts": ErrorAlerts,
    "event_counts": EventCounts,
    "user_sessions": UserSessions,
    "abandoned_carts": AbandonedCarts,
    "open_carts": OpenCarts,
}
