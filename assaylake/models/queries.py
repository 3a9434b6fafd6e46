"""Entry points that train and run each model on the raw tables in a data directory.

The default dates hold out the last weeks before 2026-07-06, so that predictions can be evaluated
against actual outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.feeds import LOGS, SALES
from assaylake.feeds.clients import read_clients
from assaylake.models import (
    anomalies,
    churn,
    clusters,
    forecast,
    recommendations,
    segments,
)


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into five clusters by recency, frequency and monetary value."""
    return clusters.cluster_clients(SALES.read_valid(spark, data_dir))


def client_churn(
    spark: SparkSession, data_dir: str, today: date = date(2026, 6, 8)
) -> DataFrame:
    """Predict each client's probability of making no purchase in the next four weeks."""
    return churn.client_churn(SALES.read_valid(spark, data_dir), today)


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, today: date = date(2026, 6, 22)
) -> DataFrame:
    """Forecast each product's daily sales for the next two weeks, alongside the actuals."""
    return forecast.daily_sales_forecast(SALES.read_valid(spark, data_dir), today)


def product_recommendations(
    spark: SparkSession, data_dir: str, today: date = date(2026, 6, 1)
) -> DataFrame:
    """Recommend five products to each client that they have not bought yet."""
    past_sales = SALES.read_valid(spark, data_dir).filter(F.col("sale_date") < today)
    return recommendations.recommend_products(past_sales)


def segment_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's segment from their purchases, alongside the stored segment."""
    sales = SALES.read_valid(spark, data_dir)
    return segments.predict_segments(sales, read_clients(spark, data_dir))


def log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a service's log volume or level distribution was anomalous."""
    return anomalies.detect_log_anomalies(LOGS.read_valid(spark, data_dir))
