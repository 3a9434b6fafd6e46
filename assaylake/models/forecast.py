"""Forecasts of each product's daily sale count for the coming weeks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.figures import safe_ratio
from assaylake.scratch import materialize

HORIZON_DAYS = 14
LEVEL_HALF_LIFE_DAYS = 28
SHARE_HALF_LIFE_DAYS = 56


def daily_sales_forecast(
    sales: DataFrame, start: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the daily `forecast` from `start`, with `actual` sales and a seasonal naive `baseline`.

    Per-product sales are too sparse to model individually, so the forecast is top-down: the shop's
    median sales for that weekday, which is robust to holidays and promotions, times the product's
    share of all sales. Both use the full history with exponentially decaying weights. The baseline
    repeats the week before `start`. Sales on or after `start` are used only to compute `actual`.
    """
    offset, count = F.col("offset"), F.col("count")
    daily_counts = materialize(
        sales.groupBy(
            "product", F.datediff("sale_date", F.lit(start)).alias("offset")
        ).count()
    )
    weekday = F.pmod(offset, F.lit(7)).alias("weekday")
    weekday_levels = _weekday_levels(
        daily_counts.filter(offset < 0)
        .groupBy(offset, weekday)
        .agg(F.sum(count).alias("count"))
    )
    weight = F.when(offset < 0, count * F.pow(2.0, offset / SHARE_HALF_LIFE_DAYS))
    entry_in_range = F.when(offset.between(-7, horizon - 1), F.struct(offset, count))
    sales_by_offset = F.map_from_entries(F.collect_list(entry_in_range))
    products = (
        daily_counts.groupBy("product")
        .agg(F.sum(weight).alias("weight"), sales_by_offset.alias("sold"))
        .filter(F.col("weight").isNotNull())
    )
    share = safe_ratio(F.col("weight"), daily_counts.agg(F.sum(weight)).scalar())

    def lookup_sales(day_offset: Column) -> Column:
        return F.coalesce(F.try_element_at("sold", day_offset), F.lit(0))

    return (
        products.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
        )
        .withColumn("weekday", weekday)
        .join(F.broadcast(weekday_levels), "weekday", "left")
        .select(
            "product",
            F.date_add(F.lit(start), offset).alias("day"),
            lookup_sales(offset).alias("actual"),
            lookup_sales(F.col("weekday") - 7).alias("baseline"),
            F.coalesce(share * F.col("level"), F.lit(0.0)).alias("forecast"),
        )
    )


def _weekday_levels(daily_totals: DataFrame) -> DataFrame:
    """Return the recency-weighted median `count` for each `weekday`, given one row per day."""
    window = Window.partitionBy("weekday")
    age_days = F.max("offset").over(window) - F.col("offset")
    cum_weight = F.sum("weight").over(window.orderBy("count"))
    total_weight = F.sum("weight").over(window)
    return (
        daily_totals.withColumn("weight", F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS))
        .withColumn("upper", F.when(2 * cum_weight >= total_weight, F.col("count")))
        .groupBy("weekday")
        .agg(F.min("upper").alias("level"))
    )
