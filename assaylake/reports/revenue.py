"""Revenue reports by client, product and time.

Sales are heavily skewed toward one client, the walk-in counter. To avoid a skewed join, they are
either pre-aggregated per client or joined to the client table with `lookup_join`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.feeds.clients import CLIENT_ATTRIBUTES, is_delete
from assaylake.functions.figures import money_sum, percent, safe_ratio, sum_if
from assaylake.operators.grouping import reduce_by_key
from assaylake.operators.joins import lookup_join
from assaylake.operators.ranking import top_n_per_group, last_per_key
from assaylake.scratch import materialize

TOP_PRODUCTS = 5


def sales_totals(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate `revenue` and `n_sales` by `keys`."""
    return sales.groupBy(*keys).agg(
        money_sum("total").alias("revenue"), F.count("*").alias("n_sales")
    )


def rollup_exprs() -> list[Column]:
    """Return the aggregate expressions that roll `sales_totals` up to a coarser grain."""
    return [money_sum("revenue").alias("revenue"), F.sum("n_sales").alias("n_sales")]


def sales_with_clients(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Enrich sales with client attributes, dropping sales of unknown clients."""
    return lookup_join(sales, clients, ["client_id"]).select(
        *sales.columns, *CLIENT_ATTRIBUTES
    )


def daily_revenue_by_country(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Aggregate the sales of known clients by `day` and country."""
    per_client = sales_totals(sales, "client_id", F.col("sale_date").alias("day"))
    return (
        per_client.join(clients, "client_id")
        .groupBy("day", "country")
        .agg(*rollup_exprs())
    )


def revenue_by_country_as_of(
    sales: DataFrame, clients: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return monthly totals by the client's country as of the start of the sale date.

    Client states and sales are each reduced to one row per client and day, then unioned into one
    timeline. This avoids a range join for the as-of lookup and keeps window partitions small.
    """
    valid_from = F.date_add(
        F.to_date(F.col("edited_at") - F.expr("INTERVAL 1 MICROSECOND")), 1
    )
    daily_changes = changes.select(
        "client_id",
        valid_from.alias("day"),
        "edited_at",
        "edit_id",
        F.struct((~is_delete()).alias("known"), "country").alias("state"),
    )
    daily_states = last_per_key(
        daily_changes, ["client_id", "day"], ["edited_at", "edit_id"]
    )
    initial_states = clients.select(
        "client_id", F.struct(F.lit(True).alias("known"), "country").alias("state")
    )
    # Nulls sort first, so the snapshot precedes all days and each day's state precedes its sales.
    by_client = Window.partitionBy("client_id").orderBy("day", "n_sales")
    return (
        sales_totals(sales, "client_id", F.col("sale_date").alias("day"))
        .unionByName(daily_states, allowMissingColumns=True)
        .unionByName(initial_states, allowMissingColumns=True)
        .withColumn("state", F.last("state", ignorenulls=True).over(by_client))
        .filter(F.col("n_sales").isNotNull() & F.col("state.known"))
        .groupBy(F.trunc("day", "month").alias("month"), "state.country")
        .agg(*rollup_exprs())
    )


def revenue_reconciliation(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Split daily revenue by whether the client is known and has a country."""
    countries = clients.select(
        "client_id", F.col("country").isNotNull().alias("has_country")
    )
    has_country = F.col("has_country")
    revenue = F.col("revenue")
    return (
        sales_totals(sales, "client_id", F.col("sale_date").alias("day"))
        .join(countries, "client_id", "left")
        .groupBy("day")
        .agg(
            money_sum(revenue).alias("revenue"),
            money_sum(F.when(has_country, revenue)).alias("with_country"),
            money_sum(F.when(~has_country, revenue)).alias("without_country"),
            money_sum(F.when(has_country.isNull(), revenue)).alias("unknown_client"),
            sum_if(has_country.isNull(), "n_sales").alias("n_unknown"),
        )
    )


def revenue_cube(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Cube sales totals and distinct client counts by month, country, segment and product.

    `rolled_up` is the grouping id, with bit values 8, 4, 2 and 1 for those dimensions. A client has
    one country and one segment, so client counts are additive over both. They are also additive
    over month and product if only the client's first month or product is counted. Sales are
    therefore shuffled once, by client, and only the finest-grain aggregates are cubed.
    """
    dimensions = ["month", "country", "segment", "product"]

    def is_first(*rolled_up: str) -> Column:
        keys = (name for name in ("month", "product") if name not in rolled_up)
        return (
            F.row_number().over(
                Window.partitionBy("client_id", *keys).orderBy(*rolled_up)
            )
            == 1
        )

    def aggregate_by_client(df: DataFrame) -> DataFrame:
        return (
            sales_totals(df, "client_id", "month", "product")
            .withColumn("first_of_all", is_first("month", "product"))
            .withColumn("first_product", is_first("product"))
            .withColumn("first_month", is_first("month"))
            .join(clients.select("client_id", "country", "segment"), "client_id")
        )

    month = F.trunc("sale_date", "month").alias("month")
    monthly = materialize(sales.select("client_id", month, "product", "total"))
    first_row_flags = ("first_of_all", "first_product", "first_month")
    all_months = F.grouping("month") == 1
    all_products = F.grouping("product") == 1
    n_clients = (
        F.when(all_months & all_products, F.sum("first_of_all"))
        .when(all_products, F.sum("first_product"))
        .when(all_months, F.sum("first_month"))
        .otherwise(F.sum("n_clients"))
    )
    return (
        reduce_by_key(monthly, ["client_id"], aggregate_by_client)
        .groupBy(*dimensions)
        .agg(
            *rollup_exprs(),
            F.count("*").alias("n_clients"),
            *(F.count_if(name).alias(name) for name in first_row_flags),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *rollup_exprs(),
            n_clients.alias("n_clients"),
        )
        .select("rolled_up", *dimensions, "revenue", "n_sales", "n_clients")
    )


def top_products_by_country(
    sales: DataFrame, clients: DataFrame, n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each country's top `n` products by revenue, with their share of its total."""
    by_product = materialize(
        lookup_join(sales, clients.select("client_id", "country"), ["client_id"])
        .groupBy("country", "product")
        .agg(money_sum("total").alias("revenue"))
    )
    top_products = top_n_per_group(
        by_product, ["country"], [F.desc("revenue"), "product"], n
    )
    country_totals = by_product.groupBy("country").agg(
        money_sum("revenue").alias("whole")
    )
    country_revenue = F.max("whole").over(Window.partitionBy("country"))
    return (
        top_products.unionByName(country_totals, allowMissingColumns=True)
        .withColumn("share_pct", percent(F.col("revenue"), country_revenue))
        .filter(F.col("position").isNotNull())
        .select("country", "position", "product", "revenue", "share_pct")
    )


def daily_sales_trend(sales: DataFrame) -> DataFrame:
    """Return gap-filled daily totals with a 7-day mean, month-to-date and week-over-week change.

    The windows run over one row per calendar day.
    """
    by_day = Window.orderBy("day")
    day, revenue = F.col("day"), F.col("revenue")
    fill_end_date = F.coalesce(F.date_sub(F.lead(day).over(by_day), 1), day)
    week = by_day.rowsBetween(-6, 0)
    revenue_week_ago = F.lag(revenue, 7).over(by_day)
    month_to_date = Window.partitionBy(F.trunc(day, "month")).orderBy(day)

    def zero_fill(name: str) -> Column:
        return F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)

    return (
        sales_totals(sales, F.col("sale_date").alias("day"))
        .withColumn("through", fill_end_date)
        .select(
            F.posexplode(F.sequence(day, "through")).alias("offset", "day"),
            revenue,
            "n_sales",
        )
        .select(day, zero_fill("revenue"), zero_fill("n_sales"))
        .withColumns(
            {
                "revenue_7d_avg": safe_ratio(
                    F.sum(revenue).over(week), F.count("*").over(week)
                ),
                "month_to_date": F.sum(revenue).over(month_to_date),
                "week_change_pct": percent(
                    revenue - revenue_week_ago, revenue_week_ago
                ),
            }
        )
    )
