"""Product price outlier detection and market basket analysis."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.figures import percent, safe_ratio
from assaylake.operators.cooccurrence import Baskets
from assaylake.operators.joins import lookup_join
from assaylake.operators.quantiles import exact_quantiles
from assaylake.operators.windows import with_global_row_number
from assaylake.scratch import materialize

OUTLIER_FACTOR = 5
MIN_VISITS = 3
MIN_VISITS_PER_MILLE = 2


def price_outliers(sales: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return sales priced `factor` or more times above or below the product's lower median."""
    histogram = materialize(sales.groupBy("product", "price").count())
    medians = exact_quantiles(histogram, ["product"], "price", [50])
    median_prices = materialize(
        medians.select("product", F.col("price").alias("usual_price"))
    )
    price = F.col("price")
    median = F.col("usual_price")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        lookup_join(sales, median_prices, ["product"])
        .select("line_id", "product", price, median, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


class DailyBaskets:
    """The distinct products bought per visit, where a visit is one client on one day."""

    def __init__(self, sales: DataFrame):
        self._items = materialize(
            sales.select("client_id", "sale_date", "product").distinct()
        )
        self.count = self._items.select("client_id", "sale_date").distinct().count()

    def products(self, min_visits: int) -> DataFrame:
        """Return products in at least `min_visits` visits, with their frequency rank as `item`."""
        counts = self._items.groupBy("product").agg((-F.count("*")).alias("rarity"))
        frequent = counts.filter(-F.col("rarity") >= min_visits)
        ranked = with_global_row_number(frequent, ["rarity", "product"], "item")
        return materialize(
            ranked.select("item", "product", (-F.col("rarity")).alias("n_visits"))
        )

    def baskets(self, products: DataFrame) -> Baskets:
        """Encode each visit as a basket of item ids from `products`.

        An itemset is never more frequent than any of its items, so pruning infrequent products
        drops no frequent itemsets.
        """
        encoded = lookup_join(self._items, products, ["product"])
        return Baskets(
            encoded.select(F.struct("client_id", "sale_date").alias("basket"), "item")
        )


def products_bought_together(
    sales: DataFrame, min_visits: int = MIN_VISITS
) -> DataFrame:
    """Return product pairs found in at least `min_visits` visits, with confidence and lift."""
    visits = DailyBaskets(sales)
    products = visits.products(min_visits)
    product_lookup = products.select("item", F.struct("product", "n_visits"))
    first = F.least("a", "b")
    second = F.greatest("a", "b")
    n_visits = F.col("n_baskets")
    confidence = safe_ratio(n_visits, first["n_visits"])
    return (
        visits.baskets(products)
        .pairs()
        .filter(n_visits >= min_visits)
        .join(product_lookup.toDF("item_a", "a"), "item_a")
        .join(product_lookup.toDF("item_b", "b"), "item_b")
        .select(
            first["product"].alias("product_a"),
            second["product"].alias("product_b"),
            n_visits.alias("n_visits"),
            confidence.alias("confidence"),
            safe_ratio(confidence * visits.count, second["n_visits"]).alias("lift"),
        )
    )


def frequent_product_sets(
    sales: DataFrame,
    per_mille: int = MIN_VISITS_PER_MILLE,
    min_visits: int = MIN_VISITS,
) -> DataFrame:
    """Return itemsets of two or more products whose support meets `per_mille` and `min_visits`."""
    visits = DailyBaskets(sales)
    min_support = max(min_visits, math.ceil(visits.count * per_mille / 1000))
    products = visits.products(min_support)
    itemsets = visits.baskets(products).frequent_sets(min_support)
    exploded = itemsets.withColumn("item", F.explode("itemset"))
    return (
        lookup_join(exploded, products.select("item", "product"), ["item"])
        .groupBy("itemset", "n_baskets")
        .agg(
            F.array_join(F.sort_array(F.collect_list("product")), " | ").alias(
                "products"
            )
        )
        .select(
            "products",
            F.size("itemset").alias("set_size"),
            F.col("n_baskets").alias("n_visits"),
            percent(F.col("n_baskets"), F.lit(visits.count)).alias("support_pct"),
        )
    )
