"""Product recommendations by implicit-feedback matrix factorization (ALS) of all purchases."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup_join
from assaylake.operators.ranking import top_n_per_group
from assaylake.operators.windows import with_global_row_number
from assaylake.scratch import materialize

N_RECOMMENDATIONS = 5
ALS_PARAMS = {"rank": 16, "alpha": 4.0, "regParam": 0.1, "maxIter": 8, "seed": 0}
PURCHASES_PER_BLOCK = 2_000_000
# Each iteration shuffles a client's factors to every product block that they bought from, so use
# as few product blocks as task memory allows.
PURCHASES_PER_PRODUCT_BLOCK = 20_000_000
TILE_SIZE = 2048

_SCHEMA = "client_id bigint, position int, product string, score double"


def recommend_products(
    sales: DataFrame, n: int = N_RECOMMENDATIONS, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return the top `n` products that each client has not bought but others have, ranked by score.

    The model is trained on every purchase, with higher confidence for repeat purchases. Every
    product is scored for every client, so a client gets fewer than `n` recommendations only if no
    other product qualifies.
    """
    purchases = materialize(sales.groupBy("client_id", "product").count())
    n_purchases = purchases.count()
    if not n_purchases:
        return sales.sparkSession.createDataFrame([], _SCHEMA)
    clients = materialize(
        with_global_row_number(
            purchases.select("client_id").distinct(), ["client_id"], "user"
        )
    )
    products = materialize(
        with_global_row_number(
            purchases.select("product").distinct(), ["product"], "item"
        )
    )
    indexed = lookup_join(
        lookup_join(purchases, products, ["product"]), clients, ["client_id"]
    )
    ratings = materialize(
        indexed.select("user", "item", F.log1p("count").alias("rating"))
    )

    model = ALS(
        implicitPrefs=True,
        numUserBlocks=2 + n_purchases // PURCHASES_PER_BLOCK,
        numItemBlocks=2 + n_purchases // PURCHASES_PER_PRODUCT_BLOCK,
        **ALS_PARAMS,
    ).fit(ratings)
    scored = _top_n_per_tile(model, ratings, n, tile_side)
    top_items = materialize(
        top_n_per_group(scored, ["user"], [F.desc("score"), "item"], n)
    )
    recommendations = lookup_join(top_items, products, ["item"]).join(clients, "user")
    return recommendations.select("client_id", "position", "product", "score")


def _top_n_per_tile(
    model: ALSModel, ratings: DataFrame, n: int, tile_side: int
) -> DataFrame:
    """Return each user's top `n` unpurchased items per item block, with one matrix product per tile.

    Purchased items are also grouped by block, so no task holds a user's full purchase history.
    """

    def block_id(id_col: str) -> Column:
        return F.floor(F.col(id_col) / tile_side).alias(f"{id_col}_block")

    def replicate_across_tiles(
        factors: DataFrame, id_col: str, other_col: str
    ) -> DataFrame:
        (max_block,) = ratings.agg(F.max(block_id(other_col))).first()
        other_blocks = F.explode(
            F.sequence(F.lit(0), F.lit(max_block).cast("long"))
        ).alias(f"{other_col}_block")
        materialized = materialize(
            factors.select(F.col("id").cast("long").alias(id_col), "features")
        )
        return materialized.select("*", block_id(id_col), other_blocks)

    def score_tile(users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        user_factors, item_factors = (
            pc.list_flatten(table["features"])
            .to_numpy()
            .reshape(len(table), -1)
            .astype(float)
            for table in (users, items)
        )
        scores = np.round(user_factors @ item_factors.T, 6)
        item_ids = items["item"].to_numpy()
        purchased = users["owned"].combine_chunks()
        purchased_idx = np.searchsorted(item_ids, purchased.flatten().to_numpy())
        scores[pc.list_parent_indices(purchased).to_numpy(), purchased_idx] = -np.inf
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        top_scores = np.take_along_axis(scores, top_idx, axis=1).ravel()
        user_ids = np.repeat(users["user"].to_numpy(), top_idx.shape[1])
        candidates = pa.table(
            {"user": user_ids, "item": item_ids[top_idx.ravel()], "score": top_scores}
        )
        return candidates.filter(np.isfinite(top_scores))

    purchased = ratings.groupBy("user", block_id("item")).agg(
        F.collect_list("item").alias("owned")
    )
    users = replicate_across_tiles(model.userFactors, "user", "item")
    users = users.join(purchased, ["user", "item_block"], "left")
    items = replicate_across_tiles(model.itemFactors, "item", "user")
    tile_keys = ["user_block", "item_block"]
    tiles = users.groupBy(*tile_keys).cogroup(items.groupBy(*tile_keys))
    return tiles.applyInArrow(score_tile, "user bigint, item bigint, score double")
