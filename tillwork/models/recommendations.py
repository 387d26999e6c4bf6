"""Recommend products that a buyer has not yet purchased, by category affinity and popularity.

The probability that a buyer chooses a product is their affinity for its category times its
popularity within that category. Affinity is the category's share of the products they have
interacted with, smoothed with a global prior. Products within a category therefore rank the same
for every buyer, so the exact top K can be found among the top few products of each category and
of the global ranking. This avoids a cross join of users and products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.events import PURCHASE, USER, is_event
from tillwork.operators.events import filter_not_null
from tillwork.operators.items import product_lines
from tillwork.operators.joins import null_safe_join, repeat_rows
from tillwork.operators.ordered import BucketedWindow, running_sum
from tillwork.products.history import product_dimension
from tillwork.sources.scratch import materialize

# Weight of the global category prior, as a pseudo-count of the buyer's product interactions.
GLOBAL_PRIOR_WEIGHT = 3.0

# Salt products of equal popularity into this many buckets so no single task ranks them all.
_NUM_SALT_BUCKETS = 64


def recommend_products(
    shop_events: DataFrame, cutoff_date: str = "20210101", top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` products bought by others for each user who bought before ``cutoff_date``.

    For a given user, ``score`` is proportional to the modelled probability of choosing the product.
    """
    train_events = filter_not_null(
        shop_events.filter(F.col("event_date") < cutoff_date), USER
    )
    interactions = materialize(
        product_lines(train_events, USER, "event_name")
        .groupBy(USER, "item_id")
        .agg((F.count_if(is_event(PURCHASE)) > 0).alias("bought"))
    )
    categories = product_dimension(train_events).select(
        "item_id", F.col("item_category").alias("shelf")
    )
    products = materialize(
        interactions.groupBy("item_id")
        .agg(F.count("*").alias("shoppers"), F.bool_or("bought").alias("sold"))
        .join(categories, "item_id")
    )
    candidate_ranks = repeat_rows(
        _compute_category_affinities(interactions, products, top_k), "depth", "place"
    )
    candidates = (
        null_safe_join(
            candidate_ranks, _rank_by_popularity(products), ["shelf", "place"]
        )
        .groupBy(USER, "item_id")
        .agg(F.max(F.col("shoppers") * F.col("weight")).alias("score"))
        .join(interactions.filter("bought"), [USER, "item_id"], "left_anti")
    )
    rank = F.row_number().over(
        Window.partitionBy(USER).orderBy(F.desc("score"), "item_id")
    )
    top_candidates = candidates.withColumn("rank", rank).filter(F.col("rank") <= top_k)
    return top_candidates.select(
        USER, F.col("rank").cast("long").alias("list_rank"), "item_id", "score"
    )


def _explode_category_scopes(products: DataFrame) -> DataFrame:
    """Emit each row twice: once for its category and once for the global scope (null ``shelf``)."""
    return products.withColumn("shelf", F.explode(F.array("shelf", F.lit(None))))


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Rank sold products within their category and globally; ``place`` 1 is the most popular."""
    salted = _explode_category_scopes(products.filter("sold")).withColumn(
        "lane", F.pmod(F.hash("item_id"), _NUM_SALT_BUCKETS)
    )
    bucket_cols = ["shoppers", "lane"]
    window = BucketedWindow(
        ["shelf"], [*bucket_cols, "item_id"], F.struct(*bucket_cols), descending=True
    )
    ranked = window.with_preceding(salted, ahead=running_sum(F.lit(1)))
    return ranked.select(
        "shelf", (F.col("ahead") + 1).alias("place"), "item_id", "shoppers"
    )


def _compute_category_affinities(
    interactions: DataFrame, products: DataFrame, top_k: int
) -> DataFrame:
    """Compute the affinity ``weight`` and candidate ``depth`` per buyer and category scope.

    ``weight`` multiplies a product's shopper count to give its score. ``depth`` is the number of
    candidates needed to leave ``top_k`` after excluding the buyer's own purchases.
    """
    categorized = null_safe_join(
        interactions, products.select("item_id", "shelf"), ["item_id"]
    )
    user_counts = (
        _explode_category_scopes(categorized)
        .groupBy(USER, "shelf")
        .agg(F.count("*").alias("met"), (F.count_if("bought") + top_k).alias("depth"))
    )
    buyers = interactions.filter("bought").select(USER).distinct()
    category_totals = products.groupBy("shelf").agg(F.sum("shoppers").alias("size"))
    user_affinity = F.coalesce(F.col("met") / F.col("size"), F.lit(0.0))
    weight = (
        user_affinity + GLOBAL_PRIOR_WEIGHT / products.agg(F.sum("shoppers")).scalar()
    )
    buyer_counts = null_safe_join(
        null_safe_join(user_counts, buyers, [USER], "left_semi"),
        category_totals,
        ["shelf"],
        "left",
    )
    return buyer_counts.select(USER, "shelf", "depth", weight.alias("weight"))
