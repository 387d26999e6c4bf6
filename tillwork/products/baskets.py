"""Market basket analysis. Baskets are never dropped or truncated, regardless of size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.events import order_key
from tillwork.operators.events import filter_not_null
from tillwork.operators.items import sold_lines
from tillwork.operators.joins import null_safe_join, spread, union_all
from tillwork.operators.pairs import count_cooccurring_pairs
from tillwork.sources.scratch import materialize, release, supersede

_COUNT_DIGITS = 13


def basket_pairs(source: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift."""
    order_items = _distinct_order_items(source)
    basket_count = order_items.agg(F.count_distinct("basket")).scalar()
    item_counts = order_items.groupBy("item_id").count()
    pairs = count_cooccurring_pairs(order_items.toDF("group", "member")).toDF(
        "item_a", "item_b", "pair_orders"
    )
    for side in ("a", "b"):
        pairs = null_safe_join(
            pairs, item_counts.toDF(f"item_{side}", f"{side}_orders"), [f"item_{side}"]
        )
    confidence_a_to_b = F.col("pair_orders") / F.col("a_orders")
    return pairs.select(
        "*",
        confidence_a_to_b.alias("confidence_a_to_b"),
        (F.col("pair_orders") / F.col("b_orders")).alias("confidence_b_to_a"),
        (confidence_a_to_b * basket_count / F.col("b_orders")).alias("lift"),
    )


def frequent_item_sets(
    source: DataFrame, min_orders: int = 5, one_in: int = 1000
) -> DataFrame:
    """Return all itemsets in at least ``min_orders`` baskets with support >= ``1 / one_in``.

    Frequent pairs come from ``count_cooccurring_pairs``, which never explodes very large baskets.
    Each iteration then extends only the frequent itemsets by one product. Products are added in
    ascending frequency order, so a best seller that co-occurs with thousands of others does not
    generate a long candidate list. Spark's built-in FP-growth is not used because a basket of a few
    hundred products causes a stack overflow.
    """
    if min_orders < 2:
        raise ValueError(f"min_orders must be at least 2, got {min_orders}")
    order_items = _distinct_order_items(source)
    basket_count = order_items.select("basket").distinct().count()
    is_frequent = F.col("order_count") >= max(
        min_orders, math.ceil(basket_count / one_in)
    )

    # Prefix each product ID with its zero-padded order count so items sort by ascending frequency.
    item_counts = (
        order_items.groupBy("item_id")
        .agg(F.count("*").alias("order_count"))
        .filter(is_frequent)
    )
    item_key = F.format_string(f"%0{_COUNT_DIGITS}d%s", "order_count", "item_id")
    frequent_items = materialize(item_counts.withColumn("item", item_key))
    lines = supersede(
        order_items,
        null_safe_join(order_items, frequent_items, ["item_id"]).select(
            "basket", "item"
        ),
    )
    pairs = count_cooccurring_pairs(lines.toDF("group", "member")).toDF(
        "first", "item", "order_count"
    )
    pairs = materialize(
        pairs.filter(is_frequent).withColumn("prefix", F.array("first"))
    )

    # Each row represents `weight` baskets containing `prefix` and the suffix items in `rest`.
    candidate_pairs = null_safe_join(
        lines.withColumnRenamed("item", "first"), pairs, ["first"]
    )
    by_prefix = candidate_pairs.join(lines, ["basket", "item"], "left_semi").groupBy(
        "basket", "prefix"
    )
    suffixes = by_prefix.agg(
        F.sort_array(F.collect_list("item")).alias("rest"), F.lit(1).alias("weight")
    )
    baskets = materialize(_filter_extendable_prefixes(suffixes))
    levels = [
        frequent_items.withColumn("prefix", F.array().cast("array<string>")),
        pairs,
    ]
    while not baskets.isEmpty():
        baskets = supersede(
            baskets, _extend_prefixes(spread(baskets, "prefix", "rest"))
        )
        candidates = baskets.select("prefix", F.explode("rest").alias("item"), "weight")
        support_counts = candidates.groupBy("prefix", "item").agg(
            F.sum("weight").alias("order_count")
        )
        levels.append(materialize(support_counts.filter(is_frequent)))
        baskets = supersede(baskets, _prune_infrequent_items(baskets, levels[-1]))
    release(lines, baskets)

    itemset = F.array_append("prefix", F.col("item"))
    item_ids = F.sort_array(
        F.transform(itemset, lambda key: F.substr(key, F.lit(_COUNT_DIGITS + 1)))
    )
    return union_all(levels).select(
        item_ids.alias("item_ids"),
        F.array_size(itemset).cast("long").alias("set_size"),
        "order_count",
        (F.col("order_count") / basket_count).alias("support"),
    )


def _distinct_order_items(source: DataFrame) -> DataFrame:
    """Materialize the distinct products in each order."""
    lines = filter_not_null(sold_lines(source, order_key().alias("basket")), "basket")
    return materialize(lines.select("basket", "item_id").distinct())


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Extend each prefix with each item in ``rest``, summing the weights of duplicate rows."""
    exploded = baskets.select("*", F.posexplode("rest").alias("position", "item"))
    return (
        exploded.filter(F.col("position") + 1 < F.array_size("rest"))
        .groupBy(
            F.array_append("prefix", F.col("item")).alias("prefix"),
            F.slice("rest", F.col("position") + 2, F.array_size("rest")).alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _prune_infrequent_items(
    baskets: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Keep only the items in ``rest`` that form a frequent itemset with the row's prefix."""
    extensions = frequent_itemsets.groupBy("prefix").agg(
        F.collect_list("item").alias("allowed")
    )
    joined = null_safe_join(baskets, extensions, ["prefix"])
    return _filter_extendable_prefixes(
        joined.withColumn("rest", F.array_intersect("rest", "allowed"))
    )


def _filter_extendable_prefixes(baskets: DataFrame) -> DataFrame:
    """Keep rows whose ``rest`` can still yield a larger itemset, summing weights of duplicates."""
    extendable = baskets.filter(F.array_size("rest") > 1)
    return extendable.groupBy("prefix", "rest").agg(F.sum("weight").alias("weight"))
