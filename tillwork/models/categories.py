"""Predict missing product categories from product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.events import filter_not_null
from tillwork.operators.joins import null_safe_join
from tillwork.products.history import best_label, product_labels
from tillwork.sources.scratch import materialize


def predict_item_category(shop_events: DataFrame) -> DataFrame:
    """Predict each named product's category with a decision list over the tokens in its name.

    Each token maps to its most frequent category, and the highest-confidence matching rule gives
    the prediction. Names with no known token fall back to the majority class. Products whose id
    ends in 0 or 5 are held out as the test set. With one rule per token, the cost does not depend
    on the number of categories.
    """
    labelled = (
        product_labels(shop_events)
        .groupBy("item_id")
        .agg(
            best_label("name", -F.col("lines")).alias("item_name"),
            best_label("category", -F.col("lines")).alias("known_category"),
        )
    )
    split = (
        F.when(F.isnull("known_category"), "unlabelled")
        .when(F.substring("item_id", -1, 1).isin("0", "5"), "test")
        .otherwise("train")
    )
    products = materialize(
        filter_not_null(labelled, "item_name").withColumn("split", split)
    )

    name_tokens = F.regexp_extract_all(
        F.lower("item_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    tokens = products.withColumn("word", F.explode(F.array_distinct(name_tokens)))
    is_training = F.col("split") == "train"
    majority_category = best_label("known_category", -F.col("count"))
    confidence = F.max("count") / (F.sum("count") + 2)
    rules = (
        tokens.filter(is_training)
        .groupBy("word", "known_category")
        .count()
        .groupBy("word")
        .agg(majority_category.alias("category"), confidence.alias("reliability"))
    )
    predictions = (
        null_safe_join(tokens, rules, ["word"])
        .groupBy("item_id")
        .agg(best_label("category", -F.col("reliability")).alias("predicted_category"))
    )
    fallback = (
        products.filter(is_training)
        .groupBy("known_category")
        .count()
        .agg(majority_category)
    )
    predicted_category = F.coalesce("predicted_category", fallback.scalar())
    return products.join(predictions, "item_id", "left").withColumn(
        "predicted_category", predicted_category
    )
