"""Customer segmentation and spend prediction from cleaned events."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.events import USER, when_purchase
from tillwork.functions.numbers import total
from tillwork.marts.blocks import filter_known_user_purchases
from tillwork.models.fitting import with_expected_amount, with_probability
from tillwork.operators.calendar import last_day
from tillwork.operators.events import filter_not_null
from tillwork.sources.scratch import materialize


def cluster_customers(
    events: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Segment buyers with k-means on log-transformed, standardised recency, frequency and spend.

    Clusters are numbered from 0 by ascending spend, so cluster ids are comparable between runs.
    """
    totals = (
        filter_known_user_purchases(events)
        .groupBy(USER)
        .agg(
            F.max("event_date").alias("last_purchase"),
            F.count_distinct("event_date").alias("purchase_days"),
            F.greatest(F.sum("purchase_revenue"), F.lit(0.0)).alias("spend"),
        )
    )
    recency = (
        F.datediff(last_day(events), "last_purchase").cast("long").alias("recency_days")
    )
    buyers = materialize(totals.select(USER, recency, "purchase_days", "spend"))
    if buyers.drop(USER).distinct().count() < 2:
        return buyers.withColumn("cluster", F.lit(0).cast("long"))

    log_features = buyers.withColumn(
        "logs", _log_vector("recency_days", "purchase_days", "spend")
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_features = scaler.fit(log_features).transform(log_features)
    model = KMeans(k=num_clusters, seed=seed, maxIter=200, tol=5e-3).fit(
        scaled_features
    )
    centroid_spends = [centroid[-1] for centroid in model.clusterCenters()]
    ids_by_spend = F.lit(
        sorted(range(len(centroid_spends)), key=centroid_spends.__getitem__)
    )
    cluster = F.array_position(ids_by_spend, F.col("prediction")) - 1
    return model.transform(scaled_features).select(
        *buyers.columns, cluster.alias("cluster")
    )


def predict_customer_spend(
    events: DataFrame,
    as_of: date = date(2020, 9, 21),
    horizon: timedelta = timedelta(weeks=8),
) -> DataFrame:
    """Predict spend over the ``horizon`` starting at ``as_of`` for customers acquired before then.

    Uses a two-part model: the probability of spending times the expected amount given any spend.
    Both are trained on a snapshot from one horizon earlier, with labels observed up to ``as_of``.
    """
    user_days = materialize(
        filter_not_null(events, USER)
        .groupBy(USER, "event_date")
        .agg(F.sum(when_purchase("purchase_revenue")).alias("spend"))
    )
    train_snapshot = materialize(
        _build_customer_snapshot(user_days, as_of - horizon, horizon)
    )
    train_df = _with_features(train_snapshot).withColumn(
        "returned", F.col("actual_spend") > 0
    )
    customers = _with_features(_build_customer_snapshot(user_days, as_of, horizon))
    customers = with_probability(customers, train_df, "returned", "chance")
    customers = with_expected_amount(
        customers, train_df.filter("returned"), "actual_spend", "amount"
    )
    predicted_spend = F.round(F.col("chance") * F.col("amount"), 4).alias(
        "predicted_spend"
    )
    return customers.select(
        USER, "recency_days", "past_spend", "actual_spend", predicted_spend
    )


def _build_customer_snapshot(
    user_days: DataFrame, as_of: date, horizon: timedelta
) -> DataFrame:
    """Aggregate each customer's history before ``as_of`` and spend over the next ``horizon``."""
    event_date = F.col("event_date")
    spend = F.col("spend")
    visit_date = F.when(event_date < as_of, event_date)
    purchase_date = F.when(spend.isNotNull(), visit_date)
    customers = user_days.groupBy(USER).agg(
        F.datediff(F.lit(as_of), F.max(purchase_date))
        .cast("long")
        .alias("recency_days"),
        F.datediff(F.lit(as_of), F.max(visit_date)).alias("days_since_visit"),
        F.count(purchase_date).alias("purchase_days"),
        F.count(visit_date).alias("visit_days"),
        total(F.when(event_date < as_of, spend)).alias("past_spend"),
        total(
            F.when((event_date >= as_of) & (event_date < as_of + horizon), spend)
        ).alias("actual_spend"),
    )
    return customers.filter("purchase_days > 0")


def _with_features(customers: DataFrame) -> DataFrame:
    avg_spend = F.greatest(F.col("past_spend") / F.col("purchase_days"), F.lit(0.0))
    feature_cols = (
        "recency_days",
        "days_since_visit",
        "purchase_days",
        "visit_days",
        avg_spend,
    )
    return customers.withColumn("features", _log_vector(*feature_cols))


def _log_vector(*cols: Column | str) -> Column:
    return array_to_vector(F.array(*map(F.log1p, cols)))
