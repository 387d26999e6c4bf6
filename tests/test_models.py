"""Tests for model accuracy against baselines on held-out data, data leakage and edge cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_cleaned_events,
    make_event,
    make_df,
    item,
    run_sql,
    tuples,
)
from tillwork import inputs
from tillwork.functions.days import format_date_string
from tillwork.models import (
    categories,
    customers,
    forecast,
    propensity,
    queries,
    recommendations,
)
from tillwork.models.fitting import PRIOR_STRENGTH, with_expected_amount


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def roc_auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def assert_all_rows_satisfy(df, condition):
    assert df.where(f"({condition}) IS NOT TRUE").collect() == []


def test_propensity_scores_every_started_session(spark, data_dir):
    scored_df = queries.purchase_propensity(spark, data_dir)
    assert_matches_sql(scored_df.drop("probability"), data_dir, "${started_sessions}")
    assert_all_rows_satisfy(scored_df, "probability BETWEEN 0 AND 1")


def test_propensity_is_calibrated_and_beats_per_medium_baseline(spark, large_dir):
    sessions = queries.purchase_propensity(spark, large_dir).toPandas()
    sessions = sessions.merge(run_sql(large_dir, "${session_media}").to_pandas())
    train = sessions[sessions.split == "train"]
    test = sessions[sessions.split == "test"]
    baseline = test.medium.map(train.groupby("medium").purchased.mean())
    assert train.probability.mean() == pytest.approx(train.purchased.mean(), abs=0.002)
    assert (
        roc_auc(test.probability, test.purchased)
        > roc_auc(baseline, test.purchased) + 0.01
    )


def test_propensity_does_not_leak_future_events(spark, messy_dir):
    events = inputs.read_cleaned_events(spark, messy_dir)
    last_day = events.agg(F.max("event_date")).first()[0]
    truncated_events = events.where(
        f"event_date < '{last_day}' OR event_name = 'session_start'"
    )
    full_scores_df = propensity.predict_purchase_propensity(events).drop("purchased")
    truncated_scores_df = propensity.predict_purchase_propensity(truncated_events).drop(
        "purchased"
    )
    assert_rows(full_scores_df, tuples(truncated_scores_df), 1e-6)


def test_models_run_after_spark_session_uses_observation(spark, messy_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    for query in (queries.predict_customer_spend, queries.customer_clusters):
        assert query(session, messy_dir).collect()


def test_models_handle_single_customer(spark):
    rows = [
        make_event("20200601", 1, name, "A", 1, 5)
        for name in ("session_start", "purchase")
    ]
    events = make_cleaned_events(spark, rows)
    assert propensity.predict_purchase_propensity(events).first().probability == 1
    assert customers.predict_customer_spend(events).first().predicted_spend == 0
    assert customers.cluster_customers(events).first().cluster == 0


def test_every_buyer_is_assigned_a_cluster(spark, data_dir):
    clustered_df = queries.customer_clusters(spark, data_dir)
    assert_matches_sql(clustered_df.drop("cluster"), data_dir, "${buyer_measures}")
    assert_all_rows_satisfy(clustered_df, "cluster BETWEEN 0 AND 4")


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_clusters_converge_with_lower_inertia_than_spend_quintiles(
    spark, request, tables
):
    buyers = queries.customer_clusters(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    buyers = buyers.sort_values(["spend", "user_pseudo_id"], ignore_index=True)
    log_features = np.log1p(buyers[["recency_days", "purchase_days", "spend"]])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(buyers.cluster).mean()
    nearest_cluster = (
        ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_cluster == buyers.cluster).mean() > 0.98
    assert compute_inertia(buyers.cluster) < compute_inertia(
        buyers.index * 5 // len(buyers)
    )


def test_spend_prediction_covers_existing_customers_without_leakage(spark, data_dir):
    predictions_df = queries.predict_customer_spend(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_spend"), data_dir, "${past_and_actual_spend}"
    )
    assert_all_rows_satisfy(predictions_df, "predicted_spend BETWEEN 0 AND 1e300")
    history_df = inputs.read_cleaned_events(spark, data_dir).where(
        "event_date < '2020-09-21'"
    )
    expected_df = customers.predict_customer_spend(history_df).drop("actual_spend")
    assert_rows(predictions_df.drop("actual_spend"), tuples(expected_df))


def test_predicted_spend_ranks_returning_customers_better_than_recency(
    spark, large_dir
):
    predictions = queries.predict_customer_spend(spark, large_dir).toPandas()
    is_returning = predictions.actual_spend > 0
    assert roc_auc(predictions.predicted_spend, is_returning) > roc_auc(
        -predictions.recency_days, is_returning
    )
    assert (
        predictions.predicted_spend.median()
        <= predictions.actual_spend[is_returning].median()
    )


def test_forecast_covers_known_categories_without_leakage(spark, data_dir):
    forecast_df = queries.revenue_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_revenue"), data_dir, "${actual_and_baseline_revenue}"
    )
    assert_all_rows_satisfy(forecast_df, "forecast_revenue BETWEEN 0 AND 1e300")
    history_df = inputs.shop_events(spark, data_dir).where("event_date <= '20210117'")
    expected_df = forecast.forecast_revenue(history_df).drop("actual_revenue")
    assert_rows(forecast_df.drop("actual_revenue"), tuples(expected_df))


def test_forecast_has_lower_absolute_error_than_recent_mean(spark, large_dir):
    forecasts = queries.revenue_forecast(spark, large_dir).toPandas()
    errors = (
        forecasts[["forecast_revenue", "baseline_revenue"]]
        .sub(forecasts.actual_revenue, axis=0)
        .abs()
    )
    assert errors.forecast_revenue.sum() < errors.baseline_revenue.sum()
    assert forecasts.groupby("event_date").forecast_revenue.sum().nunique() == 7


def make_daily_purchases(get_amount, weeks):
    """Build one purchase event per day for `weeks` weeks, ending on the forecast cutoff date."""
    days = (
        date(2021, 1, 17) - timedelta(days=offset) for offset in range(int(7 * weeks))
    )
    return [
        make_event(format_date_string(day), 1, "purchase", "A", 1, get_amount(day))
        for day in days
    ]


def test_weekday_seasonality_uses_full_history(spark):
    def get_amount(day):
        return 80 if day.weekday() == 0 and day < date(2020, 10, 1) else 10

    forecast_df = forecast.forecast_revenue(
        make_df(spark, make_daily_purchases(get_amount, weeks=60))
    )
    monday, tuesday = (
        row.forecast_revenue for row in forecast_df.orderBy("event_date").head(2)
    )
    assert monday > 3 * tuesday


@pytest.mark.parametrize("weeks", [0.5, 1.5, 3.3])
def test_forecast_does_not_zero_fill_days_before_history_starts(spark, weeks):
    forecast_df = forecast.forecast_revenue(
        make_df(spark, make_daily_purchases(lambda day: 10, weeks))
    )
    assert_all_rows_satisfy(
        forecast_df, "forecast_revenue = 10 AND baseline_revenue < 10"
    )


@pytest.mark.parametrize("size", [1, 2, 9, 10])
def test_expected_amount_uses_same_model_for_any_training_size(spark, size):
    df = spark.range(10).withColumn("features", array_to_vector(F.array("id")))
    train_df = df.where(F.col("id") < size).withColumn("spend", F.exp(F.col("id") / 2))
    amounts = dict(
        tuples(with_expected_amount(df, train_df, "spend", "amount").drop("features"))
    )
    # Ridge regularization scales the true slope of 1/2 by data_weight / (data_weight + PRIOR_STRENGTH).
    data_weight = size * np.std(np.arange(size) / 2)
    expected_slope = data_weight / (data_weight + PRIOR_STRENGTH) / 2
    assert amounts[9] / amounts[0] == pytest.approx(np.exp(9 * expected_slope))


def test_every_named_product_is_assigned_a_category_from_training_set(spark, data_dir):
    products_df = queries.predict_item_category(spark, data_dir)
    assert_matches_sql(
        products_df.drop("predicted_category"), data_dir, "${labelled_products}"
    )
    products = products_df.toPandas()
    assert set(products.predicted_category) <= set(
        products.known_category[products.split == "train"]
    )


def test_category_predictions_beat_majority_class_baseline(spark, large_dir):
    products = queries.predict_item_category(spark, large_dir).toPandas()
    majority_class = products.known_category[products.split == "train"].mode()[0]
    test = products[products.split == "test"]
    errors = (test.predicted_category != test.known_category).sum()
    assert errors < (test.known_category != majority_class).sum() / 3


def test_category_predictions_ignore_case_whitespace_and_test_labels(spark):
    items = [
        item("1", name="Red Mug"),
        item("2", name="Blue Mug"),
        item("3", 1, "Red Cap", "Hats"),
    ]
    items += [
        item("5", 1, "  odd CAP ", "Secret"),
        item("6", 1, "", None),
        item("7", 1, "odd", ""),
    ]
    source_df = make_df(
        spark, [make_event("20210101", 1, "view_item", "A", items=items)]
    )
    result_df = categories.predict_item_category(source_df)
    predictions = dict(tuples(result_df.select("item_id", "predicted_category")))
    assert [predictions[item_id] for item_id in "567"] == ["Hats", "Home", "Home"]


def get_items_by_user(data_dir, flag_column):
    items = defaultdict(set)
    for row in run_sql(data_dir, "${shopper_products}").to_pylist():
        if row[flag_column]:
            items[row["user_pseudo_id"]].add(row["item_id"])
    return items


def collect_recommendations(spark, data_dir):
    recs_by_user = defaultdict(list)
    for user, *entry in tuples(queries.product_recommendations(spark, data_dir)):
        recs_by_user[user].append(entry)
    return recs_by_user


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    interactions = get_items_by_user(data_dir, "met_before")
    past_purchases = get_items_by_user(data_dir, "bought_before")
    category = dict(tuples(run_sql(data_dir, "${product_shelves}")))
    item_counts = Counter(
        item_id for items in interactions.values() for item_id in items
    )
    category_counts = Counter(category[item_id] for item_id in item_counts.elements())
    prior = recommendations.GLOBAL_PRIOR_WEIGHT / max(item_counts.total(), 1)

    recs_by_user = collect_recommendations(spark, data_dir)
    assert set(recs_by_user) <= set(past_purchases)
    for user, purchased in past_purchases.items():
        affinity = Counter(category[item_id] for item_id in interactions[user])
        scores = {
            item_id: item_counts[item_id]
            * (affinity[category[item_id]] / category_counts[category[item_id]] + prior)
            for item_id in set().union(*past_purchases.values()) - purchased
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [rank for rank, _, _ in recs_by_user[user]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [score for _, _, score in recs_by_user[user]] == pytest.approx(
            top_scores
        )
        assert [
            scores.pop(item_id) for _, item_id, _ in recs_by_user[user]
        ] == pytest.approx(top_scores)


def test_recommendations_have_higher_hit_rate_than_best_sellers(spark, large_dir):
    past_purchases = get_items_by_user(large_dir, "bought_before")
    future_purchases = get_items_by_user(large_dir, "bought_later")
    buyer_counts = Counter(
        item_id for items in past_purchases.values() for item_id in items
    )
    best_sellers = sorted(
        buyer_counts, key=lambda item_id: (-buyer_counts[item_id], item_id)
    )
    recs_by_user = collect_recommendations(spark, large_dir)
    hits = 0
    baseline_hits = 0
    for user, purchased in past_purchases.items():
        if new_items := future_purchases[user] - purchased:
            hits += any(item_id in new_items for _, item_id, _ in recs_by_user[user])
            baseline_hits += not new_items.isdisjoint(
                [i for i in best_sellers if i not in purchased][:10]
            )
    assert hits > 1.5 * baseline_hits > 0
