"""Purchase propensity: the probability, at session start, that a session ends in a purchase."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.events import (
    PURCHASE,
    SESSION_START,
    USER,
    is_event,
    when_session_start,
)
from tillwork.journeys.sessions import SESSION_KEYS
from tillwork.models.fitting import with_probability
from tillwork.operators.calendar import preceding_days_window
from tillwork.operators.events import filter_event, filter_not_null
from tillwork.operators.joins import null_safe_join
from tillwork.sources.scratch import materialize

_SESSION_START_FEATURES = ["traffic_medium", "traffic_source", "device_category"]
_HISTORY_FEATURES = ["earlier_visit_days", "earlier_purchase_days"]


def predict_purchase_propensity(
    events: DataFrame, test_start: date = date(2020, 10, 1)
) -> DataFrame:
    """Score every started session in the cleaned events, training on those before ``test_start``.

    Features are the channel and device at session start, and the user's number of prior visit and
    purchase days. Feature hashing handles unseen values without a vocabulary.
    """
    session_starts = (
        filter_not_null(filter_event(events, PURCHASE, SESSION_START), *SESSION_KEYS)
        .groupBy(*SESSION_KEYS)
        .agg(
            *(
                F.min(when_session_start(name)).alias(name)
                for name in ["event_date", *_SESSION_START_FEATURES]
            ),
            (F.count_if(is_event(PURCHASE)) > 0).alias("purchased"),
        )
    )
    sessions = null_safe_join(
        session_starts, _build_history_features(events), [USER, "event_date"]
    )
    split = F.when(F.col("event_date") < test_start, "train").otherwise("test")
    sessions = materialize(
        sessions.fillna("(missing)", _SESSION_START_FEATURES).withColumn("split", split)
    )

    feature_cols = _SESSION_START_FEATURES + _HISTORY_FEATURES
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=2**12,
    )
    sessions = hasher.transform(sessions)
    train_df = sessions.filter("split = 'train'")
    scored = with_probability(sessions, train_df, "purchased", "probability")
    return scored.select(*SESSION_KEYS, "split", "purchased", "probability")


def _build_history_features(events: DataFrame) -> DataFrame:
    """Return log2-bucketed counts of prior visit and purchase days per user and active day."""

    def log2_bucket(count: Column) -> Column:
        return F.ceil(F.log2(count + 1))

    user_days = (
        filter_not_null(events, USER)
        .groupBy(USER, "event_date")
        .agg(F.bool_or(is_event(PURCHASE)).alias("bought"))
    )
    history_window = preceding_days_window(USER)
    return user_days.select(
        USER,
        "event_date",
        log2_bucket(F.count("*").over(history_window)).alias("earlier_visit_days"),
        log2_bucket(F.count_if("bought").over(history_window)).alias(
            "earlier_purchase_days"
        ),
    )
