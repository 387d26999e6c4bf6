"""Regression on a ``features`` vector, with fallbacks for insufficient training data."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.sources.scratch import create_scratch_dir

# L2 (ridge) penalty, expressed as an equivalent number of training rows. It stabilizes the
# coefficients of rare feature values and has less effect as the training set grows.
PRIOR_STRENGTH = 10.0


def with_probability(
    df: DataFrame, train_df: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add the probability that boolean ``label_col`` is true, by logistic regression on ``train_df``.

    Duplicate training rows are merged into one weighted row to reduce the data read per iteration.
    """
    weighted_df = train_df.groupBy(
        "features", F.col(label_col).cast("double").alias("label")
    ).count()
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return df.withColumn(
            output_col, F.lit(num_positives / num_rows if num_rows else 0.5)
        )
    regression = LogisticRegression(
        weightCol="count", regParam=PRIOR_STRENGTH / num_rows, standardization=False
    )
    # Save and reload the model: a freshly fitted one references the SparkSession, which cannot
    # always be serialized to executors.
    model_path = f"{create_scratch_dir(df.sparkSession)}/model"
    regression.fit(weighted_df).save(model_path)
    scored = (
        LogisticRegressionModel.load(model_path)
        .setProbabilityCol("_chances")
        .transform(df)
    )
    return scored.select(*df.columns, vector_to_array("_chances")[1].alias(output_col))


def with_expected_amount(
    df: DataFrame, train_df: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add the mean of a positive ``label_col`` under a log-normal fit, or 0 without training rows.

    Fitting on the log scale limits the influence of extreme outliers such as mistyped amounts.
    """
    num_rows = train_df.count()
    if not num_rows:
        return df.withColumn(output_col, F.lit(0.0))
    regression = LinearRegression(regParam=PRIOR_STRENGTH / num_rows, solver="normal")
    model = regression.fit(train_df.select("features", F.log(label_col).alias("label")))
    mean = F.exp(F.col("prediction") + model.summary.meanSquaredError / 2)
    return model.transform(df).select(*df.columns, mean.alias(output_col))
