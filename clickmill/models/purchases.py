"""Session purchase prediction, using logistic regression on non-purchase events."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    log1p,
    signum,
    timestamp_diff,
    when,
)

from clickmill.functions.labels import CART_TYPES, PURCHASE, VIEW_TYPES
from clickmill.operators.cleaning import filter_nonempty_session


def build_session_features(features: DataFrame) -> DataFrame:
    """Aggregate a feature table by session into ``start``, ``features`` and the ``bought`` label.

    Purchase events only determine the label. Sessions that contain only purchases are dropped.
    """
    event_type = col("event_type")
    is_purchase = event_type.eqNullSafe(PURCHASE)
    is_cart = event_type.isin(*CART_TYPES)

    def null_if_purchase(name: str) -> Column:
        return when(~is_purchase, col(name))

    start = F.min(null_if_purchase("event_time"))
    end = F.max(null_if_purchase("event_time"))
    count_conditions = [
        ~is_purchase,
        is_cart,
        event_type.isin(*VIEW_TYPES),
        event_type == "click",
        event_type == "search",
    ]
    avg_cols = [
        "price_normalized",
        "hour_normalized",
        "category_code_encoded",
        "brand_encoded",
    ]
    feature_exprs = [
        signum(count_if(is_cart)),
        log1p(timestamp_diff("SECOND", start, end)),
        *[log1p(count_if(condition)) for condition in count_conditions],
        *[avg(null_if_purchase(name)) for name in avg_cols],
    ]
    return (
        filter_nonempty_session(features)
        .dropna(subset="user_id")
        .groupBy("user_id", "user_session")
        .agg(
            start.alias("start"),
            bool_or(is_purchase).alias("bought"),
            array(*feature_exprs).alias("features"),
        )
        .dropna(subset="start")
        .withColumn("features", array_to_vector("features"))
    )


def train_purchase_model(sessions: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the output of ``build_session_features``."""
    if sessions.isEmpty():
        raise ValueError("There are no sessions to learn from")
    labelled = sessions.select("features", col("bought").cast("double").alias("label"))
    return LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(labelled)


def score_sessions(model: LogisticRegressionModel, sessions: DataFrame) -> DataFrame:
    """Return each session with its ``bought`` label and predicted purchase ``probability``."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(sessions).select(
        "user_id", "user_session", "bought", probability
    )


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC of the scores, or None if either class is missing."""
    if scores.select("bought").distinct().count() < 2:
        return None
    labelled = scores.select("probability", col("bought").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
