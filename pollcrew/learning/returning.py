"""Predicting which volunteers will serve again in the coming year.

A logistic regression learns how the history up to a year ago foretold the year since. It is then
applied to the history up to now.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.functions.times import utc_date
from pollcrew.operators.signups import has_volunteer_name
from pollcrew.session import checkpoint_dataframe

_FEATURES = ("absence", "experience", "recent_days")


def service_days(cleaned: DataFrame) -> DataFrame:
    """The distinct days on which each volunteer signed up to serve."""
    days = cleaned.select("volunteer_key", utc_date("start_at").alias("day")).distinct()
    return checkpoint_dataframe(days).filter(has_volunteer_name()).dropna()


def _build_features(days: DataFrame, year: int) -> DataFrame:
    """What was known of each volunteer when the year began."""
    new_year = F.lit(date(year, 1, 1))
    return (
        days.filter(F.col("day") < new_year)
        .groupBy("volunteer_key")
        .agg(
            F.log1p(F.datediff(new_year, F.max("day")) / 365).alias("absence"),
            F.log(F.count("*")).alias("experience"),
            F.count_if(F.year("day") == year - 1).cast("double").alias("recent_days"),
        )
    )


def _with_label(volunteers: DataFrame, days: DataFrame, year: int) -> DataFrame:
    served = (
        days.filter(F.year("day") == year)
        .select("volunteer_key", F.lit(1.0).alias("label"))
        .distinct()
    )
    return volunteers.join(served, "volunteer_key", "left").fillna(0.0, ["label"])


def train(days: DataFrame, year: int) -> PipelineModel:
    """Fit the model for `year` on the days before it."""
    examples = _with_label(_build_features(days, year - 1), days, year - 1).select(
        *_FEATURES, "label"
    )
    # One imagined volunteer of each outcome is the prior: with no history at all, the chance is even.
    prior = days.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0) for _ in _FEATURES), F.col("id") * 1.0
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.001, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(checkpoint_dataframe(examples.union(prior)))


def predict(model: PipelineModel, days: DataFrame, year: int) -> DataFrame:
    """The `return_probability` in `year` of everyone who served before it.

    Only the weights go to the tasks. A freshly fitted model holds on to its session, which cannot
    be serialised once any job has observed metrics in it.
    """
    regression = model.stages[-1]
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, regression.coefficients.toArray())
    )
    log_odds = sum(terms, F.lit(regression.intercept))
    return _build_features(days, year).select(
        "volunteer_key", (1 / (1 + F.exp(-log_odds))).alias("return_probability")
    )


def evaluate(predictions: DataFrame, days: DataFrame, year: int) -> DataFrame:
    """One row: the area under the ROC curve, beside that of ranking by who served most recently."""
    recency = _build_features(days, year).select(
        "volunteer_key", (-F.col("absence")).alias("recency")
    )
    judged = checkpoint_dataframe(
        _with_label(predictions.join(recency, "volunteer_key"), days, year)
    )
    areas = {
        name: BinaryClassificationEvaluator(rawPredictionCol=score, numBins=0).evaluate(
            judged
        )
        for name, score in {
            "area_under_curve": "return_probability",
            "baseline_area": "recency",
        }.items()
    }
    both_outcomes = F.min("label") < F.max("label")
    return judged.agg(
        F.count("*").alias("volunteers"),
        F.avg("label").alias("returned_share"),
        F.avg("return_probability").alias("mean_probability"),
        *(F.when(both_outcomes, area).alias(name) for name, area in areas.items()),
    )
