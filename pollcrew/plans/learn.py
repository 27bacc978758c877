"""Model training jobs. Each persists its results and reports metrics on held-out data."""

import logging
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollcrew.learning import locations, preferences, returning
from pollcrew.operators.precincts import precinct_master
from pollcrew.operators.signups import clean_signups
from pollcrew.plans.process import location_matcher
from pollcrew.plans.run import Run
from pollcrew.sources.tables import ALIASES, PRECINCTS

log = logging.getLogger(__name__)

LOCATION_MODEL = "location_model"
RETURN_MODEL = "return_model"


class TrainingResult(NamedTuple):
    predictions: DataFrame
    quality: dict


def _report_metrics(run: Run, name: str, metrics_df: DataFrame) -> dict:
    metrics = run.publish(f"{name}_quality", metrics_df).first().asDict()
    log.info("%s on held-out data: %s", name, metrics)
    return metrics


def train_location_model(run: Run, corrections: DataFrame) -> TrainingResult:
    """Train a location-to-precinct model on the aliases and evaluate it on later corrections."""
    master = precinct_master(run.tables.required(PRECINCTS))
    model = run.publish(
        LOCATION_MODEL, locations.train(run.carried_over(ALIASES), master)
    )
    predictions = run.publish(
        "location_predictions",
        locations.predict(model, corrections.select("location_text")),
    )
    return TrainingResult(
        predictions,
        _report_metrics(
            run, LOCATION_MODEL, locations.evaluate(predictions, corrections, master)
        ),
    )


def train_preference_model(run: Run, signups: DataFrame, year: int) -> TrainingResult:
    """Suggest precincts for `year` from earlier visits and evaluate against that year's actual visits."""
    visits = preferences.visits(signups, location_matcher(run))
    start, end = (
        F.lit(datetime(y, 1, 1, tzinfo=timezone.utc)) for y in (year, year + 1)
    )
    history = visits.filter(F.col("start_at") < start)
    holdout = visits.filter((F.col("start_at") >= start) & (F.col("start_at") < end))
    suggestions = run.publish("precinct_suggestions", preferences.suggest(history))
    return TrainingResult(
        suggestions,
        _report_metrics(
            run,
            "precinct_suggestions",
            preferences.evaluate(suggestions, history, holdout),
        ),
    )


def train_return_model(run: Run, signups: DataFrame, year: int) -> TrainingResult:
    """Predict who will serve in `year` from earlier service days and evaluate against actual service."""
    service_days = returning.service_days(clean_signups(signups))
    model = returning.train(service_days, year)
    run.snapshots(RETURN_MODEL).publish(run.stamp, model.save)
    predictions = run.publish(
        "return_predictions", returning.predict(model, service_days, year)
    )
    return TrainingResult(
        predictions,
        _report_metrics(
            run, RETURN_MODEL, returning.evaluate(predictions, service_days, year)
        ),
    )
