"""Tests for model quality on holdout data and for data leakage into training."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import log, log1p
from statistics import mean

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from pollcrew.learning import locations, returning
from pollcrew.operators.signups import clean_signups
from pollcrew.plans import learn
from pollcrew.plans.run import Run
from pollcrew.queries import inputs, recruitment
from pollcrew.relational.tally import RowCounter
from tests.support import to_multiset, run_sql_definition, read_table

YEAR = 2025


def load_dated_signups(folder: str) -> list[dict]:
    precincts = {
        row["row_id"]: row["precinct"]
        for row in run_sql_definition(folder, "signup_precincts")
    }
    cleaned = run_sql_definition(folder, "clean_signups")
    return [
        r | {"precinct": precincts[r["row_id"]]}
        for r in cleaned
        if r["start_at"] and r["volunteer_key"] != "__"
    ]


def exclude_holdout_year(signups_df):
    return signups_df.filter(
        ~F.coalesce(F.col("start_datetime").contains(str(YEAR)), F.lit(False))
    )


def area_under_curve(scores: dict, positives: set) -> float:
    negatives = sorted(score for key, score in scores.items() if key not in positives)
    ranks = [
        (bisect_left(negatives, s) + bisect_right(negatives, s)) / 2
        for k, s in scores.items()
        if k in positives
    ]
    return mean(ranks) / len(negatives)


def test_location_model_meets_accuracy_threshold_on_holdout_corrections(
    spark, sample_dir
):
    run = Run.one_off(spark, sample_dir)
    corrections_df = inputs.table(spark, sample_dir, "alias_edits")
    predictions_df, metrics = learn.train_location_model(run, corrections_df)

    predicted = {row.location_text: row.precinct for row in predictions_df.collect()}
    known_precincts = {
        row["precinct"] for row in run_sql_definition(sample_dir, "precinct_master")
    }
    labels = [
        (e["location_text"], (e["precinct"] or "").strip().upper())
        for e in read_table(sample_dir, "alias_edits")
    ]
    is_correct = [
        predicted[text] == precinct
        for text, precinct in labels
        if text is not None and precinct in known_precincts
    ]
    assert mean(is_correct) >= 0.7
    assert metrics == {
        "corrections": len(is_correct),
        "accuracy": pytest.approx(mean(is_correct)),
    }

    saved_model = run.snapshots(learn.LOCATION_MODEL).newest_table()
    assert to_multiset(
        locations.predict(saved_model, corrections_df.drop("precinct"))
    ) == to_multiset(predictions_df)


def test_suggestions_outperform_most_frequent_precinct_baseline(spark, sample_dir):
    signups_df = inputs.load_raw_signups(spark, sample_dir)
    suggestions_df, metrics = learn.train_preference_model(
        Run.one_off(spark, sample_dir), signups_df, YEAR
    )

    train = defaultdict(Counter)
    holdout = defaultdict(set)
    suggested = defaultdict(set)
    for signup in load_dated_signups(sample_dir):
        if signup["precinct"] is not None and signup["start_at"].year <= YEAR:
            (train if signup["start_at"].year < YEAR else holdout)[
                signup["volunteer_key"]
            ].update([signup["precinct"]])
    for row in suggestions_df.collect():
        suggested[row.volunteer_key].add(row.precinct)
    returning_keys = set(train) & set(holdout)
    hit_rate = mean(bool(suggested[key] & holdout[key]) for key in returning_keys)
    baseline = mean(
        min(train[key], key=lambda p: (-train[key][p], p)) in holdout[key]
        for key in returning_keys
    )
    assert hit_rate > baseline
    assert metrics == pytest.approx(
        {
            "volunteers": len(returning_keys),
            "hit_rate": hit_rate,
            "baseline_hit_rate": baseline,
        }
    )

    without_holdout = learn.train_preference_model(
        Run.one_off(spark, sample_dir), exclude_holdout_year(signups_df), YEAR
    )
    assert to_multiset(without_holdout.predictions) == to_multiset(suggestions_df)


def test_return_model_meets_baseline_auc_and_is_calibrated(spark, sample_dir):
    run = Run.one_off(spark, sample_dir)
    signups_df = inputs.load_raw_signups(spark, sample_dir)
    predictions_df, metrics = learn.train_return_model(run, signups_df, YEAR)

    rows = sorted(load_dated_signups(sample_dir), key=lambda row: row["start_at"])
    last_served = {
        row["volunteer_key"]: row["start_at"].date()
        for row in rows
        if row["start_at"].year < YEAR
    }
    returning_keys = {
        row["volunteer_key"] for row in rows if row["start_at"].year == YEAR
    } & set(last_served)
    probabilities = dict(predictions_df.collect())
    auc = area_under_curve(probabilities, returning_keys)
    baseline_auc = area_under_curve(last_served, returning_keys)
    assert auc >= baseline_auc
    assert mean(probabilities.values()) == pytest.approx(
        len(returning_keys) / len(last_served), abs=0.05
    )
    assert (metrics["area_under_curve"], metrics["baseline_area"]) == pytest.approx(
        (auc, baseline_auc)
    )

    saved_model = PipelineModel.load(run.snapshots(learn.RETURN_MODEL).newest_path())
    assert to_multiset(
        returning.predict(
            saved_model, returning.service_days(clean_signups(signups_df)), YEAR
        )
    ) == to_multiset(predictions_df)
    without_holdout = learn.train_return_model(
        Run.one_off(spark, sample_dir), exclude_holdout_year(signups_df), YEAR
    )
    assert dict(without_holdout.predictions.collect()) == pytest.approx(probabilities)


def test_newly_trained_return_model_predicts_after_session_uses_row_counter(spark):
    session = spark.newSession()
    counter = RowCounter()
    counter.counting(session.range(3)).collect()
    # Volunteer n served on the last day of each year from 2022 to 2022 + n % 3.
    years_df = session.range(30).selectExpr(
        "string(id) AS volunteer_key", "explode(sequence(0, int(id % 3))) AS later"
    )
    days_df = years_df.selectExpr(
        "volunteer_key", "make_date(2022 + later, 12, 31) AS day"
    )
    model = returning.train(days_df, YEAR)
    probabilities = dict(returning.predict(model, days_df, YEAR).collect())
    expected = model.stages[-1].predictProbability(
        Vectors.dense(log1p(1 / 365), log(3), 1)
    )
    assert len(probabilities) == 30 and probabilities["2"] == pytest.approx(expected[1])


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_every_location_and_volunteer_gets_a_well_formed_prediction(
    request, spark, tables
):
    folder = request.getfixturevalue(tables)
    history = [row for row in load_dated_signups(folder) if row["start_at"].year < YEAR]

    predictions = recruitment.learned_location_matcher(spark, folder).collect()
    corrected_locations = {
        edit["location_text"] for edit in read_table(folder, "alias_edits")
    } - {None}
    known_precincts = {
        row["precinct"] for row in run_sql_definition(folder, "precinct_master")
    }
    assert sorted(prediction.location_text for prediction in predictions) == sorted(
        corrected_locations
    )
    assert all(
        p.precinct in known_precincts and 0 < p.confidence <= 1 or p[1:] == (None, 0)
        for p in predictions
    )

    suggestions_by_volunteer = defaultdict(list)
    for row in (
        recruitment.learned_precinct_suggestions(spark, folder)
        .orderBy("suggestion_rank")
        .collect()
    ):
        suggestions_by_volunteer[row.volunteer_key].append(row)
    assert set(suggestions_by_volunteer) == {
        row["volunteer_key"] for row in history if row["precinct"] is not None
    }
    for first, second, third in suggestions_by_volunteer.values():
        assert first.score >= second.score >= third.score
        assert (
            len(
                {first.precinct, second.precinct, third.precinct}
                & {row["precinct"] for row in history}
            )
            == 3
        )

    probabilities = recruitment.learned_volunteer_return(spark, folder).collect()
    assert sorted(key for key, _ in probabilities) == sorted(
        {row["volunteer_key"] for row in history}
    )
    assert all(0 <= probability <= 1 for _, probability in probabilities)
