"""Test the models against reference solutions and on held-out years."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from skytally.models import airport_clusters, delay_effects, flight_outcomes
from skytally.models.traffic_forecast import forecast_route_traffic
from skytally.operators.marts import AIRPORT_DELAY_CAUSES
from skytally.queries import models
from skytally.sources.dataset import read_flights
from skytally.sources.schemas import FLIGHT_KEY
from tests.compare import assert_same_rows, connect
from tests.rows import make_flight, create_df, write_parquet


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def solve_ridge_effects(data_dir: str) -> dict[tuple[str, str, int], float]:
    """Solve the ridge regression in closed form, with one design matrix row per flight."""
    flights = (
        connect(data_dir)
        .sql("SELECT op_carrier, origin, dest, arr_delay FROM flights")
        .df()
        .dropna()
    )
    levels = [
        (factor, code)
        for factor in delay_effects.FACTORS
        for code in flights[factor].unique()
    ]
    design = np.column_stack(
        [*(flights[factor] == code for factor, code in levels), np.ones(len(flights))]
    )
    effects = np.linalg.solve(
        design.T @ design + np.diag([50] * len(levels) + [0]),
        design.T @ flights.arr_delay,
    )
    return {
        (*level, n_flights): effect
        for level, n_flights, effect in zip(levels, design.sum(axis=0), effects)
    }


@pytest.mark.parametrize(
    ("query", "least_area", "largest_bias"),
    [
        (models.predict_late_arrival, 0.62, 0.04),
        (models.predict_cancellation, 0.58, 0.01),
    ],
)
def test_classifiers_meet_holdout_auc_and_calibration_thresholds(
    spark, sample_dir, query, least_area, largest_bias
):
    predictions = (
        query(spark, sample_dir).drop(*FLIGHT_KEY).toDF("happened", "chance").toPandas()
    )
    assert (
        len(predictions)
        == read_flights(spark, sample_dir).where("year >= 2017").count()
    )
    assert predictions.chance.between(0, 1).all()
    labeled = predictions.dropna()
    assert compute_roc_auc(labeled.happened, labeled.chance) >= least_area
    assert abs(labeled.chance.mean() - labeled.happened.mean()) <= largest_bias


def test_taxi_out_model_beats_mean_baseline_on_holdout(spark, sample_dir):
    predictions = models.predict_taxi_out(spark, sample_dir).toPandas()
    assert (predictions.predicted_taxi_out > 0).all()
    (train_mean,) = (
        read_flights(spark, sample_dir)
        .where("year < 2017 AND taxi_out > 0")
        .agg({"taxi_out": "avg"})
        .first()
    )
    labeled = predictions[predictions.taxi_out > 0]
    assert np.linalg.norm(
        labeled.taxi_out - labeled.predicted_taxi_out
    ) <= 0.9 * np.linalg.norm(labeled.taxi_out - train_mean)


@pytest.mark.parametrize(
    "query",
    [models.predict_late_arrival, models.predict_cancellation, models.predict_taxi_out],
)
def test_edge_case_flights_are_scored_without_label_leakage(spark, tmp_path, query):
    bad_outcome = {"arr_delay": 90.0, "cancelled": 1.0, "taxi_out": 50.0}
    train_rows = (
        [make_flight(origin="GOOD")] * 50
        + [make_flight(origin="BAD", **bad_outcome)] * 50
        + [make_flight(op_carrier=None)]
    )
    holdout_rows = [
        make_flight(2017, origin=origin)
        for origin in ("GOOD", "BAD", "UNSEEN", "UNSEEN")
    ]
    holdout_rows.append(
        make_flight(2018, **dict.fromkeys([*FLIGHT_KEY, "crs_dep_time", "distance"]))
    )

    def predict_with_outcome(name: str, outcome: dict) -> list[tuple]:
        write_parquet(
            tmp_path / name / "flights.parquet",
            train_rows + [row | outcome for row in holdout_rows],
        )
        return [
            (row.origin, row[-1])
            for row in query(spark, str(tmp_path / name)).collect()
        ]

    predictions = predict_with_outcome("calm", {})
    assert_same_rows(predict_with_outcome("stormy", bad_outcome), predictions)
    by_origin = dict(predictions)
    assert (
        len(predictions) == len(holdout_rows)
        and 0 < by_origin["GOOD"] < by_origin["UNSEEN"] < by_origin["BAD"]
        and by_origin[None] > 0
    )


def test_probabilities_match_reference_l2_logistic_regression(spark, tmp_path):
    rng = random.Random(2)
    codes = ["A", "BB", "CCCC"]
    rows = [
        make_flight(origin=code, cancelled=float(rng.random() < 0.1 * len(code)))
        for code in codes * 80
    ]
    design = np.array(
        [[row["origin"] == code for code in codes] + [True] for row in rows], float
    )
    labels = np.array([row["cancelled"] for row in rows])
    coefficients = np.zeros(4)
    penalty = np.diag([flight_outcomes.CANCELLATION.shrinkage] * 3 + [0])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * probabilities * (1 - probabilities) @ design + penalty
        coefficients -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ coefficients
        )

    flight_outcomes.train(
        flight_outcomes.CANCELLATION, create_df(spark, rows), str(tmp_path / "model")
    )
    predictions_df = flight_outcomes.predict(
        flight_outcomes.CANCELLATION,
        create_df(spark, rows[:3]),
        str(tmp_path / "model"),
    )
    assert [
        row.p_cancelled for row in predictions_df.orderBy("origin").collect()
    ] == pytest.approx(probabilities[:3], abs=1e-3)


def test_training_is_robust_to_duplicates_and_skew(spark, sample_dir, tmp_path):
    flights_df = read_flights(spark, sample_dir)
    outcome = flight_outcomes.CANCELLATION
    model_dir = str(tmp_path / "model")
    hot_key_df = create_df(
        spark, [make_flight()] * 49 + [make_flight(cancelled=1.0)]
    ).selectExpr("*", "explode(sequence(1, 10000))")
    train_df = (
        flights_df.where("year < 2017")
        .selectExpr("*", "explode(sequence(1, 40))")
        .union(hot_key_df)
    )
    flight_outcomes.train(outcome, train_df, model_dir)
    holdout_df = flights_df.where("year >= 2017 AND cancelled IN (0, 1)")
    predictions = flight_outcomes.predict(outcome, holdout_df, model_dir).toPandas()
    assert compute_roc_auc(predictions.cancelled, predictions.p_cancelled) >= 0.58
    assert abs(predictions.p_cancelled.mean() - predictions.cancelled.mean()) <= 0.01


def test_all_negative_labels_yield_zero_probability(spark, tmp_path):
    flights_df = create_df(spark, [make_flight(), make_flight(origin="BBB")])
    model_dir = str(tmp_path / "model")
    flight_outcomes.train(flight_outcomes.CANCELLATION, flights_df, model_dir)
    predictions_df = flight_outcomes.predict(
        flight_outcomes.CANCELLATION, flights_df, model_dir
    )
    assert [row.p_cancelled for row in predictions_df.collect()] == pytest.approx(
        [0, 0], abs=1e-6
    )


def test_training_without_labels_warns_and_predicts_even_odds(spark, tmp_path, caplog):
    write_parquet(
        tmp_path / "flights.parquet", [make_flight(arr_delay=None), make_flight(2017)]
    )
    assert models.predict_late_arrival(spark, str(tmp_path)).first().p_delayed == 0.5
    assert "no flight to learn p_delayed from" in caplog.text


@pytest.mark.parametrize("dataset", ["odd_dir", "sample_dir"])
def test_delay_effects_match_ridge_solution(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    fitted = {
        row[:3]: row.effect_minutes
        for row in models.carrier_airport_delay_effects(spark, data_dir).collect()
    }
    assert fitted == pytest.approx(solve_ridge_effects(data_dir), abs=1e-8)


@pytest.mark.parametrize(
    "other_delay", [7.0, 90.0], ids=["equal delays", "single carrier"]
)
def test_delay_effects_handle_constant_labels_and_features(
    spark, tmp_path, other_delay
):
    write_parquet(
        tmp_path / "flights.parquet",
        [make_flight(arr_delay=7.0), make_flight(dest="a=b", arr_delay=other_delay)]
        * 30,
    )
    result_df = models.carrier_airport_delay_effects(spark, str(tmp_path))
    assert {row[:3]: row[3] for row in result_df.collect()} == pytest.approx(
        solve_ridge_effects(str(tmp_path)), abs=1e-8
    )


def test_clusters_explain_most_variance_in_cause_shares(spark, sample_dir):
    clustered = models.cluster_airports_by_cause(spark, sample_dir).toPandas()
    shares = clustered[list(airport_clusters.CAUSE_SHARE_COLUMNS)]
    assert set(clustered.cluster_id) == {0, 1, 2, 3} and np.allclose(
        shares.sum(axis=1), 1
    )
    residuals = shares - shares.groupby(clustered.cluster_id).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.4 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_groups_equal_cause_shares_and_excludes_airports_without_delays(
    spark,
):
    rows = [
        make_flight(origin="A", carrier_delay=1.0, nas_delay=3.0),
        make_flight(origin="B", carrier_delay=10.0, nas_delay=30.0),
        make_flight(origin="C", weather_delay=5.0),
        make_flight(origin="D", weather_delay=0.0),
        make_flight(origin=None, weather_delay=5.0),
    ]
    a, b, c = sorted(
        airport_clusters.cluster_by_cause_mix(
            AIRPORT_DELAY_CAUSES.of(create_df(spark, rows))
        ).collect()
    )
    assert a[1:] == b[1:] and a[1:6] == (0.25, 0, 0.75, 0, 0)
    assert {a.cluster_id, c.cluster_id} == {0, 1}


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecast = models.forecast_route_traffic(spark, sample_dir).toPandas()
    assert forecast.n_forecast.between(0, np.inf, inclusive="left").all()
    assert np.linalg.norm(forecast.n_forecast - forecast.n_actual) < np.linalg.norm(
        forecast.n_previous - forecast.n_actual
    )


def test_forecast_captures_per_route_seasonality(spark):
    rng = random.Random(11)
    monthly_counts = {
        (f"D{route}", month): rng.randint(1, 9)
        for route in range(6)
        for month in range(1, 13)
    }
    rows = [
        make_flight(dest=dest, fl_date=date(year, month, 1))
        for (dest, month), n_flights in monthly_counts.items()
        for year in [2015, 2016, 2017] * n_flights
    ]
    forecast_df = forecast_route_traffic(create_df(spark, rows), 2018)
    assert {
        (row.dest, row.month): row.n_forecast for row in forecast_df.collect()
    } == pytest.approx(monthly_counts, abs=1e-3)


def test_forecast_covers_previous_year_routes_without_target_year_leakage(spark):
    train_rows = [
        make_flight(2016, dest="CLOSED"),
        make_flight(2017),
        make_flight(2017, dest=None),
        make_flight(2017, fl_date=None),
    ]
    holdout_rows = [make_flight(2017, fl_date=date(2018, 2, 1))] * 9 + [
        make_flight(2018, dest="NEW")
    ]
    without_holdout = sorted(
        forecast_route_traffic(create_df(spark, train_rows), 2018).collect()
    )
    with_holdout = sorted(
        forecast_route_traffic(
            create_df(spark, train_rows + holdout_rows), 2018
        ).collect()
    )
    assert [row[:5] for row in with_holdout] == [
        ("QAV", "XLO", m, int(m == 6), 9 * (m == 2)) for m in range(1, 13)
    ]
    assert [row.n_forecast for row in with_holdout] == pytest.approx(
        [row.n_forecast for row in without_holdout]
    )
