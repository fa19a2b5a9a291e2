"""Predict flight outcomes from schedule features.

Each model sums one effect per carrier, airport, month and so on. Effects are L2-regularised, so rare
codes stay near the average and unseen codes get the average. Flights with identical factor values are
aggregated into one weighted row, so fitting cost is bounded by the number of distinct combinations.
All models are fitted with L-BFGS, which makes a distributed pass over those rows at every step.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofweek,
    expr,
    month,
    sqrt,
    stddev_pop,
)

from skytally.functions.flight import hhmm_to_hour, delayed
from skytally.models.effects import (
    EFFECTS_SCHEMA,
    effects_table,
    fit_effects,
    with_summed_effects,
)
from skytally.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

MIN_PREDICTED_MINUTES = 1.0


@dataclass(frozen=True)
class Outcome:
    """A prediction target and its model settings.

    Flights with a null ``label`` are excluded from training. For an event, the label is 0 or 1 and
    the prediction is a probability; otherwise both are in minutes. ``shrinkage`` is the L2 penalty
    on the effects, relative to a loss summed over flights.
    """

    prediction: str
    label: Callable[[], Column]
    factors: tuple[str, ...]
    is_event: bool
    shrinkage: float


LATE_ARRIVAL = Outcome(
    "p_delayed",
    delayed,
    ("op_carrier", "origin", "month", "day_of_week", "dep_hour"),
    is_event=True,
    shrinkage=12,
)
CANCELLATION = Outcome(
    "p_cancelled",
    lambda: expr("IF(cancelled IN (0, 1), int(cancelled), NULL)"),
    ("op_carrier", "origin", "month"),
    is_event=True,
    shrinkage=8,
)
TAXI_OUT = Outcome(
    "predicted_taxi_out",
    lambda: expr("IF(taxi_out > 0, taxi_out, NULL)"),
    ("op_carrier", "origin", "month", "dep_hour"),
    is_event=False,
    shrinkage=5,
)
OUTCOMES = {
    "late-arrival": LATE_ARRIVAL,
    "cancellation": CANCELLATION,
    "taxi-out": TAXI_OUT,
}


def train(outcome: Outcome, flights: DataFrame, model_dir: str) -> None:
    """Train a model on ``flights`` and write its effects table to ``model_dir``, which must not already exist."""
    labelled = _with_schedule_features(flights).select(
        *outcome.factors, outcome.label().alias("value")
    )
    cells = (
        labelled.filter("value IS NOT NULL")
        .groupBy(*outcome.factors)
        .agg(avg("value").alias("label"), count("*").alias("weight"))
    )
    with ScratchFolder(flights.sparkSession, "training") as scratch:
        effects = _fit_outcome_effects(outcome, scratch.store("cells", cells))
    effects.coalesce(1).write.parquet(model_dir)


def predict(outcome: Outcome, flights: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's prediction to every row of ``flights``."""
    effects = flights.sparkSession.read.schema(EFFECTS_SCHEMA).parquet(model_dir)
    scored = with_summed_effects(
        _with_schedule_features(flights), effects, outcome.factors, "score"
    )
    prediction_expr = (
        "1 / (1 + exp(-score))"
        if outcome.is_event
        else f"greatest(score, {MIN_PREDICTED_MINUTES}D)"
    )
    return scored.selectExpr(
        *flights.columns, f"{prediction_expr} AS {outcome.prediction}"
    )


def evaluate(outcome: Outcome, flights: DataFrame, model_dir: str) -> DataFrame:
    """Compute yearly evaluation metrics for the saved model on flights with a known outcome.

    The model is useful as long as its RMSE (``error``) is below ``flat_error``, the RMSE of a
    baseline that predicts that year's mean for every flight.
    """
    labelled = flights.withColumn("actual", outcome.label()).filter(
        "actual IS NOT NULL"
    )
    return (
        predict(outcome, labelled, model_dir)
        .groupBy("year")
        .agg(
            count("*").alias("n_flights"),
            avg("actual").alias("mean_actual"),
            avg(outcome.prediction).alias("mean_predicted"),
            sqrt(avg((col(outcome.prediction) - col("actual")) ** 2)).alias("error"),
            stddev_pop("actual").alias("flat_error"),
        )
    )


def _with_schedule_features(flights: DataFrame) -> DataFrame:
    return flights.withColumns(
        {
            "month": month("fl_date"),
            "day_of_week": dayofweek("fl_date"),
            "dep_hour": hhmm_to_hour("crs_dep_time"),
        }
    )


def _fit_outcome_effects(outcome: Outcome, cells: DataFrame) -> DataFrame:
    n_flights = cells.agg(F.sum("weight")).first()[0]
    if not n_flights:
        log.warning(
            "no flight to learn %s from: the model will say the same of every flight",
            outcome.prediction,
        )
        return effects_table(cells.sparkSession, base=0.0, effects={})
    params = {
        "weightCol": "weight",
        "regParam": outcome.shrinkage / n_flights,
        "standardization": False,
    }

    def fit_linear(encoded: DataFrame) -> Model:
        return LinearRegression(solver="l-bfgs", **params).fit(encoded)

    def fit_logistic(encoded: DataFrame) -> Model:
        split_by_class_expr = (
            "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
        )
        estimator = LogisticRegression(family="binomial", **params)
        return estimator.fit(
            encoded.selectExpr("features", split_by_class_expr).filter("weight > 0")
        )

    return fit_effects(
        cells, outcome.factors, fit_logistic if outcome.is_event else fit_linear
    )
