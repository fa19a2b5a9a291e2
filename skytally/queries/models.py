"""Model training and scoring queries. Predictions include the actual values for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from skytally.models import (
    airport_clusters,
    delay_effects,
    flight_outcomes,
    traffic_forecast,
)
from skytally.models.flight_outcomes import (
    CANCELLATION,
    LATE_ARRIVAL,
    TAXI_OUT,
    Outcome,
)
from skytally.operators.marts import AIRPORT_DELAY_CAUSES, ROUTE_CARRIER_STATS
from skytally.sources.dataset import read_flights
from skytally.sources.schemas import FLIGHT_KEY
from skytally.sources.scratch import ScratchFolder

LAST_TRAINING_YEAR = 2016


def _train_and_score(
    flights: DataFrame,
    outcome: Outcome,
    label_col: Column | str,
    last_training_year: int,
) -> DataFrame:
    model_dir = ScratchFolder(flights.sparkSession, "models") / outcome.prediction
    flight_outcomes.train(
        outcome, flights.filter(col("year") <= last_training_year), model_dir
    )
    scored = flight_outcomes.predict(
        outcome, flights.filter(col("year") > last_training_year), model_dir
    )
    return scored.select(*FLIGHT_KEY, label_col, outcome.prediction)


def predict_late_arrival(
    spark: SparkSession, data_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Train and save a model, then predict the late-arrival probability of flights after ``last_training_year``."""
    label_col = LATE_ARRIVAL.label().alias("delayed")
    return _train_and_score(
        read_flights(spark, data_dir), LATE_ARRIVAL, label_col, last_training_year
    )


def predict_cancellation(
    spark: SparkSession, data_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Train and save a model, then predict the cancellation probability of flights after ``last_training_year``."""
    label_col = CANCELLATION.label().alias("was_cancelled")
    return _train_and_score(
        read_flights(spark, data_dir), CANCELLATION, label_col, last_training_year
    )


def predict_taxi_out(
    spark: SparkSession, data_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Train and save a model, then predict the taxi-out time of flights after ``last_training_year``."""
    return _train_and_score(
        read_flights(spark, data_dir), TAXI_OUT, "taxi_out", last_training_year
    )


def carrier_airport_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each carrier, origin and destination on arrival delay, in minutes."""
    return delay_effects.delay_effects(
        ROUTE_CARRIER_STATS.of(read_flights(spark, data_dir))
    )


def cluster_airports_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their distribution of delay causes."""
    return airport_clusters.cluster_by_cause_mix(
        AIRPORT_DELAY_CAUSES.of(read_flights(spark, data_dir))
    )


def forecast_route_traffic(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Forecast each active route's monthly flight counts in ``year`` from prior years."""
    return traffic_forecast.forecast_route_traffic(read_flights(spark, data_dir), year)
