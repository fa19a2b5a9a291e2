"""Compare sketch-based and sampled estimates with exact results."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from skytally.operators.sampling import sample_per_group
from skytally.queries import airports, carriers
from tests.compare import assert_same_rows, connect
from tests.rows import make_flight, write_parquet

parametrize_datasets = pytest.mark.parametrize(
    "dataset", ["hub_dir", "odd_dir", "sample_dir"]
)


@pytest.fixture(scope="module")
def hub_dir(tmp_path_factory) -> str:
    """Write a single-airport dataset with yearly drift and enough services and taxi times to exceed sketch capacity."""
    rng = random.Random(5)
    rows = [
        make_flight(
            year,
            op_carrier_fl_num=rng.randrange(50_000),
            taxi_out=rng.expovariate(0.1) + year - 2012,
            arr_delay=rng.gauss(year - 2005, 10),
        )
        for year in range(2008, 2020)
        for _ in range(5000)
    ]
    data_dir = tmp_path_factory.mktemp("hub")
    write_parquet(data_dir / "flights.parquet", rows)
    return str(data_dir)


def exact(data_dir: str, sql: str) -> dict:
    return {key: metrics for key, *metrics in connect(data_dir).sql(sql).fetchall()}


@parametrize_datasets
def test_taxi_out_percentiles_are_within_two_percent_rank_error(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    taxi_times_by_origin = exact(
        data_dir,
        """SELECT origin, list(taxi_out) FROM flights
           WHERE year BETWEEN 2009 AND 2018 AND origin IS NOT NULL AND taxi_out IS NOT NULL GROUP BY ALL""",
    )
    rows = airports.approx_taxi_out_percentiles(spark, data_dir).collect()
    assert sorted(row.origin for row in rows) == sorted(taxi_times_by_origin)
    for row in rows:
        minutes = np.array(taxi_times_by_origin[row.origin][0])
        assert row.n_values == len(minutes)
        assert minutes.min() <= row.p50 <= row.p90 <= row.p95 <= minutes.max()
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.95, row.p95)]:
            assert (minutes < estimate).mean() <= quantile + 0.02 and (
                minutes <= estimate
            ).mean() >= quantile - 0.02


@parametrize_datasets
def test_distinct_services_are_within_five_percent(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact_counts = exact(
        data_dir,
        """SELECT origin, count(*), count(DISTINCT (op_carrier, op_carrier_fl_num, dest)) FROM flights
           WHERE year BETWEEN 2009 AND 2018 AND origin || dest || op_carrier || op_carrier_fl_num IS NOT NULL
           GROUP BY ALL""",
    )
    assert {
        origin: metrics
        for origin, *metrics in airports.approx_distinct_services(
            spark, data_dir
        ).collect()
    } == {
        origin: [n_flights, pytest.approx(n_services, rel=0.05, abs=2)]
        for origin, (n_flights, n_services) in exact_counts.items()
    }


@parametrize_datasets
def test_sampled_punctuality_is_within_tolerance_and_exact_for_small_carriers(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    exact_stats = exact(
        data_dir,
        """SELECT op_carrier, count(*), 100 * avg((arr_delay >= 15)::INT) FROM flights
           WHERE op_carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY ALL""",
    )
    assert {
        code: metrics
        for code, *metrics in carriers.sampled_carrier_punctuality(
            spark, data_dir
        ).collect()
    } == {
        code: [n, min(n, 2000), pytest.approx(pct, abs=5 if n > 2000 else 1e-9)]
        for code, (n, pct) in exact_stats.items()
    }


@pytest.fixture
def population(spark):
    """Create a large group where half the rows have the value 0, a small group and a null-key group."""
    return spark.range(20_010).selectExpr(
        "CASE WHEN id < 20000 THEN 'large' WHEN id < 20005 THEN 'small' END AS code",
        "IF(id < 10000, 0, id) AS value",
    )


def test_samples_uniformly_without_replacement_despite_duplicates(population):
    sample = sample_per_group(population, "code", 1000).collect()
    assert Counter((row.code, row.n_in_group) for row in sample) == {
        ("large", 20_000): 1000,
        ("small", 5): 5,
    }
    value_counts = Counter(row.value for row in sample)
    assert 440 <= value_counts.pop(0) <= 560
    assert set(value_counts.values()) == {1}


def test_sample_depends_on_seed_but_not_partitioning(population):
    sample = sample_per_group(population, "code", 100).collect()
    assert_same_rows(sample_per_group(population.repartition(5), "code", 100), sample)
    assert sorted(
        sample_per_group(population, "code", 100, seed=1).collect()
    ) != sorted(sample)
