"""Test the network analyses against brute-force reference implementations."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date

import numpy as np
import pytest

from skytally.operators import components, importance, itineraries, recommendation
from skytally.operators.marts import ROUTE_CARRIER_STATS, ROUTES
from skytally.queries import network, recommendations
from skytally.sources.dataset import read_flights
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.rows import make_flight, create_df, write_parquet


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory) -> str:
    """Write a sparse graph with a long directed chain, a disconnected cycle, a sink, a self-loop and null codes."""
    rng = random.Random(3)
    core = [f"A{i}" for i in range(10)]
    chain = rng.sample([f"C{i}" for i in range(7)], 7)
    edges = [
        *(rng.sample(core, 2) for _ in range(40)),
        *itertools.pairwise(["A0", *chain]),
        *[
            ("X", "Y"),
            ("Y", "X"),
            ("LOOP", "LOOP"),
            ("A1", ""),
            (None, "A1"),
            ("A2", None),
        ],
    ]
    rows = [
        make_flight(
            origin=origin,
            dest=dest,
            fl_date=date(2013, 6, day),
            op_carrier=rng.choice("PQ"),
            **outcome,
        )
        for origin, dest in edges
        for day, outcome in [
            (1, {"arr_delay": rng.choice([0.0, 0.0, 6.0, 300.0])}),
            (2, {"cancelled": rng.choice([0.0, 1.0, None])}),
        ]
    ]
    data_dir = tmp_path_factory.mktemp("network")
    write_parquet(
        data_dir / "flights.parquet",
        rows + [make_flight(origin="A3", dest="A4", fl_date=date(2013, 6, 3))] * 60,
    )
    return str(data_dir)


def solve_pagerank(data_dir: str) -> dict[str, float]:
    routes = connect(data_dir).sql(
        "SELECT origin, dest, count(*) FROM flights WHERE origin <> dest GROUP BY ALL"
    )
    route_counts = routes.fetchall()
    airports = sorted(
        {airport for *endpoints, _ in route_counts for airport in endpoints}
    )
    transitions = np.zeros((len(airports), len(airports)))
    for origin, dest, n_flights in route_counts:
        transitions[airports.index(origin), airports.index(dest)] = n_flights
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(airports), 0.15 / len(airports))
    return dict(
        zip(
            airports,
            np.linalg.solve(np.eye(len(airports)) - 0.85 * transitions.T, teleport),
        )
    )


def compute_shortest_path_costs(
    costs: dict[tuple[str, str], float],
) -> dict[tuple[str, str], float]:
    """Return the minimum path cost for each pair of distinct, connected airports using Floyd-Warshall."""
    min_costs = dict(costs)
    for via, origin, dest in itertools.product(
        {airport for leg in costs for airport in leg}, repeat=3
    ):
        if origin != dest and (origin, via) in min_costs and (via, dest) in min_costs:
            min_costs[origin, dest] = min(
                min_costs.get((origin, dest), math.inf),
                min_costs[origin, via] + min_costs[via, dest],
            )
    return min_costs


def assert_least_risk(result_df, data_dir: str, min_flights: int) -> None:
    legs = connect(data_dir).sql(
        f"""SELECT origin, dest, min(risk_score) FROM ({recommendations.ROUTE_CARRIER_RISKS_SQL})
            WHERE origin <> dest AND n_flights >= {min_flights} AND risk_score IS NOT NULL GROUP BY ALL"""
    )
    costs = {(origin, dest): cost for origin, dest, cost in legs.fetchall()}
    risks = compute_shortest_path_costs(costs)
    n_legs = compute_shortest_path_costs(dict.fromkeys(costs, 1))
    rows = result_df.collect()
    assert rows
    assert_same_rows(
        [row[:4] for row in rows],
        [(*pair, n_legs[pair], risks[pair]) for pair in risks],
    )
    for row in rows:
        stops = row.itinerary.split(" -> ")
        assert (stops[0], stops[-1]) == (row.origin, row.dest) and len(
            set(stops)
        ) == len(stops)
        assert sum(costs[leg] for leg in itertools.pairwise(stops)) == pytest.approx(
            row.total_risk
        )


@pytest.mark.parametrize("dataset", ["network_dir", "odd_dir", "sample_dir"])
def test_pagerank_matches_closed_form_solution(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    ranks = dict(network.airport_importance(spark, data_dir).collect())
    assert ranks == pytest.approx(solve_pagerank(data_dir), rel=1e-7)


def test_pagerank_converges_on_large_tree_feeding_long_cycle(spark, tmp_path):
    tree_edges = [(f"T{i}", f"T{i // 2}") for i in range(2, 1024)]
    cycle_edges = itertools.pairwise(["T1", *(f"C{i}" for i in range(30)), "T1"])
    write_parquet(
        tmp_path / "flights.parquet",
        [
            make_flight(origin=origin, dest=dest)
            for origin, dest in [*tree_edges, *cycle_edges]
        ],
    )
    ranks = dict(network.airport_importance(spark, str(tmp_path)).collect())
    assert ranks == pytest.approx(solve_pagerank(str(tmp_path)), rel=1e-7)


def test_pagerank_is_empty_for_graph_with_only_self_loops(spark):
    assert (
        importance.airport_pagerank(
            ROUTES.of(create_df(spark, [make_flight(dest="QAV")]))
        ).collect()
        == []
    )


def test_itineraries_have_minimum_total_risk(spark, network_dir):
    candidates_df = recommendation.candidates(
        ROUTE_CARRIER_STATS.of(read_flights(spark, network_dir)), min_flights=1
    )
    assert_least_risk(
        itineraries.least_risk_itineraries(candidates_df), network_dir, min_flights=1
    )


def test_itinerary_ties_break_by_fewest_legs_then_alphabetically(spark):
    legs = [
        make_flight(origin=origin, dest=dest)
        for origin, dest in ["AB", "BC", "AC", "BD", "CD"]
    ]
    candidates_df = recommendation.candidates(
        ROUTE_CARRIER_STATS.of(create_df(spark, legs)), min_flights=1
    )
    from_a_df = itineraries.least_risk_itineraries(candidates_df).filter("origin = 'A'")
    assert sorted(row.itinerary for row in from_a_df.collect()) == [
        "A -> B",
        "A -> B -> D",
        "A -> C",
    ]


def test_negative_leg_cost_is_clamped_to_zero(spark):
    flights_df = create_df(spark, [make_flight(cancelled=-1.0)])
    candidates_df = recommendation.candidates(
        ROUTE_CARRIER_STATS.of(flights_df), min_flights=1
    )
    assert itineraries.least_risk_itineraries(candidates_df).collect() == [
        ("QAV", "XLO", 1, 0.0, "QAV -> XLO")
    ]


def test_itineraries_handle_edge_case_rows(spark, odd_dir):
    assert_least_risk(
        recommendations.least_risk_itineraries(spark, odd_dir), odd_dir, min_flights=10
    )


def test_connected_components_handle_days_converging_at_different_iterations(
    spark, network_dir
):
    result_df = components.daily_components(read_flights(spark, network_dir))
    assert_matches_sql(result_df, network.DAILY_NETWORK_COMPONENTS_SQL, network_dir)
