"""PageRank of the airports in the route network.

Teleportation and the rank of dangling nodes (airports without departures) are both distributed uniformly.
The ranks are therefore proportional to the solution of ``score = 1 + flow(score)``, where ``flow``
propagates damped scores along the routes, and only need to be normalized once, at the end.

Iterating ``flow`` takes about a hundred joins to converge. Restarted GMRES (Saad and Schultz, 1986)
needs a third as many: it propagates the residual for a few hops, then updates the scores with the
linear combination of those hops that minimizes the residual. If the unweighted sum of the hops
leaves a smaller residual, that is used instead, which guarantees progress.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from skytally.operators.least_squares import fit_least_squares, weighted_sum_sql
from skytally.sources.schemas import ROUTE_KEY
from skytally.sources.scratch import ScratchFolder

DAMPING = 0.85
_HOPS_PER_ITERATION = 8


def airport_pagerank(
    routes: DataFrame, damping: float = DAMPING, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each airport's PageRank over all years of the ``routes`` mart, weighting routes by flight count.

    Self-loops (flights that return to their origin) are excluded. The relative error of every score is
    at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    scratch = ScratchFolder(routes.sparkSession, "importance")
    edges = scratch.store("links", _build_transition_edges(routes, damping))
    scores = edges.filter("origin = dest").selectExpr(
        "origin AS airport", "0D AS score", "1D AS residual"
    )
    for iteration in itertools.count():
        hops = scratch.store(f"hops-{iteration}", _propagate_residuals(scores, edges))
        scratch.remove(f"hops-{iteration - 1}")
        scores, max_residual = _update_scores(hops)
        if max_residual <= tolerance:
            total = scores.agg(F.sum("score")).scalar()
            return scores.select("airport", (col("score") / total).alias("importance"))


def _build_transition_edges(routes: DataFrame, damping: float) -> DataFrame:
    """Build one edge per route, with its damped transition probability in ``share``.

    Every airport also gets a self-loop with share 0, which preserves its row through each hop's join.
    """
    share = damping * try_divide(
        "n_flights", F.sum("n_flights").over(Window.partitionBy("origin"))
    )
    return (
        routes.filter("origin != dest")
        .selectExpr(
            "stack(3, origin, dest, n_flights, origin, origin, 0L, dest, dest, 0L)"
        )
        .toDF(*ROUTE_KEY, "n_flights")
        .groupBy(*ROUTE_KEY)
        .agg(F.sum("n_flights").alias("n_flights"))
        .select(*ROUTE_KEY, coalesce(share, lit(0.0)).alias("share"))
    )


def _propagate_residuals(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each airport's ``score`` and, in ``hop_i``, the residual propagated to it after ``i`` hops."""
    hops = scores.toDF("origin", "score", "hop_0")
    for hop in range(_HOPS_PER_ITERATION):
        preserved = (
            expr(f"sum(IF(origin = dest, {name}, 0)) AS {name}")
            for name in hops.columns[1:]
        )
        next_hop = expr(f"sum(share * hop_{hop}) AS hop_{hop + 1}")
        hops = (
            hops.join(edges, "origin")
            .groupBy("dest")
            .agg(*preserved, next_hop)
            .withColumnRenamed("dest", "origin")
        )
    return hops.withColumnRenamed("origin", "airport")


def _update_scores(hops: DataFrame) -> tuple[DataFrame, float]:
    """Return the updated scores with their residuals, and the maximum absolute residual.

    Adding ``hop_i`` to the scores reduces the residual by ``hop_i - hop_(i+1)``.
    """
    hop_columns = [f"hop_{hop}" for hop in range(_HOPS_PER_ITERATION)]
    residual_reductions = [
        f"hop_{hop} - hop_{hop + 1}" for hop in range(_HOPS_PER_ITERATION)
    ]

    def residual_sql(weights: list[float]) -> str:
        return f"hop_0 - {weighted_sum_sql(residual_reductions, weights)}"

    def residual_norms_sql(weights: list[float]) -> str:
        return f"struct(coalesce(sum(abs({residual_sql(weights)})), 0), coalesce(max(abs({residual_sql(weights)})), 0))"

    candidates = [
        fit_least_squares(hops, residual_reductions, "hop_0"),
        [1.0] * _HOPS_PER_ITERATION,
    ]
    (_, max_residual), weights = min(
        zip(hops.selectExpr(*map(residual_norms_sql, candidates)).first(), candidates)
    )
    score_sql = f"score + {weighted_sum_sql(hop_columns, weights)}"
    return (
        hops.selectExpr(
            "airport", f"{score_sql} AS score", f"{residual_sql(weights)} AS residual"
        ),
        max_residual,
    )
