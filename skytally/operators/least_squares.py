"""Least-squares regression for a small number of coefficients."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame


def fit_least_squares(df: DataFrame, terms: Sequence[str], target: str) -> list[float]:
    """Return the least-squares weights for predicting ``target`` from the SQL expressions ``terms``.

    The normal equations are computed in a single aggregation. An underdetermined system yields the
    minimum-norm solution, so all weights are 0 for empty input.
    """
    products = ", ".join(
        f"coalesce(sum(({term}) * ({other})), 0)"
        for term in terms
        for other in [*terms, target]
    )
    equations = np.reshape(
        df.selectExpr(f"array({products})").first()[0], (len(terms), -1)
    )
    return np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=None)[0].tolist()


def weighted_sum_sql(terms: Sequence[str], weights: Sequence[float]) -> str:
    """Return a SQL expression for the weighted sum of ``terms``."""
    return (
        "("
        + " + ".join(
            f"{weight!r}D * ({term})"
            for term, weight in zip(terms, weights, strict=True)
        )
        + ")"
    )
