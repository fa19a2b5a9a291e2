"""Ridge regression on categorical features, solved to double precision."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    explode,
    from_json,
    lit,
    unwrap_udt,
)

from skytally.models.effects import effects_table, one_hot_encode_cells
from skytally.sources.scratch import kept_in_memory

_RELATIVE_TOLERANCE = 1e-13


def fit_ridge(cells: DataFrame, factors: list[str], penalty: float) -> DataFrame:
    """Fit weighted least squares with an L2 ``penalty`` on the effects and an unpenalized intercept.

    Solves the normal equations with matrix-free conjugate gradients: each iteration is a single
    aggregation over the cells that returns one value per category. An optimizer that compares loss
    values, such as L-BFGS, would stall at half the significant digits.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the effects are not unique")
    if cells.isEmpty():
        return effects_table(cells.sparkSession, base=0.0, effects={})
    encoded, categories = one_hot_encode_cells(cells, factors)
    term_indices = array_append(unwrap_udt("features")["indices"], len(categories))
    penalties = np.append(np.full(len(categories), penalty), 0)

    with kept_in_memory(
        encoded.select(term_indices.alias("terms"), "label", "weight")
    ) as training_df:

        def weighted_sum_by_term(value: Column) -> np.ndarray:
            weighted = training_df.select(
                explode("terms").alias("term"), (col("weight") * value).alias("share")
            )
            return (
                weighted.groupBy("term")
                .sum("share")
                .toArrow()
                .sort_by("term")[1]
                .to_numpy()
            )

        def predict(coefficients: np.ndarray) -> Column:
            # Serialize to JSON to send the array to Spark in one call instead of one per element.
            lookup = from_json(lit(json.dumps(coefficients.tolist())), "ARRAY<DOUBLE>")
            return aggregate("terms", lit(0.0), lambda acc, term: acc + lookup[term])

        diagonal, residual = weighted_sum_by_term(
            lit(1.0)
        ) + penalties, weighted_sum_by_term(col("label"))
        effects, direction = np.zeros(len(diagonal)), residual / diagonal
        error = initial_error = residual @ direction
        while error > _RELATIVE_TOLERANCE**2 * initial_error:
            matvec = weighted_sum_by_term(predict(direction)) + penalties * direction
            step_size = error / (direction @ matvec)
            effects, residual = (
                effects + step_size * direction,
                residual - step_size * matvec,
            )
            error, previous_error = residual @ (residual / diagonal), error
            direction = residual / diagonal + error / previous_error * direction
    return effects_table(
        cells.sparkSession, effects[-1], dict(zip(categories, effects))
    )
