"""Additive models: an intercept plus one effect per factor and code, stored as a plain, readable table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat_ws, lit

from skytally.sources.schemas import DOUBLE, STRING, build_schema
from skytally.sources.scratch import broadcast_if_small

EFFECTS_SCHEMA = build_schema({"factor": STRING, "code": STRING, "effect": DOUBLE})
INTERCEPT = "base"

_NO_LIMIT = 2**31 - 1


def one_hot_encode_cells(
    cells: DataFrame, factors: Sequence[str]
) -> tuple[DataFrame, list[tuple[str, str | None]]]:
    """Return the cells' ``label``, ``weight`` and one-hot ``features``, plus the factor and code of each feature.

    Null is encoded as its own category.
    """
    levels = array(*(concat_ws("=", lit(factor), factor) for factor in factors))
    levels_df = cells.select(levels.alias("levels"), "label", "weight")
    encoder = CountVectorizer(
        inputCol="levels", outputCol="features", vocabSize=_NO_LIMIT
    ).fit(levels_df)
    parsed_levels = [level.partition("=") for level in encoder.vocabulary]
    codes = [
        (factor, code if has_code else None) for factor, has_code, code in parsed_levels
    ]
    return encoder.transform(levels_df).drop("levels"), codes


def fit_effects(
    cells: DataFrame, factors: Sequence[str], fit: Callable[[DataFrame], Model]
) -> DataFrame:
    """Call ``fit`` on the output of :func:`one_hot_encode_cells` and return the linear model as an effects table."""
    encoded, codes = one_hot_encode_cells(cells, factors)
    model = fit(encoded)
    return effects_table(
        cells.sparkSession,
        model.intercept,
        dict(zip(codes, model.coefficients.toArray())),
    )


def effects_table(
    spark: SparkSession, base: float, effects: Mapping[tuple[str, str | None], float]
) -> DataFrame:
    """Build an ``EFFECTS_SCHEMA`` DataFrame from the intercept ``base`` and the effect of each factor and code."""
    factors, codes = zip((INTERCEPT, None), *effects)
    columns = [
        pa.array(factors),
        pa.array(codes, pa.string()),
        pa.array([base, *effects.values()]),
    ]
    return spark.createDataFrame(pa.table(columns, EFFECTS_SCHEMA.names))


def with_summed_effects(
    df: DataFrame, effects: DataFrame, factors: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the intercept plus the effects of the row's codes. Unseen codes contribute zero.

    The stored ``effects`` are counted and, if small enough, broadcast to avoid shuffling ``df``.
    """
    total = effects.filter(col("factor") == INTERCEPT).select("effect").scalar()
    lookup, joined = broadcast_if_small(effects), df
    for factor in factors:
        code_col = f"{factor}_code"
        effect_col = f"{factor}_effect"
        factor_effects = lookup.filter(col("factor") == factor).select(
            col("code").try_cast(df.schema[factor].dataType).alias(code_col),
            col("effect").alias(effect_col),
        )
        joined = joined.join(
            factor_effects, col(factor).eqNullSafe(col(code_col)), "left"
        )
        total += coalesce(effect_col, lit(0.0))
    return joined.withColumn(output_col, total).selectExpr(*df.columns, output_col)
