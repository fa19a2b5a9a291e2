"""Random samples of a fixed size per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    xxhash64,
)

from skytally.functions.flight import all_not_null, delayed
from skytally.functions.numeric import percentage
from skytally.operators.skew import with_running_total

SAMPLE_SIZE = 2000


def sample_per_group(
    rows: DataFrame, group: str, size: int, seed: int = 0
) -> DataFrame:
    """``size`` rows of each non-null group, or all of a smaller one, with the group's ``n_in_group``.

    Equal rows are counted, and a group's counts are laid end to end in a seeded order. ``size`` evenly spaced
    positions from a seeded start then pick the rows (systematic sampling). So all rows are equally likely,
    none is drawn twice, and neither the order nor the partitioning of the input matters. Only the drawn
    rows are ever generated.
    """
    # Hashes pass over nulls, so each value is followed by whether it is null.
    identity = [part for name in rows.columns for part in (name, isnull(name))]
    counted = (
        rows.filter(all_not_null(group))
        .groupBy(*rows.columns)
        .agg(count("*").alias("n_equal"))
    )
    shuffled = counted.withColumn("lot", xxhash64(lit(seed), *identity))
    lined_up = with_running_total(shuffled, [group], "lot", "n_equal")
    n_in_group = col("group_total")

    def n_picked_within(length: Column) -> Column:
        start = pmod(xxhash64(lit(seed), group), n_in_group)
        return call_function(
            "div", length * least(n_in_group, lit(size)) + start, n_in_group
        )

    n_drawn = n_picked_within(col("running_total")) - n_picked_within(
        col("running_total") - col("n_equal")
    )
    copies = explode(array_repeat(n_in_group, n_drawn.cast("int")))
    return lined_up.select(*rows.columns, copies.alias("n_in_group"))


def estimate_punctuality(
    flights: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Each carrier's share of delayed flights in a random sample of ``size`` of its arrivals."""
    arrivals = flights.filter(all_not_null("arr_delay")).select(
        "op_carrier", "arr_delay"
    )
    return (
        sample_per_group(arrivals, "op_carrier", size, seed)
        .groupBy("op_carrier")
        .agg(
            F.max("n_in_group").alias("n_with_delay_data"),
            count("*").alias("n_sampled"),
            percentage(F.sum(delayed()), count("*")).alias("pct_delayed"),
        )
    )
