"""Bootstrap confidence intervals for mortality, clustered by patient to handle repeat stays."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    percentile,
    sequence,
    try_divide,
    when,
)

from wardspan.functions.numbers import seeded_uniform

# Larger draws have a probability below 1e-15.
_MAX_POISSON_DRAW = 17


def _poisson_draw(uniform_col: str) -> Column:
    """Convert a uniform draw to a Poisson(1) variate using the inverse CDF."""
    pmf = (math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_DRAW))
    cases = (
        f"WHEN {uniform_col} < {cdf!r}D THEN {n}"
        for n, cdf in enumerate(accumulate(pmf))
    )
    return expr(f"CASE {' '.join(cases)} ELSE {_MAX_POISSON_DRAW} END")


def bootstrap_mortality_intervals(
    cohort: DataFrame, n_resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute mortality per glucose category with a 95% bootstrap percentile interval.

    Each resample gives each patient a Poisson(1) weight, which needs no coordination between
    partitions. All resamples are partially aggregated in one pass before the shuffle.
    """
    category_col = "glucose_category_twa"
    patients = cohort.groupBy(category_col, "person_id").agg(
        F.count("*").alias("rows"), F.sum("status").alias("deaths")
    )
    # Resample 0 is the original cohort.
    is_original = col("resample") == 0
    draws = when(is_original, 1).otherwise(_poisson_draw("uniform"))
    # The patient rows are small but compute-heavy, so Spark must not coalesce their partitions.
    n_partitions = cohort.sparkSession.sparkContext.defaultParallelism
    totals = (
        patients.repartition(n_partitions, "person_id")
        .withColumn("resample", explode(sequence(lit(0), lit(n_resamples))))
        .withColumn(
            "uniform", seeded_uniform(lit(seed), col("person_id"), col("resample"))
        )
        .withColumn("draws", draws)
        .groupBy(category_col, "resample")
        .agg(expr("sum(draws * rows) AS rows"), expr("sum(draws * deaths) AS deaths"))
    )
    mortality = try_divide("deaths", "rows")
    bounds = percentile(when(~is_original, mortality), [0.025, 0.975])
    return totals.groupBy(category_col).agg(
        F.max(when(is_original, col("rows"))).alias("n_rows"),
        F.max(when(is_original, mortality)).alias("mortality"),
        bounds[0].alias("ci_low"),
        bounds[1].alias("ci_high"),
    )
