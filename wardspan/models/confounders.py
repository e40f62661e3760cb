"""High-dimensional propensity scores (Schneeweiss et al., 2009).

Every code in the patients' histories is ranked by how much it could bias the effect of insulin on
death, and the top few hundred are added to the propensity model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    map_from_arrays,
    posexplode,
    sort_array,
    try_divide,
    when,
)

from wardspan.cohort.history import LOOK_BACK_COLUMNS
from wardspan.models.propensity import with_propensity
from wardspan.operators.scans import RunningAggregate, running_aggregates
from wardspan.sources.scratch import materialize
from wardspan.stays.chaining import CHAIN_KEY

SELECTED_FEATURES = 200
_FEATURE_KEYS = ["concept_id", "place", "lookback"]
_RANKING_DECIMALS = 9


def high_dimensional_propensity(
    stays: DataFrame, history: DataFrame, selected: int = SELECTED_FEATURES
) -> DataFrame:
    """Rank every ``history`` feature of the materialized index ``stays`` by potential bias.

    Every row also includes each arm's mortality, weighted to adjust for the top ``selected``
    features.
    """
    counts = map_from_arrays(lit(list(LOOK_BACK_COLUMNS)), array(*LOOK_BACK_COLUMNS))
    exploded = history.select(CHAIN_KEY, "concept_id", posexplode(counts)).toDF(
        CHAIN_KEY, *_FEATURE_KEYS, "n"
    )
    stay_features = materialize(exploded.filter("n > 0").drop("n"))
    ranking = materialize(rank_by_bias(stays, stay_features))
    is_selected = col("bias_rank") <= selected
    feature_indices = sort_array(
        collect_list((col("bias_rank") - 1).cast("int"))
    ).alias("features")
    indices_by_stay = (
        stay_features.join(broadcast(ranking.filter(is_selected)), _FEATURE_KEYS)
        .groupBy(CHAIN_KEY)
        .agg(feature_indices)
    )
    features = coalesce("features", array().cast("array<int>"))
    model_input = materialize(
        stays.join(indices_by_stay, CHAIN_KEY, "left").withColumn("features", features)
    )

    def weighted_risk(insulin: int) -> Column:
        weight = when(col("insulin") == insulin, col("stabilized_weight"))
        return F.sum(weight * col("status")) / F.sum(weight)

    effect = with_propensity(model_input, n_features=selected).agg(
        weighted_risk(1).alias("risk_treated"),
        weighted_risk(0).alias("risk_untreated"),
        try_divide(weighted_risk(1), weighted_risk(0)).alias("risk_ratio"),
    )
    effect_cols = {
        name: lit(value).cast("double")
        for name, value in effect.first().asDict().items()
    }
    return ranking.drop("place").withColumns({"selected": is_selected, **effect_cols})


def rank_by_bias(stays: DataFrame, stay_features: DataFrame) -> DataFrame:
    """Compute each feature's ``persons`` count, ``bias`` (Bross's formula) and ``bias_rank``."""
    count_exprs = (
        count("*").alias("persons"),
        count_if(col("insulin") == 1).alias("treated"),
        count_if(col("status") == 1).alias("deaths"),
    )
    total_persons, total_treated, total_deaths = stays.agg(*count_exprs).first()
    persons, treated, deaths = map(col, ("persons", "treated", "deaths"))
    treated_prevalence = treated / max(total_treated, 1)
    untreated_prevalence = (persons - treated) / max(total_persons - total_treated, 1)
    risk_with = (deaths + 0.5) / (persons + 1)
    risk_without = (total_deaths - deaths + 0.5) / (total_persons - persons + 1)
    excess_rr = greatest(risk_with / risk_without, risk_without / risk_with) - 1
    bias = F.abs(
        log(
            (treated_prevalence * excess_rr + 1)
            / (untreated_prevalence * excess_rr + 1)
        )
    )

    scored = (
        stay_features.join(stays, CHAIN_KEY)
        .groupBy(_FEATURE_KEYS)
        .agg(*count_exprs)
        .withColumn("bias", bias)
    )
    keyed = scored.withColumns(
        {"family": lit(0), "falling": -F.round("bias", _RANKING_DECIMALS)}
    )
    block = floor(-64 * log(10**-_RANKING_DECIMALS - col("falling")))
    order_cols = ["falling", "concept_id", "place"]
    rank_agg = {"bias_rank": RunningAggregate("sum", "1")}
    ranked = running_aggregates(
        materialize(keyed), ["family"], order_cols, block, rank_agg
    )
    return ranked.select(*_FEATURE_KEYS, "persons", "bias", "bias_rank")
