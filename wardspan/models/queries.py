"""Query entry points that run each analysis directly from a data source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardspan.cohort import assembly, comorbidities, history
from wardspan.cohort.queries import index_stays
from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.clinical import LEVELS
from wardspan.glucose.events import (
    get_timed_glucose_readings,
    harmonize_glucose,
    insulin_doses,
)
from wardspan.glucose.first_day import get_all_glucose_holds
from wardspan.models import (
    bootstrap,
    checks,
    confounders,
    early_warning,
    imputation,
    matching,
    mixture,
    outcome_scan,
    prediction,
    propensity,
    sites,
    survival,
    time_varying,
    trajectories,
)
from wardspan.operators.frames import order_by_level
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables, Source
from wardspan.stays.chaining import CHAIN_KEY, CHAIN_WINDOW_COLUMNS, materialize_chains
from wardspan.stays.markers import materialize_chain_markers


def _materialize_index_stays(
    spark: SparkSession, source: Source, config: StudyConfig
) -> DataFrame:
    return materialize(index_stays(spark, source, config))


def _index_stays_with_start(tables: ClinicalTables, config: StudyConfig) -> DataFrame:
    """Return the materialized index stays with their ``chain_start`` column."""
    markers = materialize_chain_markers(tables, config)
    stays = assembly.index_stays(markers, tables, config)
    return materialize(
        stays.join(markers.select(CHAIN_KEY, "chain_start"), CHAIN_KEY),
        replacing=markers,
    )


def _order_by_glucose_category(report: DataFrame) -> DataFrame:
    return order_by_level(
        report, "glucose_category_twa", LEVELS["glucose_category_twa"]
    )


def survival_curves(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Estimate survival curves by glucose category and first-day insulin."""
    return survival.survival_curves(
        _materialize_index_stays(spark, source, config), config
    )


def discharge_competing_risks(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute cumulative incidence of live discharge and in-hospital death by glucose category."""
    tables = ClinicalTables(spark, source)
    stays = assembly.select_cohort_stays(
        materialize_chain_markers(tables, config), tables, config
    )
    columns = (
        *CHAIN_WINDOW_COLUMNS,
        "src_name",
        "first_measurement",
        "glucose_category_twa",
    )
    first_stays = assembly.get_earliest_stay_per_patient(stays.select(*columns))
    return survival.discharge_competing_risks(first_stays, tables.read("death"), config)


def insulin_logrank_test(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Test whether survival differs by first-day insulin within each glucose category."""
    return _order_by_glucose_category(
        survival.insulin_logrank_test(_materialize_index_stays(spark, source, config))
    )


def mortality_hazard_model(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Fit a risk-adjusted, site-stratified Cox model of mortality on glucose and insulin."""
    stays = _materialize_index_stays(spark, source, config)
    return survival.cox_model(stays, [*assembly.RISK_TERMS, "insulin"])


def proportional_hazards_check(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Test the Cox model's assumption that effects are constant over follow-up."""
    stays = _materialize_index_stays(spark, source, config)
    return survival.proportional_hazards_check(stays, [*assembly.RISK_TERMS, "insulin"])


def bootstrap_mortality_intervals(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Estimate mortality per glucose category, with bootstrap intervals clustered by patient."""
    cohort = assembly.build_final_cohort(ClinicalTables(spark, source), config)
    return _order_by_glucose_category(bootstrap.bootstrap_mortality_intervals(cohort))


def site_standardized_mortality(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Standardize each site's mortality to the case mix of the whole cohort."""
    return sites.site_standardized_mortality(index_stays(spark, source, config))


def site_random_effects_mortality(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Estimate risk-adjusted site mortality, with shrinkage to limit noise from small sites."""
    return sites.site_random_effects_mortality(
        _materialize_index_stays(spark, source, config)
    )


def insulin_propensity_weights(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute each patient's propensity score and stabilized weight for first-day insulin."""
    scored = propensity.with_propensity(_materialize_index_stays(spark, source, config))
    return scored.select("person_id", "insulin", "propensity", "stabilized_weight")


def high_dimensional_propensity(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    selected: int = confounders.SELECTED_FEATURES,
) -> DataFrame:
    """Rank history features as confounders and adjust the insulin effect for the top ones."""
    tables = ClinicalTables(spark, source)
    stays = _index_stays_with_start(tables, config)
    features = history.stay_history_features(stays, tables)
    return confounders.high_dimensional_propensity(stays, features, selected)


def insulin_outcome_scan(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Test every diagnosis for higher or lower incidence after first-day insulin."""
    tables = ClinicalTables(spark, source)
    return outcome_scan.insulin_outcome_scan(
        _index_stays_with_start(tables, config), tables, config
    )


def hypoglycemia_early_warning(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Predict six-hour hypoglycemia risk at each glucose reading from point-in-time features."""
    tables = ClinicalTables(spark, source)
    events = get_timed_glucose_readings(tables), insulin_doses(tables)
    reading_context = early_warning.build_reading_context(
        materialize_chains(tables, config), *events, config
    )
    return early_warning.hypoglycemia_early_warning(reading_context, config)


def propensity_matched_pairs(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Match insulin-treated and untreated patients 1:1 by propensity score within each site."""
    scored = propensity.with_propensity(_materialize_index_stays(spark, source, config))
    return matching.propensity_matched_pairs(scored)


def covariate_balance(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Report covariate balance between treatment groups before and after weighting and matching."""
    scored = propensity.with_propensity(_materialize_index_stays(spark, source, config))
    return checks.covariate_balance(scored, matching.propensity_matched_pairs(scored))


def mortality_risk_scores(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Predict each patient's out-of-fold mortality risk for use in risk adjustment."""
    return prediction.mortality_risk_scores(
        _materialize_index_stays(spark, source, config)
    )


def risk_calibration(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compare expected and observed deaths in each decile of the out-of-fold risk scores."""
    return checks.risk_calibration(mortality_risk_scores(spark, source, config))


def icu_treatment_classifier(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Classify ICU treatment from monitoring data using a model instead of manual thresholds."""
    markers = materialize_chain_markers(ClinicalTables(spark, source), config)
    return prediction.icu_treatment_classifier(markers)


def site_rate_mixture(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Estimate each site's threshold between ward and ICU monitoring rates."""
    return mixture.site_rate_mixture(
        materialize_chain_markers(ClinicalTables(spark, source), config)
    )


def glucose_trajectory_clusters(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Cluster stays into four groups by first-day glucose trajectory."""
    holds = get_all_glucose_holds(ClinicalTables(spark, source), config)
    block_means = materialize(trajectories.glucose_trajectories(holds, config))
    return trajectories.k_means(block_means, trajectories.BLOCK_MEANS)


def imputed_glucose_effect(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Estimate glucose's effect on mortality in all adults' first ICU stays, using imputation."""
    tables = ClinicalTables(spark, source)
    stays = assembly.build_adult_stays(
        assembly.filter_icu_stays(materialize_chain_markers(tables, config)),
        tables,
        config,
    )
    first_stays = materialize(
        assembly.build_index_stays(stays, tables.read("death"), config)
    )
    return imputation.imputed_glucose_effect(first_stays, config)


def time_varying_insulin_effect(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Estimate the effect of daily insulin in adults' first ICU stays, accounting for glucose."""
    tables = ClinicalTables(spark, source)
    adults = assembly.filter_adults(assembly.get_demographics(tables, config), config)
    icu_stays = assembly.filter_icu_stays(materialize_chain_markers(tables, config))
    first_stays = assembly.get_earliest_stay_per_patient(icu_stays).join(
        adults, "person_id"
    )
    stays = materialize(first_stays.withColumns(assembly.demographic_terms()))
    diagnoses = comorbidities.tagged_conditions(tables, "condition_start_date")
    prior_scores = comorbidities.prior_comorbidities(stays, diagnoses).select(
        CHAIN_KEY, "prior_score"
    )
    harmonized = harmonize_glucose(col("glucose"), col("unit_source_value"), config)
    days = time_varying.patient_days(
        materialize(stays.join(prior_scores, CHAIN_KEY)),
        get_timed_glucose_readings(tables, "unit_source_value").withColumn(
            "glucose", harmonized
        ),
        insulin_doses(tables),
        tables.read("death"),
        config,
    )
    return time_varying.time_varying_insulin_effect(materialize(days), stays.count())
