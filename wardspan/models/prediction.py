"""Out-of-fold predictions of mortality risk, and of ICU treatment from monitoring data alone."""

from pyspark.sql import DataFrame

from wardspan.cohort.assembly import RISK_TERMS
from wardspan.models.logistic import with_out_of_fold_predictions
from wardspan.reports.thresholds import RATE
from wardspan.stays.chaining import CHAIN_KEY

# Linear spline knots for the rate, in charted minutes per hour, from ward to ICU levels.
_RATE_KNOTS = (0.25, 0.5, 1.0, 2.0, 4.0)
_LOG_FEATURES = (
    RATE,
    "meas_per_hour",
    "obs_min_events_per_hour",
    "hospital_los_hours",
    "num_measurement_types",
    "distinct_minute_events",
    "obs_distinct_minute_events",
)


def mortality_risk_scores(stays: DataFrame) -> DataFrame:
    """Predict each index stay's out-of-fold probability of death."""
    scored = with_out_of_fold_predictions(stays, RISK_TERMS, "status", "risk")
    return scored.select("person_id", "fold", "status", "risk")


def icu_treatment_classifier(markers: DataFrame) -> DataFrame:
    """Predict each stay's out-of-fold probability of ICU treatment from its charting features.

    Counts and rates are highly skewed, so they are log-transformed. Site isn't a feature, so the
    model can score newly added sites.
    """
    terms = {f"log_{name}": f"log1p(greatest({name}, 0))" for name in _LOG_FEATURES}
    for knot_idx, knot in enumerate(_RATE_KNOTS):
        terms[f"above_knot_{knot_idx}"] = f"greatest(log1p({RATE}) - log1p({knot}D), 0)"
    model_input = markers.selectExpr(
        CHAIN_KEY,
        "person_id",
        "has_procedure OR has_drugs AS treated",
        *(f"{expr} AS {name}" for name, expr in terms.items()),
    )
    scored = with_out_of_fold_predictions(model_input, list(terms), "treated", "score")
    return scored.select(CHAIN_KEY, "fold", "treated", "score")
