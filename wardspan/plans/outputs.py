"""Names and schemas of the study's CSV outputs."""

from wardspan.cohort.assembly import ICU_COHORT_SCHEMA
from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.reports.thresholds import quantile_columns
from wardspan.sources.schemas import CHAIN_MARKER_SCHEMA, Columns

CHAIN_TABLE = "icu_chains_chainlevel"
SITE_SUMMARY = "icu_by_site_summary"
SITE_THRESHOLDS = "icu_site_thresholds"
SITE_HISTOGRAM = "combined_events_hist_by_site"
COHORT = "cohort_merged_icu"


def output_columns(config: StudyConfig = PROTOCOL_CONFIG) -> dict[str, Columns]:
    """Return the schema of each output, keyed by output name."""
    return {
        CHAIN_TABLE: CHAIN_MARKER_SCHEMA,
        SITE_SUMMARY: {
            "src_name": "int",
            **dict.fromkeys(
                ["chains", "n_proc", "n_drug", "n_icu", "n_monitor"], "bigint"
            ),
            **dict.fromkeys(
                ["pct_proc", "pct_drug", "pct_icu", "pct_monitor"], "double"
            ),
        },
        SITE_THRESHOLDS: {
            "src_name": "int",
            **dict.fromkeys(quantile_columns(config), "double"),
            "n": "bigint",
        },
        SITE_HISTOGRAM: {
            "src_name": "int",
            "bin": "int",
            "bin_low": "double",
            "bin_high": "double",
            "chains": "bigint",
        },
        COHORT: ICU_COHORT_SCHEMA,
    }
