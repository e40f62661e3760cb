"""Monitoring-rate distributions, computed per site because charting frequency varies by site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, percentile_approx

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.clinical import meets_icu_rule
from wardspan.operators.quantiles import SKETCH_ACCURACY, exact_quantiles
from wardspan.sources.scratch import materialize
from wardspan.stays.chaining import CHAIN_KEY

RATE = "combined_min_events_per_hour"

# Floating-point tolerances: in bin widths for bin edges, and relative for thresholds.
_EDGE_TOLERANCE = 1e-8
_THRESHOLD_TOLERANCE = 1e-9


def quantile_columns(config: StudyConfig = PROTOCOL_CONFIG) -> dict[str, float]:
    """Map output column names, such as ``p75_comb``, to the configured quantiles."""
    return {f"p{100 * p:g}_comb".replace(".", "_"): p for p in config.quantiles}


def site_thresholds(
    markers: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute exact monitoring-rate quantiles over all ``n`` stays at each site."""
    return exact_quantiles(markers, ["src_name"], RATE, quantile_columns(config))


def approx_site_thresholds(
    markers: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Approximate ``site_thresholds`` using a single-pass sketch with at most 0.01% rank error."""
    columns = quantile_columns(config)
    sketch = percentile_approx(RATE, list(columns.values()), SKETCH_ACCURACY)
    quantiles = (sketch[index].alias(name) for index, name in enumerate(columns))
    return markers.groupBy("src_name").agg(*quantiles, count("*").alias("n"))


def site_histogram(
    markers: DataFrame, config: StudyConfig = PROTOCOL_CONFIG, column: str = RATE
) -> DataFrame:
    """Count stays per site and non-empty bin of ``column``, using the same bins for all sites.

    The first and last bins are centred on the minimum and maximum. Upper edges are inclusive.
    """
    min_val, max_val = (
        value or 0.0 for value in markers.agg(F.min(column), F.max(column)).first()
    )
    bin_width = (max_val - min_val) / (config.histogram_bins - 1)
    offset_in_bins = (col(column) - min_val) / (bin_width or 1.0)
    bin_index = ceil(offset_in_bins - 0.5 - _EDGE_TOLERANCE).cast("int")
    return (
        markers.groupBy("src_name", bin_index.alias("bin"))
        .agg(count("*").alias("chains"))
        .select(
            "src_name",
            "bin",
            (min_val + (col("bin") - 0.5) * bin_width).alias("bin_low"),
            (min_val + (col("bin") + 0.5) * bin_width).alias("bin_high"),
            "chains",
        )
    )


def site_adjusted_icu(
    markers: DataFrame, config: StudyConfig = PROTOCOL_CONFIG, quantile: float = 0.75
) -> DataFrame:
    """Reclassify each stay using its site's ``quantile`` as the monitoring threshold."""
    thresholds = exact_quantiles(
        markers, ["src_name"], RATE, {"site_threshold": quantile}
    )
    num_types = col("num_measurement_types")
    meets_threshold = col(RATE) >= col("site_threshold") * (1 - _THRESHOLD_TOLERANCE)
    monitored = meets_threshold & (num_types >= config.min_types_threshold)
    treatment_flags = col("has_procedure"), col("has_drugs")
    is_icu = meets_icu_rule(
        *treatment_flags, monitored, col("meas_per_hour"), num_types, config
    )
    return markers.join(materialize(thresholds), "src_name").select(
        CHAIN_KEY,
        "src_name",
        "site_threshold",
        monitored.alias("site_monitoring"),
        "icu_level_care",
        is_icu.alias("icu_site_adjusted"),
    )
