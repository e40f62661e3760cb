"""Re-identification risk of the de-identified cohort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, floor, lit

MIN_CELL_SIZE = 5


def reidentification_risk(
    deidentified: DataFrame, min_cell_size: int = MIN_CELL_SIZE
) -> DataFrame:
    """Count patients and stays by age, sex, site and length of stay in whole days.

    ``risk`` is the probability of re-identifying a patient from these quasi-identifiers.
    """
    quasi_identifiers = (
        "age",
        coalesce("sex", lit("Unknown")).alias("sex"),
        "site_pseudonym",
        floor(col("hospital_los_hours") / 24).cast("int").alias("los_days"),
    )
    cell_counts = deidentified.groupBy(*quasi_identifiers).agg(
        count_distinct("person_pseudonym").alias("patients"),
        count_distinct("stay_pseudonym").alias("stays"),
    )
    n_patients = col("patients")
    return cell_counts.withColumns(
        {"risk": 1 / n_patients, "too_few": n_patients < min_cell_size}
    )
