"""Export job entry points, each reading directly from a source.

``output`` is the directory for the exported files and defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from wardspan.cohort.assembly import select_cohort_stays, build_final_cohort
from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.exports import disclosure
from wardspan.exports.extracts import write_extract
from wardspan.exports.pseudonyms import deidentify, make_hmac_sha256
from wardspan.operators.frames import distinct_keys
from wardspan.sources import files
from wardspan.sources.csv_files import write_csv
from wardspan.sources.scratch import materialize, new_scratch_path
from wardspan.sources.tables import ClinicalTables, Source
from wardspan.stays.markers import materialize_chain_markers

SHARED_COHORT = "deidentified_cohort"
EXAMPLE_KEY = "example-key"


def deidentified_cohort(
    spark: SparkSession,
    source: Source,
    key: str | None = None,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Export the final cohort with IDs pseudonymized using ``key``, dates shifted and ages capped."""
    digest = make_hmac_sha256(key)
    deidentified = deidentify(
        build_final_cohort(ClinicalTables(spark, source), config), digest
    )
    output_dir = files.join(output or new_scratch_path(spark, "export"), SHARED_COHORT)
    write_csv(deidentified, output_dir)
    files.mark_complete(spark, output_dir)
    return deidentified


def deidentified_example(
    spark: SparkSession, source: Source, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Run ``deidentified_cohort`` with a public example key, which offers no privacy protection."""
    return deidentified_cohort(spark, source, EXAMPLE_KEY, config)


def reidentification_risk(
    spark: SparkSession,
    source: Source,
    key: str | None = None,
    config: StudyConfig = PROTOCOL_CONFIG,
    min_cell_size: int = disclosure.MIN_CELL_SIZE,
) -> DataFrame:
    """Count patients by age, sex, site and length of stay to assess risk before a release.

    Only the site pseudonyms depend on ``key``, which defaults to the public example key.
    """
    cohort = build_final_cohort(ClinicalTables(spark, source), config)
    deidentified = deidentify(cohort, make_hmac_sha256(key or EXAMPLE_KEY))
    return disclosure.reidentification_risk(deidentified, min_cell_size)


def cohort_source_extract(
    spark: SparkSession,
    source: Source,
    config: StudyConfig = PROTOCOL_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Write all records of the final cohort's patients as a source that reproduces the cohort."""
    tables = ClinicalTables(spark, source)
    stays = select_cohort_stays(
        materialize_chain_markers(tables, config), tables, config
    )
    patients = materialize(distinct_keys(stays, ["person_id"]))
    return write_extract(tables, patients, output or new_scratch_path(spark, "extract"))
