"""Snapshot selected patients' records as a standalone source."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from wardspan.operators.frames import small_frame
from wardspan.session import run_concurrently
from wardspan.sources import files
from wardspan.sources.schemas import OMOP_SCHEMAS
from wardspan.sources.tables import ClinicalTables
from wardspan.vocabulary.code_lists import load_code_lists
from wardspan.vocabulary.codes import PROTOCOL_CODE_LISTS

EXTRACTED_TABLES = (*OMOP_SCHEMAS, "code_list")


def write_extract(
    tables: ClinicalTables, patients: DataFrame, output_dir: str
) -> DataFrame:
    """Write all records for ``patients``, a materialized DataFrame of IDs, and the full vocabulary.

    Overwrites any existing extract in ``output_dir``; jobs can't read it until all tables are
    written. Returns each table's source row count and its extracted row and patient counts.

    Raises:
        FileExistsError: if this would overwrite the source, or tables that aren't an extract.
    """
    spark = tables.spark
    extract = ClinicalTables(tables.spark, output_dir)
    _check_safe_to_overwrite(tables, extract)
    if not tables.has("code_list"):
        tables = tables.replacing(
            code_list=load_code_lists(tables, *PROTOCOL_CODE_LISTS)
        )

    def copy_table(name: str) -> None:
        df = tables.for_patients(patients).read(name, keep_nan=True)
        df.write.parquet(extract.path(name), mode="overwrite")

    def get_table_counts(name: str) -> tuple:
        written = extract.read(name)
        n_persons = (
            count_distinct("person_id") if "person_id" in written.columns else lit(None)
        )
        source_rows = tables.read(name, written.columns[0]).count()
        return name, source_rows, *written.agg(count("*"), n_persons).first()

    with files.rewriting(spark, output_dir):
        run_concurrently(
            spark, *(partial(copy_table, name) for name in EXTRACTED_TABLES)
        )
    counts = run_concurrently(
        spark, *(partial(get_table_counts, name) for name in EXTRACTED_TABLES)
    )
    schema = "table_name string, source_rows bigint, n_rows bigint, n_persons bigint"
    return small_frame(spark, counts, schema)


def _check_safe_to_overwrite(tables: ClinicalTables, extract: ClinicalTables) -> None:
    spark = tables.spark
    is_extract = files.was_rewritten(spark, extract.source)
    for name in filter(extract.has, EXTRACTED_TABLES):
        source = tables.path(name)
        target = files.to_absolute_uri(spark, extract.path(name))
        if not is_extract or (
            source and files.to_absolute_uri(spark, source) == target
        ):
            raise FileExistsError(
                f"Won't replace {target}: it is the source, or not an extract"
            )
