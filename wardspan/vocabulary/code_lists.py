"""Load the study's named code lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardspan.operators.frames import small_frame
from wardspan.sources.schemas import INPUT_SCHEMAS, to_ddl
from wardspan.sources.tables import ClinicalTables
from wardspan.vocabulary.codes import PROTOCOL_CODE_LISTS


def load_code_lists(tables: ClinicalTables, *list_names: str) -> DataFrame:
    """Return ``list_name`` and ``concept_id`` rows for the given code lists.

    Reads the source's ``code_list`` table, falling back to the protocol lists if it does not exist.
    """
    if tables.has("code_list"):
        return tables.read("code_list").filter(col("list_name").isin(*list_names))
    rows = [(name, code) for name in list_names for code in PROTOCOL_CODE_LISTS[name]]
    return small_frame(tables.spark, rows, to_ddl(INPUT_SCHEMAS["code_list"]))
