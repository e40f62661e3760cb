"""Declared schemas for every table that the jobs read or pass downstream."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, raise_error, when
from pyspark.sql.types import StructType

Columns = Mapping[str, str]

_VISIT_SCHEMA = {
    "visit_occurrence_id": "bigint",
    "person_id": "bigint",
    "visit_concept_id": "bigint",
    "visit_start_datetime": "timestamp_ntz",
    "visit_end_datetime": "timestamp_ntz",
    "src_name": "string",
    "preceding_visit_occurrence_id": "bigint",
}

OMOP_SCHEMAS: dict[str, Columns] = {
    "visit_occurrence": _VISIT_SCHEMA,
    "procedure_occurrence": {
        "procedure_occurrence_id": "bigint",
        "person_id": "bigint",
        "procedure_concept_id": "bigint",
        "procedure_date": "date",
        "procedure_datetime": "timestamp_ntz",
    },
    "drug_exposure": {
        "drug_exposure_id": "bigint",
        "person_id": "bigint",
        "drug_concept_id": "bigint",
        "route_concept_id": "bigint",
        "drug_exposure_start_date": "date",
        "drug_exposure_start_datetime": "timestamp_ntz",
        "drug_exposure_end_date": "date",
        "drug_exposure_end_datetime": "timestamp_ntz",
    },
    "measurement": {
        "measurement_id": "bigint",
        "person_id": "bigint",
        "measurement_concept_id": "bigint",
        "measurement_date": "date",
        "measurement_datetime": "timestamp_ntz",
        "value_as_number": "double",
        "unit_source_value": "string",
        "load_date": "date",
    },
    "observation": {
        "observation_id": "bigint",
        "person_id": "bigint",
        "observation_concept_id": "bigint",
        "observation_date": "date",
        "observation_datetime": "timestamp_ntz",
        "value_as_string": "string",
    },
    "condition_occurrence": {
        "condition_occurrence_id": "bigint",
        "person_id": "bigint",
        "condition_concept_id": "bigint",
        "condition_start_date": "date",
    },
    "person": {
        "person_id": "bigint",
        "gender_concept_id": "bigint",
        "year_of_birth": "int",
    },
    "death": {"person_id": "bigint", "death_date": "date"},
    "concept": {
        "concept_id": "bigint",
        "concept_name": "string",
        "domain_id": "string",
        "vocabulary_id": "string",
        "concept_class_id": "string",
        "standard_concept": "string",
        "invalid_reason": "string",
    },
    "concept_ancestor": {
        "ancestor_concept_id": "bigint",
        "descendant_concept_id": "bigint",
    },
}

INPUT_SCHEMAS: dict[str, Columns] = {
    **OMOP_SCHEMAS,
    "code_list": {"list_name": "string", "concept_id": "bigint"},
    "visit_correction": {
        "correction_id": "bigint",
        "corrected_datetime": "timestamp_ntz",
        "change_type": "string",
        **_VISIT_SCHEMA,
    },
    "chart_review": {
        "chart_review_id": "bigint",
        "visit_occurrence_id": "bigint",
        "reviewer_id": "bigint",
        "review_datetime": "timestamp_ntz",
        "icu_verdict": "string",
    },
}

CHAIN_SCHEMA: Columns = {
    "person_id": "bigint",
    "src_name": "int",
    "chain_id": "int",
    "global_chain_id": "string",
    "chain_start": "timestamp_ntz",
    "chain_end": "timestamp_ntz",
    "n_visits": "bigint",
}

CHAIN_MARKER_SCHEMA: Columns = {
    "person_id": "bigint",
    "src_name": "int",
    "global_chain_id": "string",
    "chain_start": "timestamp_ntz",
    "chain_end": "timestamp_ntz",
    "hospital_los_hours": "double",
    "has_procedure": "boolean",
    "has_drugs": "boolean",
    "num_measurements": "bigint",
    "num_measurement_types": "bigint",
    "distinct_minute_events": "bigint",
    "num_observations": "bigint",
    "obs_distinct_minute_events": "bigint",
    "meas_per_hour": "double",
    "meas_min_events_per_hour": "double",
    "obs_min_events_per_hour": "double",
    "combined_min_events_per_hour": "double",
    "icu_by_procedure": "boolean",
    "icu_by_drug": "boolean",
    "icu_by_monitoring": "boolean",
    "icu_level_care": "boolean",
}

# Source types that can be cast to each declared type.
_CONVERTIBLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float", "decimal"},
    "string": {"tinyint", "smallint", "int", "bigint", "char", "varchar"},
    "timestamp_ntz": {"timestamp"},
}

# The subset of conversions that the Parquet reader applies natively to each file.
_READER_CONVERSIONS = {
    ("int", "bigint"),
    ("float", "double"),
    ("timestamp", "timestamp_ntz"),
}

# Defaults that the Parquet reader fills in when a file lacks a column; never found in real data.
_MISSING_COLUMN_SENTINELS = {
    "tinyint": "-127",
    "smallint": "-32767",
    "int": "-2147483641",
    "bigint": "-9223372036854775783",
    "float": "-3.1e38",
    "double": "-1.23e308",
    "string": "(the file has no such column)",
    "date": "0001-02-03",
    "timestamp_ntz": "0001-02-03 04:05:06.000007",
}
_SENTINEL_KEY = "mark_of_absence"


class SchemaError(ValueError):
    """A declared column is missing from a table or has an incompatible type."""


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def validate_columns(
    source_schema: StructType, columns: Columns, table: str
) -> Columns:
    """Validate the declared columns, ignoring case in names, and return their source types.

    Raises:
        SchemaError: naming the table and the column that is missing or has an incompatible type.
    """
    source_types = {
        field.name.lower(): field.dataType.simpleString() for field in source_schema
    }
    for name, declared_type in columns.items():
        if name not in source_types:
            raise SchemaError(f"Table {table} has no column {name}")
        base_type, _, type_params = source_types[name].partition("(")
        if base_type == "decimal" and type_params.endswith(",0)"):
            base_type = "bigint"
        if base_type != declared_type and base_type not in _CONVERTIBLE_TYPES.get(
            declared_type, ()
        ):
            raise SchemaError(
                f"Column {name} of table {table} is {source_types[name]} and can't be read as {declared_type}"
            )
    return {name: source_types[name] for name in columns}


def get_parquet_read_types(
    source_schema: StructType, columns: Columns, table: str
) -> Columns:
    """Return the declared types, or the source type where a column must be cast after reading."""
    return {
        name: columns[name] if (dtype, columns[name]) in _READER_CONVERSIONS else dtype
        for name, dtype in validate_columns(source_schema, columns, table).items()
    }


def build_sentinel_schema(columns: Columns) -> StructType:
    """Build a Parquet read schema that fills missing columns with sentinel values.

    This lets ``conform_to_schema`` distinguish a column missing from a file from null values.
    """
    schema = StructType.fromDDL(to_ddl(columns))
    for field, dtype in zip(schema, columns.values()):
        sentinel = (
            _MISSING_COLUMN_SENTINELS.get(dtype)
            or f"-{'9' * field.dataType.precision}e-{field.dataType.scale}"
        )
        field.metadata = dict.fromkeys(
            ["EXISTS_DEFAULT", _SENTINEL_KEY], f"CAST('{sentinel}' AS {dtype})"
        )
    return schema


def conform_to_schema(df: DataFrame, columns: Columns, table: str) -> DataFrame:
    """Validate ``df`` and select only the declared columns, in their declared order and types.

    Timezone-aware timestamps are converted to UTC. If ``df`` was read using
    ``build_sentinel_schema``, the task that opens a file with a missing column fails the job, so
    the files need no separate validation pass.
    """
    source_types = validate_columns(df.schema, columns, table)
    for field in df.schema:
        if field.name in columns and _SENTINEL_KEY in field.metadata:
            # A plain comparison would be optimized away under an equality filter on the column.
            is_missing = expr(
                f"array_contains(array({field.metadata[_SENTINEL_KEY]}), {field.name})"
            )
            error_message = (
                f"Table {table} has no column {field.name} in one of its files"
            )
            df = df.filter(
                when(is_missing, raise_error(lit(error_message))).otherwise(True)
            )

    def build_cast_expr(name: str, dtype: str) -> str:
        if source_types[name] == "timestamp":
            return f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({name})"
        return f"CAST({name} AS {dtype})"

    return df.selectExpr(
        *(f"{build_cast_expr(*column)} AS {column[0]}" for column in columns.items())
    )
