-- Rows and missing values per column; an empty table still has its columns.
WITH filled AS (
    SELECT 'visit_occurrence' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM visit_occurrence
    UNION ALL BY NAME
    SELECT 'procedure_occurrence' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM procedure_occurrence
    UNION ALL BY NAME
    SELECT 'drug_exposure' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM drug_exposure
    UNION ALL BY NAME
    SELECT 'measurement' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(value_as_number), NULL, value_as_number) AS value_as_number)
        FROM measurement)
    UNION ALL BY NAME
    SELECT 'observation' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM observation
    UNION ALL BY NAME
    SELECT 'condition_occurrence' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM condition_occurrence
    UNION ALL BY NAME SELECT 'person' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM person
    UNION ALL BY NAME SELECT 'death' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM death
    UNION ALL BY NAME SELECT 'concept' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM concept
    UNION ALL BY NAME
    SELECT 'concept_ancestor' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM concept_ancestor
)
SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_missing
FROM filled UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
