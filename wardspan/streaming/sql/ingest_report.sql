-- Distinct records per load date.
SELECT load_date, count(measurement_datetime) AS n_stored, count(*) - n_stored AS n_quarantined,
    count(measurement_datetime) FILTER (value_as_number IS NULL OR isnan(value_as_number))
        AS n_no_value,
    count(*) FILTER (load_date > measurement_datetime::DATE + 1) AS n_late
FROM (SELECT DISTINCT * FROM measurement)
GROUP BY load_date
