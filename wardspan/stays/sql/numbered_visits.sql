-- Each eligible visit with the end that it is compared with, and the number of its chain.
-- uses: eligible_visits, chaining_gap, flaws_corrected
WITH compared AS (
    SELECT visit_occurrence_id, person_id, src_name,
        visit_start_datetime AS starts, visit_end_datetime AS ends,
        if('split_stays' IN corrected,
            max(visit_end_datetime) OVER earlier,
            last(visit_end_datetime) OVER earlier) AS prev_end,
        coalesce(starts > prev_end + gap, true) AS opener
    FROM eligible_visits, chaining_gap, flaws_corrected
    WINDOW earlier AS (
        PARTITION BY person_id, src_name
        ORDER BY visit_start_datetime, visit_end_datetime, visit_occurrence_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, (count(*) FILTER (opener) OVER (PARTITION BY person_id, src_name ORDER BY starts))::INT
    AS chain_id
FROM compared
