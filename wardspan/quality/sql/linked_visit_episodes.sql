-- Groups of visits connected by links; the lowest id spreads along them in both directions.
-- uses: visits_with_chain
WITH RECURSIVE link AS (
    SELECT unnest([a.visit_occurrence_id, b.visit_occurrence_id]) AS here,
        unnest([b.visit_occurrence_id, a.visit_occurrence_id]) AS there
    FROM visit_occurrence AS a JOIN visit_occurrence AS b
        ON a.preceding_visit_occurrence_id = b.visit_occurrence_id AND a.person_id = b.person_id
), reached(visit_occurrence_id, origin) AS (
    SELECT visit_occurrence_id, visit_occurrence_id FROM visit_occurrence
    UNION
    SELECT there, origin FROM reached JOIN link ON here = visit_occurrence_id WHERE origin < there
)
SELECT episode_id, visit.person_id, count(*) AS n_visits,
    min(visit_start_datetime) AS episode_start,
    max(visit_end_datetime) AS episode_end, count(DISTINCT global_chain_id) AS n_chains
FROM visit_occurrence AS visit
    JOIN (SELECT visit_occurrence_id, min(origin) AS episode_id FROM reached GROUP BY ALL)
        USING (visit_occurrence_id)
    LEFT JOIN visits_with_chain USING (visit_occurrence_id)
GROUP BY ALL
