-- Pairs that are connected by links but have none of their own, by breadth-first search.
WITH RECURSIVE link(above, below) AS (
    SELECT DISTINCT ancestor_concept_id, descendant_concept_id FROM concept_ancestor
), reached(above, below, hops) USING KEY (above, below) AS (
    SELECT above, below, 1 FROM link
    UNION ALL
    SELECT DISTINCT reached.above, link.below, hops + 1
    FROM reached JOIN link ON link.above = reached.below
    WHERE NOT EXISTS (
        FROM recurring.reached AS seen WHERE seen.above = reached.above AND seen.below = link.below)
)
SELECT above AS ancestor_concept_id, below AS descendant_concept_id, hops
FROM reached WHERE hops > 1 AND above <> below
