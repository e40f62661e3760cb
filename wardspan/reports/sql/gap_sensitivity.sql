-- The whole chain table worked out afresh for each of five gaps.
-- variant gap_0: site_stay_counts with chaining_gap = SELECT INTERVAL 0 MINUTE AS gap
-- variant gap_90: site_stay_counts with chaining_gap = SELECT INTERVAL 90 MINUTE AS gap
-- variant gap_360: site_stay_counts with chaining_gap = SELECT INTERVAL 360 MINUTE AS gap
-- variant gap_720: site_stay_counts with chaining_gap = SELECT INTERVAL 720 MINUTE AS gap
-- variant gap_1440: site_stay_counts with chaining_gap = SELECT INTERVAL 1440 MINUTE AS gap
FROM gap_0 UNION ALL FROM gap_90 UNION ALL FROM gap_360 UNION ALL FROM gap_720 UNION ALL
FROM gap_1440
