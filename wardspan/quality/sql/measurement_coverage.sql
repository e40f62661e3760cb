-- Each month's measurements inside a stay, within the chaining gap of one, elsewhere and untimed.
-- uses: chain_visits
WITH placed AS (
    SELECT date_trunc('month', coalesce(taken, measurement_date))::DATE AS month_start, taken,
        EXISTS (FROM chain_visits AS stay WHERE stay.person_id = timed.person_id
            AND chain_start <= taken AND taken < chain_end) AS inside,
        EXISTS (FROM chain_visits AS stay, chaining_gap WHERE stay.person_id = timed.person_id
            AND chain_start < chain_end AND chain_start - gap <= taken AND taken < chain_end + gap)
                AS around
    FROM (SELECT *, measurement_datetime AS taken FROM measurement) AS timed
)
SELECT month_start, count(*) AS n_rows, count(*) FILTER (inside) AS n_in_stay,
    count(*) FILTER (around AND NOT inside) AS n_near_stay,
    count(*) FILTER (NOT around AND taken IS NOT NULL) AS n_elsewhere,
    count(*) FILTER (taken IS NULL) AS n_untimed
FROM placed
GROUP BY month_start
