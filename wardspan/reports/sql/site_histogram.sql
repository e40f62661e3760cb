-- Each site's stays in 60 shared bins of the monitoring rate.
-- uses: monitoring_rates
WITH scaled AS (
    SELECT src_name, rate, min(rate) OVER () AS lowest, (max(rate) OVER () - lowest) / 59 AS width
    FROM (SELECT src_name, combined_min_events_per_hour AS rate FROM monitoring_rates)
), binned AS (
    SELECT *, if(width = 0, 0, ceil((rate - lowest) / width - 0.5 - 1e-8))::INT AS bin FROM scaled
)
SELECT src_name, bin, lowest + (bin - 0.5) * width AS bin_low,
    lowest + (bin + 0.5) * width AS bin_high,
    count(*) AS chains
FROM binned
GROUP BY ALL
