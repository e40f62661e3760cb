-- Exact quantiles of each site's monitoring rate.
-- uses: monitoring_rates
SELECT src_name, quantile_cont(rate, 0.50) AS p50_comb, quantile_cont(rate, 0.75) AS p75_comb,
    quantile_cont(rate, 0.90) AS p90_comb, count(*) AS n
FROM (SELECT src_name, combined_min_events_per_hour AS rate FROM monitoring_rates)
GROUP BY src_name
