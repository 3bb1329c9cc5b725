-- Summary statistics of the monthly revenue series.
WITH l AS (SELECT 'revenue' AS column_name, CAST(revenue AS DOUBLE) AS x FROM ({ledger_revenue_report}))
SELECT column_name, COUNT(x) AS count, AVG(x) AS mean, stddev_samp(x) AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, MAX(x) AS max
FROM l WHERE x IS NOT NULL GROUP BY column_name
