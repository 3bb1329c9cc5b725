-- Summary statistics of the ticket fact's numeric columns.
WITH f AS ({ticket_fact_monthly}), l AS (
    SELECT 'unique_well_count' AS column_name, CAST(unique_well_count AS DOUBLE) AS x FROM f
    UNION ALL SELECT 'tickets_revenue', tickets_revenue FROM f
    UNION ALL SELECT 'operating_days', operating_days FROM f
    UNION ALL SELECT 'operating_cellmonth', operating_cellmonth FROM f
)
SELECT column_name, COUNT(x) AS count, AVG(x) AS mean, stddev_samp(x) AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, MAX(x) AS max
FROM l WHERE x IS NOT NULL GROUP BY column_name
