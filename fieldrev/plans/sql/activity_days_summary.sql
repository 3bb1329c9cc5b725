-- Summary statistics of operating days and elapsed duration.
WITH l AS (
    SELECT 'operating_days' AS column_name, CAST(operating_days AS DOUBLE) AS x FROM ({operating_time_report})
    UNION ALL
    SELECT 'oa_duration_days', oa_duration_days FROM ({operating_time_report})
)
SELECT column_name, COUNT(x) AS count, AVG(x) AS mean, stddev_samp(x) AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, MAX(x) AS max
FROM l WHERE x IS NOT NULL GROUP BY column_name
