-- Summary statistics of the detail table's revenue and well counts.
WITH d AS ({ticket_detail_groups}), l AS (
    SELECT 'revenue' AS column_name, revenue AS x FROM d
    UNION ALL SELECT 'well_count', CAST(well_count AS DOUBLE) FROM d
)
SELECT column_name, COUNT(x) AS count, AVG(x) AS mean, stddev_samp(x) AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, MAX(x) AS max
FROM l WHERE x IS NOT NULL GROUP BY column_name
