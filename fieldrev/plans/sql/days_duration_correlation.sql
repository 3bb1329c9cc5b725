-- Correlation of operating days with elapsed duration.
SELECT COUNT(*) AS n, corr(CAST(operating_days AS DOUBLE), oa_duration_days) AS r
FROM ({operating_time_report})
