-- Operating days by the calendar month of each activity's first start.
SELECT CAST(date_trunc('month', oa_start) AS DATE) AS month, CAST(SUM(operating_days) AS BIGINT) AS operating_days
FROM ({journal_operating_days})
GROUP BY 1
