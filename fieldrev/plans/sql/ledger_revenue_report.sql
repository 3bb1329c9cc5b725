-- Monthly service revenue per geounit, labelled by month end.
SELECT geounit, CAST(last_day(month_date) AS DATE) AS month_end,
       CAST(coalesce(SUM(CAST(revenue AS DECIMAL(20, 2))), 0) AS DOUBLE) AS revenue
FROM ({ledger_service_revenue}) WHERE geounit IS NOT NULL GROUP BY 1, 2
