-- Raw ticket revenue per geounit and fiscal month.
SELECT geounit, fiscal_month, CAST(coalesce(SUM(CAST(net_value AS DECIMAL(20, 2))), 0) AS DOUBLE) AS revenue
FROM ({ticket_fiscal_months})
WHERE geounit IS NOT NULL AND fiscal_month IS NOT NULL
GROUP BY geounit, fiscal_month
