-- Fact revenue and cell-months per geounit and fiscal month.
SELECT geounit, fiscal_month,
       CAST(SUM(CAST(tickets_revenue AS DECIMAL(38, 2))) AS DOUBLE) AS tickets_revenue,
       SUM(operating_cellmonth) AS operating_cellmonth
FROM ({ticket_fact_monthly})
GROUP BY geounit, fiscal_month
