-- APG fact revenue in fiscal month 2022-11.
SELECT 'APG' AS geounit, DATE '2022-11-01' AS fiscal_month,
       CAST(coalesce(SUM(CAST(tickets_revenue AS DECIMAL(38, 2))), 0) AS DOUBLE) AS tickets_revenue
FROM ({ticket_fact_monthly})
WHERE geounit = 'APG' AND fiscal_month = DATE '2022-11-01'
