-- Monthly ticket revenue beside ledger service revenue per geounit from 2022-10.
WITH t AS (
    SELECT geounit, fiscal_month AS month, revenue AS tickets_revenue FROM ({ticket_revenue_report})
), l AS (
    SELECT geounit, month_date AS month, CAST(coalesce(SUM(CAST(revenue AS DECIMAL(20, 2))), 0) AS DOUBLE) AS ledger_revenue
    FROM ({ledger_service_revenue}) WHERE geounit IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(t.geounit, l.geounit) AS geounit, coalesce(t.month, l.month) AS month,
       coalesce(t.tickets_revenue, 0.0) AS tickets_revenue, coalesce(l.ledger_revenue, 0.0) AS ledger_revenue
FROM t FULL OUTER JOIN l ON t.geounit = l.geounit AND t.month = l.month
WHERE coalesce(t.month, l.month) >= DATE '2022-10-01'
