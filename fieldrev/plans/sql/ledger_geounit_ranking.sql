-- Total service revenue per geounit, largest first.
WITH t AS (
    SELECT geounit, CAST(SUM(CAST(revenue AS DECIMAL(38, 2))) AS DOUBLE) AS total_revenue
    FROM ({ledger_revenue_report}) GROUP BY geounit
)
SELECT geounit, total_revenue, CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, geounit) AS INTEGER) AS rank FROM t
