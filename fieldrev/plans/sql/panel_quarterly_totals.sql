-- Quarterly sums of the panel measures.
SELECT geounit, quarter, SUM(tickets_revenue) AS tickets_revenue, SUM(operating_cellmonth) AS operating_cellmonth,
       SUM(ledger_revenue) AS ledger_revenue, SUM(cell_months) AS cell_months
FROM ({activity_revenue_panel}) GROUP BY geounit, quarter
