-- Ticket and ledger totals per geounit since 2022-10 and their gap.
WITH s AS (
    SELECT geounit, CAST(SUM(CAST(tickets_revenue AS DECIMAL(38, 2))) AS DOUBLE) AS tickets_total,
           CAST(SUM(CAST(ledger_revenue AS DECIMAL(38, 2))) AS DOUBLE) AS ledger_total
    FROM ({revenue_reconciliation}) GROUP BY geounit
)
SELECT geounit, tickets_total, ledger_total, ledger_total - tickets_total AS difference,
       CASE WHEN tickets_total = 0 THEN NULL ELSE (ledger_total - tickets_total) / tickets_total * 100 END AS difference_pct
FROM s
