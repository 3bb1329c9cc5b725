-- Correlation of monthly ticket and ledger revenue per geounit and overall.
SELECT geounit, COUNT(*) AS n,
       CASE WHEN var_samp(tickets_revenue) = 0 OR var_samp(ledger_revenue) = 0 THEN NULL
            ELSE corr(tickets_revenue, ledger_revenue) END AS r
FROM ({revenue_reconciliation}) GROUP BY GROUPING SETS ((geounit), ())
