-- Per-geounit correlations of revenue with fact and capacity cell-months.
SELECT geounit,
       CASE WHEN var_samp(tickets_revenue) > 0 AND var_samp(operating_cellmonth) > 0 THEN corr(tickets_revenue, operating_cellmonth) END AS tickets_vs_operating,
       CASE WHEN var_samp(ledger_revenue) > 0 AND var_samp(operating_cellmonth) > 0 THEN corr(ledger_revenue, operating_cellmonth) END AS ledger_vs_operating,
       CASE WHEN var_samp(tickets_revenue) > 0 AND var_samp(cell_months) > 0 THEN corr(tickets_revenue, cell_months) END AS tickets_vs_capacity,
       CASE WHEN var_samp(ledger_revenue) > 0 AND var_samp(cell_months) > 0 THEN corr(ledger_revenue, cell_months) END AS ledger_vs_capacity
FROM ({activity_revenue_panel}) GROUP BY geounit
