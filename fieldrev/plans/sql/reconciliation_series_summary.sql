-- Summary statistics of each geounit's aligned monthly series.
WITH l AS (
    SELECT geounit, 'tickets' AS source, tickets_revenue AS x FROM ({revenue_reconciliation})
    UNION ALL SELECT geounit, 'ledger', ledger_revenue FROM ({revenue_reconciliation})
)
SELECT geounit, source, COUNT(x) AS count, AVG(x) AS mean, stddev_samp(x) AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, MAX(x) AS max
FROM l GROUP BY geounit, source
