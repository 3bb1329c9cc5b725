-- Three-source monthly panel for QTG, ECP, APG and NAO from 2023-04 to 2024-06.
WITH f AS (
    SELECT geounit, fiscal_month AS month,
           CAST(SUM(CAST(tickets_revenue AS DECIMAL(38, 2))) AS DOUBLE) AS tickets_revenue,
           SUM(operating_cellmonth) AS operating_cellmonth
    FROM ({ticket_fact_monthly})
    WHERE geounit IN ('QTG', 'ECP', 'APG', 'NAO') AND fiscal_month BETWEEN DATE '2023-04-01' AND DATE '2024-06-30'
    GROUP BY 1, 2
), l AS (
    SELECT geounit, month_date AS month, CAST(coalesce(SUM(CAST(revenue AS DECIMAL(20, 2))), 0) AS DOUBLE) AS ledger_revenue
    FROM ({ledger_service_revenue})
    WHERE geounit IN ('QTG', 'ECP', 'APG', 'NAO') AND month_date BETWEEN DATE '2023-04-01' AND DATE '2024-06-30'
    GROUP BY 1, 2
), c AS (
    SELECT geounit, month, cell_months FROM ({capacity_monthly})
    WHERE geounit IN ('QTG', 'ECP', 'APG', 'NAO') AND month BETWEEN DATE '2023-04-01' AND DATE '2024-06-30'
), keys AS (
    SELECT geounit, month FROM f UNION SELECT geounit, month FROM l UNION SELECT geounit, month FROM c
)
SELECT k.geounit, k.month, coalesce(f.tickets_revenue, 0.0) AS tickets_revenue,
       coalesce(f.operating_cellmonth, 0.0) AS operating_cellmonth,
       coalesce(l.ledger_revenue, 0.0) AS ledger_revenue, coalesce(c.cell_months, 0.0) AS cell_months,
       CAST(year(k.month) AS VARCHAR) || 'Q' || CAST(quarter(k.month) AS VARCHAR) AS quarter
FROM keys k
LEFT JOIN f ON f.geounit = k.geounit AND f.month = k.month
LEFT JOIN l ON l.geounit = k.geounit AND l.month = k.month
LEFT JOIN c ON c.geounit = k.geounit AND c.month = k.month
