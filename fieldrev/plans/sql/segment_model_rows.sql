-- Fact rows of APG, QTG, ECP and NAO from 2023-01 to 2024-06 with split and quarter.
SELECT *, CASE WHEN fiscal_month <= DATE '2023-12-31' THEN 'train' ELSE 'test' END AS split,
       CAST(year(fiscal_month) AS VARCHAR) || 'Q' || CAST(quarter(fiscal_month) AS VARCHAR) AS quarter
FROM ({ticket_fact_monthly})
WHERE geounit IN ('APG', 'QTG', 'ECP', 'NAO') AND fiscal_month BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
