-- Global model rows: train 2022-10 to 2023-12, test 2024-01 to 2024-06.
SELECT fiscal_month, geounit, country, job_group, job_type, billing_account, rig_name, rig_type, rig_environment,
       well_type, well_environment, unique_well_count, operating_days, operating_cellmonth, tickets_revenue,
       CASE WHEN fiscal_month <= DATE '2023-12-31' THEN 'train' ELSE 'test' END AS split,
       strftime(fiscal_month, '%Y-%m') AS month,
       CAST(year(fiscal_month) AS VARCHAR) || 'Q' || CAST(quarter(fiscal_month) AS VARCHAR) AS quarter
FROM ({ticket_fact_monthly})
WHERE fiscal_month BETWEEN DATE '2022-10-01' AND DATE '2024-06-30'
