-- Revenue and distinct wells per detail key from raw tickets.
WITH r AS (
    SELECT *, CAST(CASE WHEN day(end_ts) <= 25 THEN date_trunc('month', end_ts)
                        ELSE date_trunc('month', end_ts) + INTERVAL 1 MONTH END AS DATE) AS fiscal_month
    FROM field_tickets
)
SELECT fiscal_month, geounit, country, activity_id, rig_name, rig_type, well_type, well_environment,
       billing_account, rig_environment,
       CAST(coalesce(SUM(CAST(net_value AS DECIMAL(20, 2))), 0) AS DOUBLE) AS revenue,
       COUNT(DISTINCT well_name) AS well_count
FROM r
WHERE fiscal_month IS NOT NULL AND geounit IS NOT NULL AND country IS NOT NULL AND activity_id IS NOT NULL
  AND rig_name IS NOT NULL AND rig_type IS NOT NULL AND well_type IS NOT NULL AND well_environment IS NOT NULL
  AND billing_account IS NOT NULL AND rig_environment IS NOT NULL
GROUP BY ALL
