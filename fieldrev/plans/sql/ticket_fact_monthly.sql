-- Monthly ticket fact: row-level allocation, then grouping by month and ten dimensions.
WITH cleaned AS (
    SELECT coalesce(geounit, 'Unknown') AS geounit, coalesce(country, 'Unknown') AS country,
           coalesce(job_group, 'Unknown') AS job_group, coalesce(job_type, 'Unknown') AS job_type,
           coalesce(activity_id, 'Unknown') AS activity_id, coalesce(well_name, 'Unknown') AS well_name,
           coalesce(rig_name, 'Unknown') AS rig_name, coalesce(rig_type, 'Unknown') AS rig_type,
           coalesce(well_type, 'Unknown') AS well_type, coalesce(well_environment, 'Unknown') AS well_environment,
           coalesce(billing_account, 'Unknown') AS billing_account,
           coalesce(rig_environment, 'Unknown') AS rig_environment,
           coalesce(net_value, 0.0) AS net_value,
           CAST(CASE WHEN day(end_ts) <= 25 THEN date_trunc('month', end_ts)
                     ELSE date_trunc('month', end_ts) + INTERVAL 1 MONTH END AS DATE) AS fiscal_month
    FROM field_tickets
), allocated AS (
    SELECT c.*, CAST(d.operating_days AS DOUBLE) / COUNT(*) OVER (PARTITION BY c.activity_id) AS days
    FROM cleaned c
    LEFT JOIN ({journal_operating_days}) d
      ON d.activity_id = c.activity_id AND c.activity_id <> 'Unknown'
)
SELECT fiscal_month, geounit, country, job_group, job_type, billing_account, rig_name, rig_type,
       rig_environment, well_type, well_environment,
       CAST(COUNT(DISTINCT well_name) AS BIGINT) AS unique_well_count,
       CAST(SUM(CAST(net_value AS DECIMAL(20, 2))) AS DOUBLE) AS tickets_revenue,
       coalesce(SUM(days), 0.0) AS operating_days,
       coalesce(SUM(days / day(last_day(fiscal_month))), 0.0) AS operating_cellmonth
FROM allocated
WHERE fiscal_month IS NOT NULL
GROUP BY ALL
