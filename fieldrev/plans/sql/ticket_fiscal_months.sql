-- Fiscal month of every ticket row: the 26th and later roll into the next month.
SELECT ticket_id, activity_id, geounit, start_ts, end_ts, net_value,
       CAST(CASE WHEN day(end_ts) <= 25 THEN date_trunc('month', end_ts)
                 ELSE date_trunc('month', end_ts) + INTERVAL 1 MONTH END AS DATE) AS fiscal_month
FROM field_tickets
