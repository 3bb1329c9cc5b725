-- Even share of each activity's operating days over its cleaned ticket rows.
WITH cleaned AS (
    SELECT coalesce(ticket_id, 'Unknown') AS ticket_id, coalesce(activity_id, 'Unknown') AS activity_id,
           coalesce(geounit, 'Unknown') AS geounit, coalesce(net_value, 0.0) AS net_value,
           CAST(CASE WHEN day(end_ts) <= 25 THEN date_trunc('month', end_ts)
                     ELSE date_trunc('month', end_ts) + INTERVAL 1 MONTH END AS DATE) AS fiscal_month
    FROM field_tickets
), counted AS (
    SELECT *, COUNT(*) OVER (PARTITION BY activity_id) AS n FROM cleaned
)
SELECT c.ticket_id, c.activity_id, c.geounit, c.fiscal_month, c.net_value,
       CAST(d.operating_days AS DOUBLE) / c.n AS operating_days,
       CAST(d.operating_days AS DOUBLE) / c.n / day(last_day(c.fiscal_month)) AS operating_cellmonth
FROM counted c
LEFT JOIN ({journal_operating_days}) d
  ON d.activity_id = c.activity_id AND c.activity_id <> 'Unknown'
