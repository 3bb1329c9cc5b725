-- Operating days beside a plain list of the dates that any interval covers.
WITH covered AS (
    SELECT DISTINCT activity_id,
           unnest(generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY)) AS day
    FROM journal_intervals
    WHERE activity_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
      AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE)
), counts AS (
    SELECT activity_id, count(*) AS calendar_days FROM covered GROUP BY activity_id
)
SELECT d.activity_id, d.geounit, d.operating_days,
       coalesce(c.calendar_days, 0) AS calendar_days,
       d.operating_days - coalesce(c.calendar_days, 0) AS difference
FROM ({journal_operating_days}) d LEFT JOIN counts c USING (activity_id)
