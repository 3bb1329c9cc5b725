-- Activities counted date by date, then their highest number in each month.
WITH covered AS (
    SELECT activity_id, logged_at,
           unnest(generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY)) AS day
    FROM journal_intervals
    WHERE activity_id IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE)
), days AS (
    SELECT activity_id, CAST(day AS DATE) AS day, min(logged_at) AS known_at FROM covered GROUP BY ALL
), active AS (
    SELECT a.geounit, days.* FROM days JOIN ({journal_operating_days}) a USING (activity_id)
), daily AS (
    SELECT geounit, day, count(*) AS n FROM active GROUP BY geounit, day
), peaks AS (
    SELECT geounit, CAST(date_trunc('month', day) AS DATE) AS month, max(n) AS peak, sum(n) AS total,
           first(day ORDER BY n DESC, day) AS peak_date
    FROM daily GROUP BY ALL
)
SELECT coalesce(p.geounit, c.geounit) AS geounit, coalesce(p.month, c.month) AS month,
       coalesce(peak, 0) AS peak_activities, peak_date,
       coalesce(total, 0) / day(last_day(coalesce(p.month, c.month))) AS mean_activities,
       coalesce(cell_months, 0) AS cell_months
FROM peaks p FULL JOIN ({capacity_monthly}) c
  ON p.geounit IS NOT DISTINCT FROM c.geounit AND p.month = c.month
