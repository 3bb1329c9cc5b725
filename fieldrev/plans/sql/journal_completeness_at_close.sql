-- Every date of every interval, with the time at which it was first logged.
WITH covered AS (
    SELECT activity_id, logged_at,
           unnest(generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY)) AS day
    FROM journal_intervals
    WHERE activity_id IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE)
), days AS (
    SELECT activity_id, CAST(day AS DATE) AS day, min(logged_at) AS known_at FROM covered GROUP BY ALL
), active AS (
    SELECT a.geounit, days.* FROM days JOIN ({journal_operating_days}) a USING (activity_id)
), months AS (
    SELECT *, CAST(date_trunc('month', CASE WHEN day(day) > 25 THEN day + INTERVAL 1 MONTH ELSE day END) AS DATE) AS fiscal_month
    FROM active
)
SELECT geounit, fiscal_month, count(*) AS activity_days,
       count(*) FILTER (known_at < fiscal_month + INTERVAL 25 DAY) AS known_at_close,
       count(*) FILTER (known_at >= fiscal_month + INTERVAL 25 DAY) * 100.0 / count(*) AS late_pct,
       CAST(max(known_at) AS DATE) AS complete_on
FROM months GROUP BY geounit, fiscal_month
