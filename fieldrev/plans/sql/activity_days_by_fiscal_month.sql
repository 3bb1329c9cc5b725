-- Every date of every chain, one by one, counted in the fiscal month it falls in.
WITH ordered AS (
    SELECT activity_id, CAST(start_ts AS DATE) AS sd, CAST(end_ts AS DATE) AS ed,
           ROW_NUMBER() OVER w AS rn,
           LAG(CAST(end_ts AS DATE)) OVER w AS prev_ed
    FROM journal_intervals
    WHERE activity_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
    WINDOW w AS (PARTITION BY activity_id ORDER BY start_ts, end_ts, geounit NULLS LAST)
), chained AS (
    SELECT *, SUM(CASE WHEN prev_ed IS NULL OR prev_ed <> sd THEN 1 ELSE 0 END)
                  OVER (PARTITION BY activity_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS chain
    FROM ordered
), chains AS (
    SELECT activity_id, chain, arg_min(sd, rn) AS first_day, arg_max(ed, rn) AS last_day
    FROM chained GROUP BY activity_id, chain
), dates AS (
    SELECT activity_id, 1 AS n, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day
    FROM chains WHERE last_day >= first_day
    UNION ALL
    SELECT activity_id, -1, unnest(generate_series(last_day + 1, first_day - 1, INTERVAL 1 DAY))
    FROM chains WHERE last_day < first_day - 1
), months AS (
    SELECT activity_id,
           CAST(date_trunc('month', CASE WHEN day(day) > 25 THEN day + INTERVAL 1 MONTH ELSE day END) AS DATE) AS fiscal_month,
           CAST(SUM(n) AS BIGINT) AS operating_days
    FROM dates GROUP BY ALL HAVING SUM(n) <> 0
)
SELECT m.activity_id, d.geounit, m.fiscal_month, m.operating_days
FROM months m JOIN ({journal_operating_days}) d USING (activity_id)
