-- Operating days per activity, walking explicit chains row by row.
WITH usable AS (
    SELECT activity_id, geounit, start_ts, end_ts,
           CAST(start_ts AS DATE) AS sd, CAST(end_ts AS DATE) AS ed
    FROM journal_intervals
    WHERE activity_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
), ordered AS (
    SELECT *,
           ROW_NUMBER() OVER w AS rn,
           LAG(ed) OVER w AS prev_ed
    FROM usable
    WINDOW w AS (PARTITION BY activity_id ORDER BY start_ts, end_ts, geounit NULLS LAST)
), chained AS (
    SELECT *,
           SUM(CASE WHEN prev_ed IS NULL OR prev_ed <> sd THEN 1 ELSE 0 END)
               OVER (PARTITION BY activity_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS chain
    FROM ordered
), chains AS (
    SELECT activity_id, chain,
           arg_min(sd, rn) AS first_sd,
           arg_max(ed, rn) AS last_ed
    FROM chained
    GROUP BY activity_id, chain
), days AS (
    SELECT activity_id, CAST(SUM(date_diff('day', first_sd, last_ed) + 1) AS BIGINT) AS operating_days
    FROM chains
    GROUP BY activity_id
), bounds AS (
    SELECT activity_id,
           arg_min_null(geounit, rn) AS geounit,
           arg_min(start_ts, rn) AS oa_start,
           arg_max_null(end_ts, rn) AS oa_end
    FROM ordered
    GROUP BY activity_id
)
SELECT b.geounit, b.activity_id, b.oa_start, b.oa_end, d.operating_days
FROM bounds b JOIN days d USING (activity_id)
