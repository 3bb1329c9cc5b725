-- Ten activities with the most and ten with the fewest operating days.
WITH d AS (SELECT activity_id, geounit, operating_days FROM ({journal_operating_days})),
top AS (
    SELECT 'top' AS which, CAST(ROW_NUMBER() OVER (ORDER BY operating_days DESC, activity_id) AS INTEGER) AS rank,
           activity_id, geounit, operating_days FROM d QUALIFY rank <= 10
), bottom AS (
    SELECT 'bottom' AS which, CAST(ROW_NUMBER() OVER (ORDER BY operating_days, activity_id) AS INTEGER) AS rank,
           activity_id, geounit, operating_days FROM d QUALIFY rank <= 10
)
SELECT * FROM top UNION ALL SELECT * FROM bottom
