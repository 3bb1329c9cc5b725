-- Activity days with the elapsed first-start-to-last-end duration in days.
SELECT geounit, activity_id, oa_start, oa_end, operating_days,
       CAST(epoch_us(oa_end) - epoch_us(oa_start) AS DOUBLE) / 86400000000.0 AS oa_duration_days
FROM ({journal_operating_days})
