-- Journal rows set aside because a time is missing.
SELECT entry_id, activity_id, geounit, start_ts, end_ts, logged_at
FROM journal_intervals
WHERE activity_id IS NOT NULL AND (start_ts IS NULL OR end_ts IS NULL)
