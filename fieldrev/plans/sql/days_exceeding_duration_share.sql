-- Share of activities whose days exceed their elapsed duration.
SELECT COUNT(*) AS activities,
       COUNT(*) FILTER (WHERE operating_days > oa_duration_days) AS exceeding,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE 100.0 * COUNT(*) FILTER (WHERE operating_days > oa_duration_days) / COUNT(*) END AS percentage
FROM ({operating_time_report})
