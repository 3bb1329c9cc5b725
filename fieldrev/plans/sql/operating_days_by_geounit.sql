-- Per-geounit day statistics, ten highest means.
WITH s AS (
    SELECT geounit, AVG(operating_days) AS mean_days, median(CAST(operating_days AS DOUBLE)) AS median_days,
           MIN(operating_days) AS min_days, MAX(operating_days) AS max_days
    FROM ({journal_operating_days})
    WHERE geounit IS NOT NULL
    GROUP BY geounit
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mean_days DESC, geounit) AS INTEGER) AS rank,
       geounit, mean_days, median_days, min_days, max_days
FROM s
QUALIFY rank <= 10
