-- Thirteen months around each one, joined and weighted one by one.
WITH ends AS (
    SELECT geounit, min(fiscal_month) AS a, max(fiscal_month) AS b FROM ({ticket_revenue_report}) GROUP BY geounit
), months AS (
    SELECT geounit, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS fiscal_month FROM ends
), series AS (
    SELECT geounit, fiscal_month, coalesce(revenue, 0) AS revenue
    FROM months LEFT JOIN ({ticket_revenue_report}) USING (geounit, fiscal_month)
), trends AS (
    SELECT s.geounit, s.fiscal_month, any_value(s.revenue) AS revenue,
           CASE WHEN count(*) = 13 THEN
               sum(n.revenue * CASE WHEN abs(datediff('month', s.fiscal_month, n.fiscal_month)) = 6 THEN 0.5 ELSE 1 END) / 12
           END AS trend
    FROM series s JOIN series n ON s.geounit = n.geounit AND abs(datediff('month', s.fiscal_month, n.fiscal_month)) <= 6
    GROUP BY s.geounit, s.fiscal_month
)
SELECT geounit, fiscal_month, revenue, trend,
       avg(CASE WHEN trend > 0 THEN revenue / trend END) OVER (PARTITION BY geounit, month(fiscal_month)) AS seasonal_index
FROM trends
