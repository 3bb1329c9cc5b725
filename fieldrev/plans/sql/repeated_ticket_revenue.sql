-- Copies numbered within each set of equal rows; all but the first are surplus.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY t) AS copy FROM (SELECT t, t.* FROM field_tickets t)
), months AS (
    SELECT *, CAST(date_trunc('month', CASE WHEN day(end_ts) > 25 THEN end_ts + INTERVAL 1 MONTH ELSE end_ts END) AS DATE) AS fiscal_month
    FROM (SELECT geounit, end_ts, net_value, copy FROM numbered)
)
SELECT geounit, fiscal_month, coalesce(sum(net_value), 0) AS revenue, count(*) AS ticket_rows,
       count(*) FILTER (copy > 1) AS surplus_rows, coalesce(sum(net_value) FILTER (copy > 1), 0) AS surplus_revenue
FROM months WHERE geounit IS NOT NULL AND fiscal_month IS NOT NULL
GROUP BY geounit, fiscal_month
