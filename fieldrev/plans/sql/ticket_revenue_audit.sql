-- Ticket revenue before and after building the monthly fact.
WITH t AS (
    SELECT CAST(SUM(CAST(coalesce(net_value, 0.0) AS DECIMAL(20, 2))) AS DOUBLE) AS revenue_before
    FROM field_tickets
), f AS (
    SELECT CAST(SUM(CAST(tickets_revenue AS DECIMAL(38, 2))) AS DOUBLE) AS revenue_after
    FROM ({ticket_fact_monthly})
)
SELECT revenue_before, revenue_after, revenue_before - revenue_after AS difference,
       abs(revenue_before - revenue_after) <= 1e-9 * greatest(abs(revenue_before), abs(revenue_after)) AS conserved
FROM t, f
