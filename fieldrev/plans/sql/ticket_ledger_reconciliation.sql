-- Both sides summed by base ticket, then put side by side with a full outer join that also pairs missing ids.
WITH t AS (
    SELECT CASE WHEN ticket_id IS NOT NULL THEN array_to_string(string_split(ticket_id, '.')[1:2], '.') END AS base_ticket,
           min(fiscal_month) AS ticket_month, coalesce(sum(CAST(net_value AS DECIMAL(28, 8))), 0) AS amount
    FROM ({ticket_fiscal_months}) GROUP BY 1
), l AS (
    SELECT CASE WHEN ticket_number IS NOT NULL THEN array_to_string(string_split(ticket_number, '.')[1:2], '.') END AS base_ticket,
           min(month_date) AS ledger_month, coalesce(sum(CAST(revenue AS DECIMAL(28, 8))), 0) AS amount
    FROM ({ledger_service_revenue}) GROUP BY 1
), both_sides AS (
    SELECT coalesce(t.base_ticket, l.base_ticket) AS base_ticket,
           CASE WHEN t.base_ticket IS NULL AND l.base_ticket IS NULL THEN 'no_number'
                WHEN l.base_ticket IS NULL THEN 'tickets_only'
                WHEN t.base_ticket IS NULL THEN 'ledger_only' ELSE 'matched' END AS status,
           ticket_month, ledger_month, coalesce(t.amount, 0) AS tickets, coalesce(l.amount, 0) AS ledger
    FROM t FULL JOIN l ON t.base_ticket IS NOT DISTINCT FROM l.base_ticket
)
SELECT base_ticket, status, ticket_month, ledger_month,
       CAST(datediff('month', ticket_month, ledger_month) AS INTEGER) AS months_late,
       CAST(round(tickets, 2) AS DOUBLE) AS tickets_revenue,
       CAST(round(ledger, 2) AS DOUBLE) AS ledger_revenue,
       CAST(round(ledger - tickets, 2) AS DOUBLE) AS difference
FROM both_sides
