-- Ticket bases that no ledger service line names.
WITH t AS (
    SELECT array_to_string(string_split(ticket_id, '.')[1:2], '.') AS base_ticket, MAX(ticket_id) AS ticket_id
    FROM field_tickets WHERE ticket_id IS NOT NULL GROUP BY 1
), l AS (
    SELECT DISTINCT array_to_string(string_split(ticket_number, '.')[1:2], '.') AS base_ticket
    FROM ({ledger_service_revenue}) WHERE ticket_number IS NOT NULL
)
SELECT base_ticket, ticket_id FROM t WHERE base_ticket NOT IN (SELECT base_ticket FROM l)
