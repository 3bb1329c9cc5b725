-- Ledger service-line bases that no ticket has.
WITH l AS (
    SELECT array_to_string(string_split(ticket_number, '.')[1:2], '.') AS base_ticket, MAX(ticket_number) AS ticket_number
    FROM ({ledger_service_revenue}) WHERE ticket_number IS NOT NULL GROUP BY 1
), t AS (
    SELECT DISTINCT array_to_string(string_split(ticket_id, '.')[1:2], '.') AS base_ticket
    FROM field_tickets WHERE ticket_id IS NOT NULL
)
SELECT base_ticket, ticket_number FROM l WHERE base_ticket NOT IN (SELECT base_ticket FROM t)
