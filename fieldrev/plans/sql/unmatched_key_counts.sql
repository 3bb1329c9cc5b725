-- Bases only in tickets, only in the ledger, and in both.
WITH t AS (
    SELECT DISTINCT array_to_string(string_split(ticket_id, '.')[1:2], '.') AS b FROM field_tickets WHERE ticket_id IS NOT NULL
), l AS (
    SELECT DISTINCT array_to_string(string_split(ticket_number, '.')[1:2], '.') AS b
    FROM ({ledger_service_revenue}) WHERE ticket_number IS NOT NULL
)
SELECT (SELECT COUNT(*) FROM t WHERE b NOT IN (SELECT b FROM l)) AS tickets_only,
       (SELECT COUNT(*) FROM l WHERE b NOT IN (SELECT b FROM t)) AS ledger_only,
       (SELECT COUNT(*) FROM t WHERE b IN (SELECT b FROM l)) AS matched
