-- Rows per job type and their share of all rows.
SELECT job_type, COUNT(*) AS ticket_count,
       round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM field_tickets), 2) AS percentage
FROM field_tickets WHERE job_type IS NOT NULL GROUP BY job_type
