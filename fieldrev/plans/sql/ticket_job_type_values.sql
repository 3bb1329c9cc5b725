-- Distinct job types, a missing one counted once.
SELECT DISTINCT job_type FROM field_tickets
