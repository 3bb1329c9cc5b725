-- Fact groups whose revenue sums to exactly zero.
SELECT * FROM ({ticket_fact_monthly}) WHERE tickets_revenue = 0
