-- Ten activities in the most detail groups.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, activity_id) AS INTEGER) AS rank, activity_id, COUNT(*) AS detail_rows
FROM ({ticket_detail_groups}) GROUP BY activity_id QUALIFY rank <= 10
