-- Detail rows of the activity in the most detail groups.
SELECT * FROM ({ticket_detail_groups})
WHERE activity_id = (SELECT activity_id FROM ({ticket_detail_groups}) GROUP BY activity_id
                     ORDER BY COUNT(*) DESC, activity_id LIMIT 1)
