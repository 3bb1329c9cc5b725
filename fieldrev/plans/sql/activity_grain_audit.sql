-- Detail rows of activities found in two or more detail groups.
SELECT * FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY activity_id) AS detail_rows FROM ({ticket_detail_groups})
) WHERE detail_rows >= 2
