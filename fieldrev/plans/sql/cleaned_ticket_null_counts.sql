-- Missing values per column after cleaning.
WITH c AS ({ticket_cleaning})
SELECT 'ticket_id' AS column_name, COUNT(*) - COUNT(ticket_id) AS null_count FROM c
UNION ALL SELECT 'geounit', COUNT(*) - COUNT(geounit) FROM c
UNION ALL SELECT 'country', COUNT(*) - COUNT(country) FROM c
UNION ALL SELECT 'job_group', COUNT(*) - COUNT(job_group) FROM c
UNION ALL SELECT 'job_type', COUNT(*) - COUNT(job_type) FROM c
UNION ALL SELECT 'activity_id', COUNT(*) - COUNT(activity_id) FROM c
UNION ALL SELECT 'booking_status', COUNT(*) - COUNT(booking_status) FROM c
UNION ALL SELECT 'well_name', COUNT(*) - COUNT(well_name) FROM c
UNION ALL SELECT 'rig_name', COUNT(*) - COUNT(rig_name) FROM c
UNION ALL SELECT 'rig_type', COUNT(*) - COUNT(rig_type) FROM c
UNION ALL SELECT 'well_type', COUNT(*) - COUNT(well_type) FROM c
UNION ALL SELECT 'well_environment', COUNT(*) - COUNT(well_environment) FROM c
UNION ALL SELECT 'billing_account', COUNT(*) - COUNT(billing_account) FROM c
UNION ALL SELECT 'ticket_status', COUNT(*) - COUNT(ticket_status) FROM c
UNION ALL SELECT 'rig_environment', COUNT(*) - COUNT(rig_environment) FROM c
UNION ALL SELECT 'well_geometry', COUNT(*) - COUNT(well_geometry) FROM c
UNION ALL SELECT 'start_ts', COUNT(*) - COUNT(start_ts) FROM c
UNION ALL SELECT 'end_ts', COUNT(*) - COUNT(end_ts) FROM c
UNION ALL SELECT 'net_value', COUNT(*) - COUNT(net_value) FROM c
