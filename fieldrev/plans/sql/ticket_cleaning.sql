-- Ticket rows with missing text filled with 'Unknown' and missing value with 0.
SELECT coalesce(ticket_id, 'Unknown') AS ticket_id, coalesce(geounit, 'Unknown') AS geounit,
       coalesce(country, 'Unknown') AS country, coalesce(job_group, 'Unknown') AS job_group,
       coalesce(job_type, 'Unknown') AS job_type, coalesce(activity_id, 'Unknown') AS activity_id,
       coalesce(booking_status, 'Unknown') AS booking_status, coalesce(well_name, 'Unknown') AS well_name,
       coalesce(rig_name, 'Unknown') AS rig_name, coalesce(rig_type, 'Unknown') AS rig_type,
       coalesce(well_type, 'Unknown') AS well_type, coalesce(well_environment, 'Unknown') AS well_environment,
       coalesce(billing_account, 'Unknown') AS billing_account, coalesce(ticket_status, 'Unknown') AS ticket_status,
       coalesce(rig_environment, 'Unknown') AS rig_environment, coalesce(well_geometry, 'Unknown') AS well_geometry,
       start_ts, end_ts, coalesce(net_value, 0.0) AS net_value
FROM field_tickets
