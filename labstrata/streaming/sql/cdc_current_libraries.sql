-- The current row of every library record.
SELECT record_id, * EXCLUDE (record_id, project_record_ids) FROM latest_changes
