-- Which services know each library of the hub.
SELECT
    library_id,
    (library_id IN (SELECT library_id FROM latest_changes) IS TRUE)::SMALLINT AS metadata_manager,
    (library_id IN (
        SELECT unnest(libraries).library_id FROM workflow_runs WHERE origin = 'manager'
    ) IS TRUE)::SMALLINT AS workflow_manager,
    (library_id IN (
        SELECT unnest(libraries).library_id FROM sequencing_runs
    ) IS TRUE)::SMALLINT AS sequence_run_manager
FROM hub_library
