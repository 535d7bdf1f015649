-- Monitored sites of linked, known libraries.
SELECT
    portal_run_id, chrom, pos, ref, alt, library_id, internal_subject_id, external_subject_id,
    experiment_id, workflow_name, workflow_version, run_start AS workflow_start, dp, af,
    filter_status, variant_emitted
FROM sat_variant_sites
SEMI JOIN link_library_workflow_run USING (portal_run_id, library_id)
SEMI JOIN hub_library USING (library_id)
LEFT JOIN sat_workflow_summary USING (portal_run_id)
LEFT JOIN current_library_ids USING (library_id)
