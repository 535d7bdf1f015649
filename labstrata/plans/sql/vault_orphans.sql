-- The hashes in links and satellites that their parent lacks.
WITH made (child_table, child_column, parent_entity, missing_hk) AS (
    SELECT 'link_library_entities', 'library_hk', NULL::VARCHAR, library_hk
    FROM link_library_entities
    UNION ALL SELECT 'link_library_entities', 'entity_hk', entity, entity_hk
    FROM link_library_entities
    UNION ALL SELECT 'link_project_owner', 'project_hk', 'project_name', project_hk
    FROM link_project_owner
    UNION ALL SELECT 'link_project_owner', 'owner_hk', 'project_owner', owner_hk
    FROM link_project_owner
    UNION ALL SELECT 'link_internal_external', 'internal_hk', entity || '_id', internal_hk
    FROM link_internal_external
    UNION ALL
    SELECT 'link_internal_external', 'external_hk', 'external_' || entity || '_id', external_hk
    FROM link_internal_external
    UNION ALL SELECT 'link_library_sequencing_run', name, NULL, value
    FROM link_library_sequencing_run UNPIVOT (value FOR name IN (library_hk, sequencing_run_hk))
    UNION ALL SELECT 'link_library_workflow_run', name, NULL, value
    FROM link_library_workflow_run UNPIVOT (value FOR name IN (library_hk, workflow_run_hk))
    UNION ALL SELECT 'same_as_library', name, NULL, value
    FROM same_as_library UNPIVOT (value FOR name IN (base_library_hk, alias_library_hk))
    UNION ALL SELECT 'same_as_workflow_run', name, NULL, value
    FROM same_as_workflow_run
    UNPIVOT (value FOR name IN (base_workflow_run_hk, alias_workflow_run_hk))
    UNION ALL SELECT 'effectivity_project', 'library_project_hk', 'project_name', library_project_hk
    FROM effectivity_project
    UNION ALL
    SELECT 'effectivity_experiment', 'library_experiment_hk', 'experiment_id', library_experiment_hk
    FROM effectivity_experiment
    UNION ALL
    SELECT 'effectivity_specimen', 'link_hk', entity,
        sha256(sha256(entity_id) || sha256(library_id))
    FROM effectivity_specimen
    UNION ALL SELECT 'effectivity_subject_owner', 'link_hk', entity, link_hk
    FROM effectivity_subject_owner
    UNION ALL
    SELECT
        'sat_metadata_entities', 'entity_hk',
        CASE model
            WHEN 'project' THEN 'project_name' WHEN 'contact' THEN 'project_owner'
            WHEN 'subject' THEN 'external_subject_id' WHEN 'individual' THEN 'subject_id'
        END,
        entity_hk
    FROM sat_metadata_entities
    UNION ALL SELECT 'sat_run_comments', 'run_hk', record_source, run_hk FROM sat_run_comments
    UNION ALL SELECT 'mart_workflow_cost', 'workflow_run_hk', NULL, sha256(portal_run_id)
    FROM mart_workflow_cost
    UNION ALL
    SELECT child, name, NULL, value
    FROM (
        SELECT 'sat_library_daily' AS child, library_hk FROM sat_library_daily
        UNION ALL BY NAME SELECT 'sat_library_service' AS child, library_hk FROM sat_library_service
        UNION ALL BY NAME
        SELECT 'sat_library_tracking' AS child, library_hk FROM sat_library_tracking
        UNION ALL BY NAME
        SELECT 'sat_library_run_association' AS child, library_sequencing_run_hk
        FROM sat_library_run_association
        UNION ALL BY NAME
        SELECT 'sat_library_run_daily' AS child, library_sequencing_run_hk
        FROM sat_library_run_daily
        UNION ALL BY NAME SELECT 'sat_object_history' AS child, s3object_hk FROM sat_object_history
        UNION ALL BY NAME
        SELECT 'sat_object_library_ids' AS child, s3object_hk FROM sat_object_library_ids
        UNION ALL BY NAME SELECT 'sat_object_run_ids' AS child, s3object_hk FROM sat_object_run_ids
        UNION ALL BY NAME
        SELECT 'sat_object_tombstones' AS child, s3object_hk FROM sat_object_tombstones
        UNION ALL BY NAME
        SELECT 'sat_object_versions' AS child, s3object_hk FROM sat_object_versions
        UNION ALL BY NAME
        SELECT 'sat_portal_workflow' AS child, workflow_run_hk FROM sat_portal_workflow
        UNION ALL BY NAME
        SELECT 'sat_sample_sheets' AS child, sequencing_run_hk FROM sat_sample_sheets
        UNION ALL BY NAME
        SELECT 'sat_sequencing_run_detail' AS child, sequencing_run_hk
        FROM sat_sequencing_run_detail
        UNION ALL BY NAME
        SELECT 'sat_variant_sites' AS child, library_workflow_run_hk FROM sat_variant_sites
        UNION ALL BY NAME
        SELECT 'sat_workflow_detail' AS child, workflow_run_hk FROM sat_workflow_detail
        UNION ALL BY NAME
        SELECT 'sat_workflow_summary' AS child, workflow_run_hk FROM sat_workflow_summary
        UNION ALL BY NAME
        SELECT 'sat_workflow_usage' AS child, workflow_run_hk FROM sat_workflow_usage
    ) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE child)))
),
aimed AS (
    SELECT
        child_table,
        child_column,
        CASE
            WHEN child_column = 'run_hk'
                THEN if(parent_entity LIKE 'workflow%', 'hub_workflow_run', 'hub_sequencing_run')
            WHEN child_table LIKE 'effectivity%' THEN 'link_library_entities'
            WHEN parent_entity IS NOT NULL THEN 'hub_lab_entities'
            WHEN child_column = 's3object_hk' THEN 'hub_object'
            WHEN child_column LIKE 'library%run_hk' THEN 'link_' || child_column[:-4]
            ELSE 'hub_' || regexp_replace(child_column[:-4], '^(base|alias)_', '')
        END AS parent_table,
        if(child_column = 'run_hk', NULL, parent_entity) AS parent_entity,
        missing_hk
    FROM made
    WHERE missing_hk IS NOT NULL
),
held (parent, entity, hk) AS (
    SELECT 'hub_lab_entities', entity, entity_hk FROM hub_lab_entities
    UNION ALL SELECT 'hub_library', NULL, library_hk FROM hub_library
    UNION ALL SELECT 'hub_object', NULL, s3object_hk FROM hub_object
    UNION ALL SELECT 'hub_sequencing_run', NULL, sequencing_run_hk FROM hub_sequencing_run
    UNION ALL SELECT 'hub_workflow_run', NULL, workflow_run_hk FROM hub_workflow_run
    UNION ALL SELECT 'link_library_entities', entity, link_hk FROM link_library_entities
    UNION ALL SELECT 'link_library_sequencing_run', NULL, library_sequencing_run_hk
    FROM link_library_sequencing_run
    UNION ALL SELECT 'link_library_workflow_run', NULL, library_workflow_run_hk
    FROM link_library_workflow_run
)
SELECT aimed.*, count(*) AS child_rows
FROM aimed
ANTI JOIN held
    ON parent = parent_table AND entity IS NOT DISTINCT FROM parent_entity AND hk = missing_hk
GROUP BY ALL
