-- The current id of each kind of each library.
SELECT
    library_id,
    any_value(entity_id) FILTER (entity = 'subject_id') AS internal_subject_id,
    any_value(entity_id) FILTER (entity = 'external_subject_id') AS external_subject_id,
    any_value(entity_id) FILTER (entity = 'sample_id') AS sample_id,
    any_value(entity_id) FILTER (entity = 'external_sample_id') AS external_sample_id,
    any_value(entity_id) FILTER (entity = 'experiment') AS experiment_id,
    any_value(entity_id) FILTER (entity = 'project_name') AS project_id,
    any_value(entity_id) FILTER (entity = 'project_owner') AS owner_id
FROM (
    SELECT library_id, entity, entity_id FROM association_timelines WHERE is_current = 1
    UNION ALL
    SELECT library_id, 'experiment', experiment_id FROM effectivity_experiment WHERE is_current = 1
)
GROUP BY library_id
