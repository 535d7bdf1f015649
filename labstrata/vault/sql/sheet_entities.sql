-- One row per non-empty id cell of both sheets.
SELECT *
FROM sheet_rows
UNPIVOT (entity_id FOR entity IN (
    sample_id, external_sample_id, subject_id, external_subject_id, project_name, project_owner,
    experiment_id
))
WHERE entity_id <> ''
