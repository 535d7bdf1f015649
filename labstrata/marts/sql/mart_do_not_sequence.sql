-- Libraries whose latest row is marked do-not-sequence.
SELECT
    coalesce(
        nullif(regexp_extract(alias, 'L\d{7}|L(?:PRJ|CCR|MDX|TGX)\d{6}'), ''), library_id
    ) AS library_id,
    alias AS alias_library_id, sheet_name, run, comments, subject_id AS internal_subject_id,
    external_subject_id, sample_id, external_sample_id, experiment_id, project_name AS project_id,
    project_owner AS owner_id, workflow, phenotype, library_type, assay, quality, sample_source,
    truseq_index, load_datetime
FROM (
    SELECT *, if(regexp_matches(library_id, 'topup|rerun'), library_id, NULL) AS alias
    FROM latest_tracking
)
WHERE run ILIKE '%dns%' OR comments ILIKE '%dns%'
