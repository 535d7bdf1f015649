-- Each library's experiments, in the order in which the experiments first appeared.
SELECT
    *,
    'lab' AS record_source,
    lead(effective_from, 1, TIMESTAMP '9999-12-31') OVER experiments AS effective_to,
    (lead(experiment_id) OVER experiments IS NULL)::SMALLINT AS is_current,
    sha256(sha256(experiment_id) || sha256(library_id)) AS library_experiment_hk,
    sha256(library_id || experiment_id) AS hash_diff
FROM (
    SELECT DISTINCT
        library_id,
        experiment_id,
        min(exported_at) OVER (PARTITION BY experiment_id) AS effective_from
    FROM clean_tracking
)
WHERE library_id <> '' AND experiment_id <> ''
WINDOW experiments AS (PARTITION BY library_id ORDER BY effective_from, experiment_id)
