-- Each pair of a library and a workflow run, with the last load that took it.
WITH entries AS (
    SELECT
        entry.library_id,
        portal_run_id,
        landed_at,
        if(origin = 'portal', started_at, entry.association_date) AS linked_at
    FROM (SELECT *, unnest(libraries) AS entry FROM workflow_runs)
)
SELECT
    library_id,
    portal_run_id,
    sha256(sha256(portal_run_id) || sha256(library_id)) AS library_workflow_run_hk,
    sha256(library_id) AS library_hk,
    sha256(portal_run_id) AS workflow_run_hk,
    max(if(linked_at > load_1, load_2, load_1)) AS load_datetime,
    'portal_workflow_manager' AS record_source
FROM entries JOIN loads ON linked_at > load_1 OR landed_at <= load_1
WHERE library_id IS NOT NULL
GROUP BY library_id, portal_run_id
