-- Each pair of a project and an owner.
WITH pairs AS (
    SELECT DISTINCT trim(project_name, ' ') AS project_id, trim(project_owner, ' ') AS owner_id
    FROM (
        SELECT project_name, project_owner FROM sheet_rows
        UNION ALL
        SELECT own_id, linked_id FROM linked_records WHERE model = 'project'
    )
    WHERE project_name <> '' AND project_owner <> ''
)
SELECT
    *,
    sha256(sha256(owner_id) || sha256(project_id)) AS project_owner_hk,
    sha256(project_id) AS project_hk,
    sha256(owner_id) AS owner_hk,
    TIMESTAMP '2026-04-02' AS load_datetime,
    'lab' AS record_source
FROM pairs
