-- The default group's own rows of the flat table.
SELECT *
FROM mart_lims SEMI JOIN link_project_owner USING (project_id, owner_id)
WHERE owner_id = 'Velmorix'
