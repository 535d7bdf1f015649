-- The timeline of each library's project.
SELECT * EXCLUDE entity RENAME (entity_id AS project_id, link_hk AS library_project_hk)
FROM association_timelines
WHERE entity = 'project_name'
