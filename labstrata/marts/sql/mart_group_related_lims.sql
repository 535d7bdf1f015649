-- All rows of the libraries that the default group owns or lends its name to.
SELECT *
FROM mart_lims
WHERE library_id IN (
    SELECT library_id FROM mart_group_lims
    UNION
    SELECT library_id FROM mart_lims WHERE project_id ILIKE '%velmorix%'
)
