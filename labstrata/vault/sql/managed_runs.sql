-- The workflow manager's runs that have a definition.
SELECT * FROM workflow_runs WHERE origin = 'manager' AND workflow_name IS NOT NULL
