-- The timelines of each library's internal subject and owner.
SELECT * FROM association_timelines WHERE entity IN ('subject_id', 'project_owner')
