-- The timelines of each library's sample, external sample and external subject.
SELECT * EXCLUDE link_hk
FROM association_timelines
WHERE entity IN ('sample_id', 'external_sample_id', 'external_subject_id')
