-- The flat rows that each cohort lists.
SELECT DISTINCT list_name AS label, mart_lims.*
FROM mart_lims JOIN curated_pairs ON library_id = left_id AND sequencing_run_id = right_id
WHERE list_name IN ('clinical', 'control_germline', 'control_somatic', 'ptc')
