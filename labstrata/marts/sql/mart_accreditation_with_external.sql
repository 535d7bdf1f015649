-- The cohorts, and the external sequencings that the register enrols as somatic controls.
SELECT * EXCLUDE rank
FROM (
    SELECT 0 AS rank, * FROM mart_accreditation
    UNION ALL
    SELECT 1, 'control_somatic', *
    FROM mart_external_lims flat
    WHERE EXISTS (
        SELECT 1 FROM external_entries entry
        WHERE accreditation_cohort = 'control_somatic'
            AND regexp_extract(entry.library_id, 'L\d{7}|L(?:PRJ|CCR|MDX|TGX)\d{6}')
                = flat.library_id
            AND entry.sequencing_run_id IS NOT DISTINCT FROM flat.sequencing_run_id
    )
)
QUALIFY rank = min(rank) OVER (PARTITION BY label, library_id, sequencing_run_id)
