-- Each library on each outside provider's run, dated by its earliest entry or else the run's id.
WITH dates AS (
    SELECT
        regexp_extract(library_id, 'L\d{7}|L(?:PRJ|CCR|MDX|TGX)\d{6}') AS base,
        sequencing_run_id AS run,
        min(sequenced_at)::DATE AS entered
    FROM external_entries
    GROUP BY ALL
)
SELECT flat.* EXCLUDE is_external REPLACE (
    coalesce(entered, sequencing_run_date) AS sequencing_run_date
)
FROM flat_sequencings flat
JOIN dates ON base = library_id AND run IS NOT DISTINCT FROM sequencing_run_id
WHERE is_external
