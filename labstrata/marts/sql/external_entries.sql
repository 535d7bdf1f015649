-- The register's entries that name a library and none of the lab's own runs, cleaned.
SELECT * REPLACE (nullif(sequencing_run_id, '') AS sequencing_run_id)
FROM (
    SELECT
        sequenced_at,
        CASE WHEN COLUMNS(* EXCLUDE (entry_id, sequenced_at)) NOT IN ('', '_', '__', '-')
            THEN regexp_replace(
                COLUMNS(* EXCLUDE (entry_id, sequenced_at)),
                '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$|[\r\n]', '', 'g'
            )
        END
    FROM external_sequencing
)
ANTI JOIN hub_sequencing_run USING (sequencing_run_id)
WHERE regexp_matches(library_id, 'L\d{7}|L(?:PRJ|CCR|MDX|TGX)\d{6}')
