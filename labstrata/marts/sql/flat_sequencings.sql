-- The flat rows of all sequencings that did not fail, and those of external ones.
WITH failed AS (
    SELECT sequencing_run_id FROM sat_sequencing_run_detail
    EXCEPT
    SELECT sequencing_run_id FROM sat_sequencing_run_detail
    WHERE coalesce(status, 'SUCCEEDED') = 'SUCCEEDED'
),
pairs AS (
    SELECT false AS is_external, library_id AS original, sequencing_run_id
    FROM link_library_sequencing_run ANTI JOIN failed USING (sequencing_run_id)
    UNION
    SELECT true, library_id, sequencing_run_id FROM external_entries
),
folded AS (
    SELECT
        *,
        nullif(regexp_extract(original, 'L\d{7}|L(?:PRJ|CCR|MDX|TGX)\d{6}'), '') AS base,
        if(regexp_matches(original, 'topup|rerun'), original, NULL) AS alias,
        regexp_extract(
            sequencing_run_id, '^(\d{6}|\d{8})_(?:A|LH)\d{5}_\d{4}_[A-Z0-9]{10}', 1
        ) AS day
    FROM pairs
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_external, base, sequencing_run_id ORDER BY length(alias) DESC, original
    )
),
latest AS (
    SELECT * FROM sat_library_tracking
    QUALIFY load_datetime = max(load_datetime) OVER (PARTITION BY library_id)
)
SELECT
    is_external,
    base AS library_id,
    sequencing_run_id,
    try_cast(
        if(length(day) = 8, day[:4], if(day < '70', '20', '19') || day[:2])
        || '-' || day[-4:-3] || '-' || day[-2:] AS DATE
    ) AS sequencing_run_date,
    alias AS alias_library_id,
    ids.* EXCLUDE library_id,
    workflow, phenotype, library_type, assay, quality, sample_source, truseq_index, load_datetime
FROM folded
LEFT JOIN current_library_ids ids ON ids.library_id = original
LEFT JOIN latest ON latest.library_id = original
