-- Each export's pick per library, where its hash is new.
WITH picks AS (
    SELECT
        library_id,
        sha256(library_id) AS library_hk,
        exported_at AS load_datetime,
        'Library_Tracking_MetaData' AS record_source,
        sha256(concat(
            workflow, phenotype, library_type, assay, quality, sample_source, truseq_index
        )) AS hash_diff,
        workflow, phenotype, library_type, assay, quality, sample_source, truseq_index
    FROM dated_tracking dated
    JOIN (SELECT DISTINCT exported_at FROM tracking_sheet) ON dated.load_datetime <= exported_at
    WHERE library_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY library_id, exported_at
        ORDER BY dated.load_datetime DESC, phenotype, workflow, library_type, assay, quality,
            sample_source, truseq_index
    )
)
SELECT * FROM picks
QUALIFY load_datetime = min(load_datetime) OVER (PARTITION BY library_hk, hash_diff)
