-- The first report on each site, keyed by its library and run.
SELECT
    sha256(sha256(portal_run_id) || sha256(library_id)) AS library_workflow_run_hk,
    portal_run_id, library_id,
    TIMESTAMP '2026-04-02' AS load_datetime,
    'psa.event__variant_monitoring_result' AS record_source,
    sha256(to_json([
        chrom, pos::TEXT, ref, alt, dp::TEXT, af::TEXT, filter_status, variant_emitted::TEXT
    ])::TEXT) AS hash_diff,
    chrom, pos, ref, alt, dp, af, filter_status, variant_emitted
FROM stream_variant_sites
