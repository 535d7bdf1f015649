-- Landed read-file states, without their time of insertion.
SELECT
    event_id,
    event_time,
    coalesce(text['id'], 'None') AS record_id,
    coalesce(text['status'], '') AS status,
    coalesce(text['instrumentRunId'], '') AS instrument_run_id,
    coalesce(text['library.libraryId'], '') AS library_id,
    coalesce(text['lane'], '') AS lane,
    coalesce(text['index'], '') AS index_sequence,
    coalesce(text['isValid'], '') AS is_valid,
    coalesce(text['platform'], '') AS platform,
    coalesce(text['center'], '') AS center,
    coalesce(text['readCount'], '') AS read_count,
    coalesce(text['baseCountEst'], '') AS base_count_est,
    coalesce(text['readSet.r1.ingestId'], not_in_r1) AS readset_r1,
    coalesce(text['readSet.r1.rawMd5sum'], not_in_r1) AS readset_r1_rawmd5,
    coalesce(text['readSet.r1.gzipCompressionSizeInBytes'], not_in_r1) AS readset_r1_gzbytes,
    coalesce(text['readSet.r2.ingestId'], not_in_r2) AS readset_r2,
    coalesce(text['readSet.r2.rawMd5sum'], not_in_r2) AS readset_r2_rawmd5,
    coalesce(text['readSet.r2.gzipCompressionSizeInBytes'], not_in_r2) AS readset_r2_gzbytes,
    coalesce(text['qc.insertSizeEstimate'], not_in_qc) AS qc_insert_size_estimate,
    coalesce(text['qc.rawWgsCoverageEstimate'], not_in_qc) AS qc_raw_wgs_coverage_estimate,
    coalesce(text['qc.r1Q20Fraction'], not_in_qc) AS qc_r1_q20_fraction,
    coalesce(text['qc.r2Q20Fraction'], not_in_qc) AS qc_r2_q20_fraction,
    coalesce(text['qc.r1GcFraction'], not_in_qc) AS qc_r1_gc_fraction,
    coalesce(text['qc.r2GcFraction'], not_in_qc) AS qc_r2_gc_fraction,
    coalesce(text['qc.duplicationFractionEstimate'], not_in_qc) AS qc_duplication_fraction_estimate,
    record_source
FROM (
    SELECT
        *,
        if(len(json_keys(doc, '$.readSet.r1')) > 0, '', NULL) AS not_in_r1,
        if(len(json_keys(doc, '$.readSet.r2')) > 0, '', NULL) AS not_in_r2,
        if(len(json_keys(doc, '$.qc')) > 0, '', NULL) AS not_in_qc
    FROM accepted_events
)
WHERE detail_type = 'FastqStateChange'
