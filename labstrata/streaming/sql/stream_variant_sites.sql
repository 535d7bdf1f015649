-- The first report on each site of each run, without its time of insertion.
WITH reports AS (
    SELECT
        coalesce(text['portalRunId'], '') AS portal_run_id,
        site ->> '$.chrom' AS chrom,
        try_cast(site ->> '$.pos' AS INTEGER) AS pos,
        site ->> '$.ref' AS ref,
        site ->> '$.alt' AS alt,
        event_id,
        event_time,
        coalesce(text['libraryId'], '') AS library_id,
        try_cast(site ->> '$.dp' AS INTEGER) AS dp,
        try_cast(site ->> '$.af' AS DOUBLE) AS af,
        site ->> '$.filter_status' AS filter_status,
        try_cast(site ->> '$.variant_emitted' AS BOOLEAN) AS variant_emitted,
        record_source,
        place
    FROM accepted_events, unnest(doc -> '$.monitoringSites[*]') WITH ORDINALITY sites (site, place)
    WHERE detail_type = 'VariantMonitoringResult'
)
SELECT * EXCLUDE place FROM reports
QUALIFY 1 = row_number() OVER (
    PARTITION BY portal_run_id, chrom, pos, ref, alt ORDER BY event_time, event_id, place
)
