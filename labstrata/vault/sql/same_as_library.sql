-- Each top-up or rerun id with the base library in it.
SELECT DISTINCT
    library_id AS alias_library_id,
    nullif(regexp_extract(library_id, 'L\d{7}|L(?:PRJ|CCR|MDX|TGX)\d{6}'), '') AS base_library_id,
    sha256(concat(sha256(base_library_id), sha256(library_id))) AS sal_library_hk,
    sha256(base_library_id) AS base_library_hk,
    sha256(library_id) AS alias_library_hk,
    TIMESTAMP '2026-04-02' AS load_datetime,
    'lab' AS record_source
FROM library_mentions
WHERE regexp_matches(library_id, 'topup|rerun')
