-- Top-ups and reruns with their latest notes.
SELECT
    t.library_id AS alias_library_id,
    nullif(regexp_extract(t.library_id, 'L\d{7}|L(?:PRJ|CCR|MDX|TGX)\d{6}'), '') AS library_id,
    run, sheet_name, comments, load_datetime,
    'Library_Tracking_MetaData' AS record_source
FROM latest_tracking t
WHERE regexp_matches(t.library_id, 'topup|rerun')
