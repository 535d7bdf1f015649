-- Every non-empty library id in the sheets and the metadata service, with when it could be seen.
SELECT * FROM (
    SELECT library_id, exported_at AS seen_at FROM sheet_rows
    UNION ALL
    SELECT library_id, cdc_timestamp FROM library_changes
)
WHERE library_id <> ''
