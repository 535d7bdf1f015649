-- Every delivered usage line, cleaned.
SELECT
    delivered_at,
    regexp_replace(
        nullif(COLUMNS(* EXCLUDE (file_name, delivered_at)), ''),
        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$|[\r\n]', '', 'g'
    )
FROM usage_report
