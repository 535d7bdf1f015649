-- Every exported row of the sequencing log, cleaned.
SELECT
    exported_at,
    CASE WHEN COLUMNS(* EXCLUDE exported_at) NOT IN ('', '_', '__', '-') THEN regexp_replace(
        COLUMNS(* EXCLUDE exported_at), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$|[\r\n]', '', 'g'
    ) END
FROM lims_sheet
