-- The first export whole, and every other row once, from the export that brought it.
WITH filled AS (
    SELECT * FROM clean_tracking
    WHERE concat(*COLUMNS(* EXCLUDE (exported_at, sheet_name))) <> ''
),
kept AS (
    SELECT * EXCLUDE exported_at, exported_at AS load_datetime
    FROM filled
    WHERE exported_at = (SELECT min(exported_at) FROM tracking_sheet)
    UNION ALL
    SELECT * EXCLUDE exported_at, min(exported_at)
    FROM filled
    GROUP BY ALL
    HAVING min(exported_at) > (SELECT min(exported_at) FROM tracking_sheet)
)
SELECT *, 'Library_Tracking_MetaData' AS record_source FROM kept
