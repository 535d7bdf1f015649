-- Each distinct staged workbook row with the earliest export that holds it.
SELECT DISTINCT * EXCLUDE record_source FROM stage_tracking_changes
