-- The counted log rows, typed and stamped.
SELECT
    * EXCLUDE exported_at REPLACE (try_cast(regexp_extract(run, '^\d{1,9}$') AS INTEGER) AS run),
    'Sheet1' AS sheet_name,
    run_date + INTERVAL 11 HOUR AS load_datetime,
    'Google_LIMS' AS record_source
FROM counted_lims
