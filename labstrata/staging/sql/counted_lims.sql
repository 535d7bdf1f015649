-- The log rows dated after every row of earlier exports.
WITH dated AS (
    SELECT * REPLACE (try_cast(regexp_extract(run_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS run_date)
    FROM clean_lims
)
SELECT *
FROM dated this
WHERE run_date > coalesce(
    (SELECT max(run_date) FROM dated WHERE exported_at < this.exported_at), DATE '-infinity'
)
