-- Every delivered usage line with typed amounts and dates; billing_text is the date as written.
SELECT
    * REPLACE (
        CASE WHEN regexp_full_match(quantity, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(quantity AS DECIMAL(38, 20)) END AS quantity,
        CASE WHEN regexp_full_match(price_per_unit, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(price_per_unit AS DECIMAL(25, 20)) END AS price_per_unit,
        CASE WHEN regexp_full_match(cost, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(cost AS DECIMAL(25, 20)) END AS cost,
        try_cast(regexp_extract(usage_timestamp, '^\d{4}-\d\d-\d\d') AS DATE) AS usage_timestamp,
        try_cast(regexp_extract(billing_date, '^\d{4}-\d\d-\d\d') AS DATE) AS billing_date
    ),
    billing_date AS billing_text,
    concat(*COLUMNS(* EXCLUDE delivered_at)) <> '' AS is_filled
FROM clean_usage
