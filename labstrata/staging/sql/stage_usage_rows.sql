-- The lines of the first delivery that holds each usage hash.
WITH hashed AS (
    SELECT sha256(concat(usage_id, billing_text)) AS usage_hash, *
    FROM typed_usage
    WHERE is_filled
)
SELECT
    * EXCLUDE (delivered_at, billing_text, is_filled),
    delivered_at AS load_datetime,
    'ica_detailed_usage_report' AS record_source
FROM hashed
QUALIFY delivered_at = min(delivered_at) OVER (PARTITION BY usage_hash)
