-- The words of each document that no window of 20 covers whose words also start earlier.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT
        *,
        size = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS later
    FROM passages
),
kept AS (
    SELECT * FROM judged
    QUALIFY NOT bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
)
SELECT
    doc_id,
    len(words) AS n_words,
    n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM worded
LEFT JOIN (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept
    GROUP BY doc_id
) USING (doc_id)
