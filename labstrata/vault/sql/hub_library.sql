-- Each library id with the first load that saw it.
SELECT
    sha256(library_id) AS library_hk,
    library_id,
    min(if(seen_at <= load_1, load_1, load_2)) AS load_datetime,
    'lab' AS record_source,
    load_datetime AS last_seen_datetime
FROM library_mentions JOIN loads ON true
GROUP BY library_id
