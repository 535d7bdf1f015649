-- Each accepted event once, with a map from the path of every field to its staging text.
SELECT
    event_id, event_time, detail_type, record_source, doc,
    map_from_entries(list(DISTINCT (
        node.fullkey[3:],
        CASE node.type
            WHEN 'NULL' THEN 'None'
            WHEN 'BOOLEAN' THEN if(node.value::BOOLEAN, 'True', 'False')
            ELSE node.value ->> '$'
        END
    ))) AS text
FROM (SELECT DISTINCT * FROM judged_events WHERE outcome = 'accepted'), json_tree(doc) node
GROUP BY ALL
