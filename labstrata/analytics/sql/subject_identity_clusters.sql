-- Internal subject ids, labelled with the smallest one that a chain of shared ids reaches.
WITH RECURSIVE pairs AS (
    SELECT * FROM (
        SELECT subject_id AS internal, external_subject_id AS external FROM clean_tracking
        UNION
        SELECT trim(linked_id, ' '), trim(own_id, ' ') FROM linked_records WHERE model = 'subject'
    )
    WHERE internal <> '' AND external <> ''
),
reached (internal, other) AS (
    SELECT internal, internal FROM pairs
    UNION
    SELECT reached.internal, far.internal
    FROM reached
    JOIN pairs near ON near.internal = reached.other
    JOIN pairs far ON far.external = near.external
),
members AS (SELECT internal, min(other) AS cluster_id FROM reached GROUP BY internal)
SELECT DISTINCT
    internal AS internal_subject_id,
    cluster_id,
    count(DISTINCT internal) OVER (PARTITION BY cluster_id) AS internal_ids,
    count(DISTINCT external) OVER (PARTITION BY cluster_id) AS external_ids
FROM members JOIN pairs USING (internal)
