-- Every twentieth vector against all others, by the inner product of their quantized components.
WITH usable AS (
    SELECT vec_id, embedding
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
components AS (
    SELECT
        vec_id,
        generate_subscripts(embedding, 1) AS place,
        floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM usable
),
scores AS (
    SELECT asking.vec_id AS query_id, stored.vec_id, sum(asking.x * stored.x)::BIGINT AS score
    FROM components asking JOIN components stored USING (place)
    WHERE asking.vec_id % 20 = 0 AND asking.vec_id <> stored.vec_id
    GROUP BY ALL
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 20
