WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id AS source, b.vec_id AS target
    FROM usable AS a JOIN usable AS b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT vec_id, target FROM reach JOIN links ON source = other
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reach
GROUP BY vec_id
