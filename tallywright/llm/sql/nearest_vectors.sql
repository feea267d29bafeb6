WITH points AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS point
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.point, other.point)::BIGINT AS score
    FROM points AS asked, points AS other
    WHERE asked.vec_id % 20 = 0 AND asked.vec_id <> other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
