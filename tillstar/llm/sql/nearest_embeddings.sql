WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, max(list_cosine_similarity(asking.vector, other.vector)) AS score
    FROM usable AS asking JOIN usable AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
