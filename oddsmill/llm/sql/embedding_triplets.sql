WITH kept AS MATERIALIZED (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS MATERIALIZED (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM kept AS anchor JOIN kept AS other ON anchor.vec_id != other.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive.vec_id AS positive_id,
    (row_number() OVER (
        PARTITION BY anchor_id, positive.vec_id ORDER BY negative.score DESC, negative.vec_id
    ))::INT AS rank,
    negative.vec_id AS negative_id, positive.score AS positive_score, negative.score AS negative_score
FROM positives AS positive JOIN scored AS negative USING (anchor_id)
WHERE NOT negative.same_label
    AND 100 * negative.score BETWEEN 30 * positive.score AND 90 * positive.score
QUALIFY rank <= 10
