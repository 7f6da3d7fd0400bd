WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(list_transform(
        range(len(words) - width + 1),
        lambda i: array_to_string(
            [words[i + 1], words[i + 2], words[i + 3], words[i + 4], words[i + 5]][:width], ' ')
    )) AS shingle
    FROM worded, widths WHERE NOT is_item OR width = least(len(words), 5)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles
    FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, n_shingles, count(*) AS n_shared, n_shared / n_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, n_shingles HAVING 10 * n_shared >= 8 * n_shingles
