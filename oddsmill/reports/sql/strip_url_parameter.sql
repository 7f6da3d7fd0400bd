WITH urls AS (
    SELECT market_id, resolution_source AS url, split_part(url, '#', 1) AS head,
        strpos(head, '?') AS mark
    FROM stored_markets
), pieces AS (
    SELECT market_id, piece, n, split_part(piece, '=', 1) AS name,
        min(n) OVER (PARTITION BY market_id, name) AS first_n
    FROM urls, unnest(string_split(substr(head, mark + 1), '&')) WITH ORDINALITY AS t(piece, n)
    WHERE name <> 'schema' AND length(piece) > length(name) + 1
)
SELECT market_id,
    if(mark > 0, concat(left(head, mark - 1), '?' || query, substr(url, length(head) + 1)), url)
        AS cleaned_url
FROM urls
LEFT JOIN (
    SELECT market_id, string_agg(piece, '&' ORDER BY first_n, n) AS query FROM pieces GROUP BY 1
) USING (market_id)
