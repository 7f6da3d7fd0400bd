WITH pages AS (
    SELECT feed, run_id, coalesce(request_key, '') AS request_key, page_offset,
        count(DISTINCT seq) FILTER (fetch_error IS NULL AND payload IS NOT NULL) AS size,
        max(page_limit) AS page_limit, count(fetch_error) > 0 AS failed
    FROM (
        SELECT 'markets' AS feed, * FROM market_feed
        UNION ALL BY NAME SELECT 'comments' AS feed, * FROM comment_feed
        UNION ALL BY NAME SELECT * FROM wallet_feed WHERE feed = 'trades'
    )
    GROUP BY ALL
), placed AS (
    SELECT *, max(page_limit) OVER poll AS poll_limit,
        page_offset = max(page_offset) OVER poll AS is_last,
        page_offset - lag(page_offset) OVER (poll ORDER BY page_offset) AS step
    FROM pages WINDOW poll AS (PARTITION BY feed, run_id, request_key)
)
SELECT feed, run_id, request_key, count(*) AS pages, sum(size)::BIGINT AS records,
    min(page_offset) AS first_offset,
    coalesce(sum(ceil(step / poll_limit) - 1), 0)::BIGINT AS missing_pages,
    count(*) FILTER (NOT is_last AND size < poll_limit) AS short_pages,
    max(CASE WHEN failed THEN 'failed' WHEN size = 0 THEN 'empty'
        WHEN size < poll_limit THEN 'short' ELSE 'open' END) FILTER (is_last) AS ending,
    missing_pages = 0 AND short_pages = 0 AND ending IN ('empty', 'short') AS is_complete
FROM placed
GROUP BY feed, run_id, request_key
