WITH traders AS (
    SELECT *, count(*) OVER (PARTITION BY condition_id) AS size
    FROM (SELECT DISTINCT condition_id, proxy_wallet FROM stored_trades)
)
SELECT a.condition_id AS condition_a, b.condition_id AS condition_b,
    a.size AS traders_a, b.size AS traders_b, count(*) AS shared_traders,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM traders AS a JOIN traders AS b USING (proxy_wallet)
WHERE a.condition_id < b.condition_id
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 5 AND 10 * count(*) >= a.size + b.size - count(*)
