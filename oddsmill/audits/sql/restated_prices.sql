SELECT outcome_id, ts, s.price AS stored_price,
    last(fed.price ORDER BY seq, place) FILTER (fed.price <> s.price) AS fed_price,
    count(*) FILTER (fed.price <> s.price) AS differing,
    count(*) FILTER (fed.price = s.price) AS agreeing
FROM stored_prices AS s JOIN {{price_points}} AS fed USING (outcome_id, ts)
GROUP BY outcome_id, ts, s.price
HAVING differing > 0
