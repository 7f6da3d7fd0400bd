SELECT *, false AS is_new FROM stored_prices
UNION ALL
SELECT *, true FROM {{new_prices}}
