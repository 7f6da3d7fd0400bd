WITH positions AS MATERIALIZED (
    SELECT seq, proxy_wallet, condition_id, asset, (item ->> 'title') AS title,
        (item ->> 'outcome') AS outcome, shares, current_value, address, user_name
    FROM {{load_positions}} JOIN {{wallet_lines}} USING (seq)
    LEFT JOIN stored_profiles USING (proxy_wallet)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY address) = 1
)
SELECT 'wallet' AS read_by, * FROM positions WHERE proxy_wallet = (
    SELECT proxy_wallet FROM positions GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
UNION ALL
SELECT 'market', * FROM positions WHERE condition_id = (
    SELECT condition_id FROM positions GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
