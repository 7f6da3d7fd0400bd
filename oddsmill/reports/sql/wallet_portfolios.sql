SELECT address, count(*) AS positions, count(DISTINCT condition_id) AS markets,
    round(sum(initial_value), 6) AS initial_value, round(sum(p.current_value), 6) AS current_value,
    round(sum(cash_pnl), 6) AS cash_pnl, round(sum(realized_pnl), 6) AS realized_pnl,
    first(asset ORDER BY p.current_value DESC, asset) AS top_asset
FROM stored_profiles JOIN {{load_positions}} AS p USING (proxy_wallet)
GROUP BY address
