SELECT market_id, (n - 1)::INT AS outcome_index, {{default_run_time}} AS snapshot_at,
    coalesce(text, '') AS outcome_text, clob_token_ids[n] AS token_id,
    list_filter(
        [TRY_CAST(json_transform(TRY_CAST(outcome_prices AS JSON), '["VARCHAR"]')[n] AS DOUBLE)],
        lambda p: isfinite(p))[1] AS price,
    volume_num, liquidity_num, best_bid, best_ask, spread, last_trade_price
FROM stored_markets,
    unnest(json_transform(TRY_CAST(outcomes AS JSON), '["VARCHAR"]')) WITH ORDINALITY AS t(text, n)
