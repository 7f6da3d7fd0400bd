SELECT * EXCLUDE (liquidity_num) FROM {{merged_markets}}
