-- One row per line of the position and trade feeds.
WITH declared(feed, texts, flags, numbers, integers, lists) AS (VALUES
    ('positions',
        ['proxyWallet', 'asset', 'conditionId', 'title', 'slug', 'eventSlug', 'outcome',
            'oppositeOutcome', 'oppositeAsset', 'endDate'],
        ['redeemable', 'mergeable', 'negativeRisk'],
        ['size', 'avgPrice', 'initialValue', 'currentValue', 'cashPnl', 'percentPnl',
            'totalBought', 'realizedPnl', 'percentRealizedPnl', 'curPrice'],
        ['outcomeIndex'], []::VARCHAR[]),
    ('trades',
        ['proxyWallet', 'asset', 'conditionId', 'title', 'slug', 'eventSlug', 'outcome', 'side',
            'transactionHash'],
        [], ['size', 'price'], ['outcomeIndex', 'timestamp'], [])
), landed AS (
    SELECT DISTINCT *, fetch_error IS NULL AND payload IS NOT NULL AS is_record,
        TRY_CAST(payload AS JSON) AS item
    FROM wallet_feed
)
SELECT landed.*, is_record AND {{has_declared_types}} AS readable,
    readable AND len(list_filter(
        texts || flags || numbers || integers, lambda k: (item ->> k) IS NULL)) = 0 AS complete,
    EXISTS (SELECT 1 FROM stored_profiles WHERE proxy_wallet = request_key) AS known
FROM landed JOIN declared USING (feed)
