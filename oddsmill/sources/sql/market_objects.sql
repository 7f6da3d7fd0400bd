-- One row per market record and object in it: the market itself, its events and its tags.
WITH records AS (
    SELECT DISTINCT seq, run_id, landed_at, TRY_CAST(payload AS JSON) AS market
    FROM market_feed
    WHERE fetch_error IS NULL AND payload IS NOT NULL
), objects AS (
    SELECT *, 'market' AS kind, market AS item, 0 AS place FROM records
    UNION ALL
    SELECT records.*, 'event', item, place
    FROM records, unnest(json_extract(market, '$.events[*]')) WITH ORDINALITY AS t(item, place)
    UNION ALL
    SELECT records.*, 'tag', item, place
    FROM records, unnest(json_extract(market, '$.tags[*]')) WITH ORDINALITY AS t(item, place)
), declared(kind, flags, numbers, integers, lists, dates) AS (VALUES
    ('market', ['active', 'closed', 'archived', 'enableOrderBook'],
        ['volumeNum', 'volume24hr', 'volume1wk', 'liquidityNum', 'oneDayPriceChange',
            'lastTradePrice', 'bestBid', 'bestAsk', 'spread'],
        ['curationOrder'], ['events', 'tags'],
        ['startDate', 'endDate', 'createdAt', 'updatedAt', 'closedTime',
            'acceptingOrdersTimestamp']),
    ('event', ['active', 'closed', 'featured', 'negRisk'], ['volume', 'liquidity'],
        ['commentCount'], [], ['eventDate', 'createdAt']),
    ('tag', ['forceShow', 'forceHide', 'isCarousel'], [], [], [],
        ['publishedAt', 'createdAt', 'updatedAt'])
)
SELECT seq, run_id, landed_at, kind, place, item,
    (market ->> 'id') AS market_id, (item ->> 'id') AS id, (item ->> 'slug') AS slug,
    bool_and({{has_declared_types}}) OVER (PARTITION BY seq) AS readable,
    list_transform(dates, lambda k: item ->> k) AS date_texts,
    map(dates, list_transform(date_texts, lambda text: {{iso_instant}})) AS instants,
    len(list_filter(date_texts, lambda text: text <> '' AND {{iso_instant}} IS NULL)) > 0
        AS bad_date
FROM objects JOIN declared USING (kind)
