"""Payload schemas for each source feed, with fields grouped by type.

Checked fields are those that the jobs depend on. Unchecked fields are present only for some
market types; they are stored when they can be parsed and never cause a record to be rejected.
"""

from oddsmill.sources.payloads import PayloadSchema, fields

TAG = PayloadSchema(
    fields("STRING", "id:tag_id label slug")
    + fields("BOOLEAN", "forceShow forceHide isCarousel")
    + fields("TIMESTAMP", "publishedAt createdAt updatedAt"),
    tells_null_from_absent=True,
)

EVENT = PayloadSchema(
    fields("STRING", "id:event_id ticker slug title description category seriesSlug")
    # Event dates can contain free text such as "to be announced".
    + fields("STRING", "startDate endDate")
    + fields("BOOLEAN", "active closed featured negRisk")
    + fields("DOUBLE", "volume liquidity")
    + fields("INT", "commentCount")
    + fields("TIMESTAMP", "eventDate createdAt")
    + fields(
        "STRING",
        """resolutionSource creationDate image icon sortBy createdBy updatedBy parentEvent
        disqusThread templateVariables score elapsed period gmpChartMode estimatedValue
        carouselMap gameStatus negRiskMarketID""",
        checked=False,
    )
    + fields(
        "BOOLEAN",
        """archived new restricted isTemplate commentsEnabled enableOrderBook
        automaticallyResolved automaticallyActive showAllOutcomes showMarketImages enableNegRisk
        live ended pendingDeployment deploying estimateValue cantEstimate""",
        checked=False,
    )
    + fields(
        "DOUBLE",
        """openInterest volume24hr volume1wk volume1mo volume1yr liquidityAmm liquidityClob
        competitive spreadsMainLine totalsMainLine negRiskFeeBips""",
        checked=False,
    )
    + fields("INT", "tweetCount featuredOrder eventWeek", checked=False)
    + fields(
        "TIMESTAMP",
        """closedTime startTime finishedTimestamp publishedAt updatedAt deployingTimestamp
        scheduledDeploymentTimestamp""",
        checked=False,
    ),
    tells_null_from_absent=True,
)

MARKET = PayloadSchema(
    fields(
        "STRING",
        """id:market_id conditionId slug question description category image resolutionSource
        marketType groupItemTitle volume liquidity outcomes outcomePrices clobTokenIds""",
    )
    + fields("BOOLEAN", "active closed archived enableOrderBook")
    + fields(
        "DOUBLE",
        """volumeNum volume24hr volume1wk liquidityNum oneDayPriceChange lastTradePrice bestBid
        bestAsk spread""",
    )
    + fields("INT", "curationOrder")
    + fields(
        "TIMESTAMP",
        "startDate endDate createdAt updatedAt closedTime acceptingOrdersTimestamp",
    )
    + fields(
        "STRING",
        """questionID icon formatType ammType fee denominationToken marketMakerAddress creator
        groupItemThreshold groupItemRange mailchimpTag shortOutcomes gameId teamAID:team_a_id
        teamBID:team_b_id sportsMarketType umaBond umaReward""",
        checked=False,
    )
    + fields("BOOLEAN", "new", checked=False)
    + fields(
        "DOUBLE",
        """volume1mo volume1yr volumeAmm volumeClob volume24hrAmm volume1wkAmm volume1moAmm
        volume1yrAmm volume24hrClob volume1wkClob volume1moClob volume1yrClob liquidityAmm
        liquidityClob oneHourPriceChange oneWeekPriceChange oneMonthPriceChange
        oneYearPriceChange makerBaseFee takerBaseFee score line""",
        checked=False,
    )
    + fields("INT", "createdBy updatedBy marketGroup customLiveness", checked=False)
    + fields(
        "TIMESTAMP",
        "readyTimestamp fundedTimestamp deployingTimestamp scheduledDeploymentTimestamp",
        checked=False,
    ),
    lists={"events": EVENT, "tags": TAG},
    tells_null_from_absent=True,
)

PROFILE = PayloadSchema(
    fields(
        "STRING",
        "baseAddress:address proxyWallet name:user_name pseudonym bio profileImage",
    )
    + fields("BOOLEAN", "displayUsernamePublic isMod isCreator")
)

REACTION = PayloadSchema(fields("STRING", "id:reaction_id reactionType userAddress"))

COMMENT = PayloadSchema(
    fields(
        "STRING",
        "id:comment_id body parentEntityType parentCommentID userAddress replyAddress",
    )
    + fields("INT", "reactionCount reportCount")
    + fields("TIMESTAMP", "createdAt updatedAt"),
    objects={"profile": PROFILE},
    lists={"reactions": REACTION},
    tells_null_from_absent=True,
)

# Each data point has a timestamp in Unix seconds (t) and a price (p).
PRICE_HISTORY = PayloadSchema(
    [], lists={"history": PayloadSchema(fields("DOUBLE", "t p"))}
)

_HOLDING_FIELDS = (
    fields("STRING", "proxyWallet asset conditionId title slug icon eventSlug outcome")
    + fields("INT", "outcomeIndex")
    + fields("DOUBLE", "size:shares")
)

POSITION = PayloadSchema(
    _HOLDING_FIELDS
    + fields("STRING", "oppositeOutcome oppositeAsset endDate")
    + fields(
        "DOUBLE",
        """avgPrice initialValue currentValue cashPnl percentPnl totalBought realizedPnl
        percentRealizedPnl curPrice""",
    )
    + fields("BOOLEAN", "redeemable mergeable negativeRisk")
)

TRADE = PayloadSchema(
    _HOLDING_FIELDS
    + fields("STRING", "side transactionHash")
    + fields("DOUBLE", "price")
    + fields("BIGINT", "timestamp")
)
