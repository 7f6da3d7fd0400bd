"""Trader segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.reports.trades import trade_value
from oddsmill.runtime.scratch import materialize_with_metrics
from oddsmill.runtime.session import map_concurrently
from oddsmill.sources.stored import TableReader

# Trade count, market count and mean trade value span orders of magnitude, so they are log-scaled.
FEATURES = ("log1p(trades)", "log1p(markets)", "log1p(mean_value)", "buy_share")
# k-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 3


def wallet_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Segment wallets by trade count, market count, mean trade value and share of buys.

    The four features are standardized and clustered with k-means. Segment IDs are arbitrary.
    """
    wallet_stats = (
        TableReader(spark, data_dir)
        .trades.groupBy("proxy_wallet")
        .agg(
            F.count("*").alias("trades"),
            F.count_distinct("condition_id").alias("markets"),
            F.avg(F.abs(trade_value())).alias("mean_value"),
            F.avg((F.col("side") == "BUY").cast("double")).alias("buy_share"),
        )
    )
    features = [F.expr(feature) for feature in FEATURES]
    wallets, moments = materialize_with_metrics(
        wallet_stats,
        means=F.array(*map(F.avg, features)),
        spreads=F.array(*map(F.stddev_pop, features)),
    )
    if not any(moments["spreads"]):
        return wallets.withColumn("segment", F.lit(0))

    def standardize(feature: Column, mean: float, stddev: float) -> Column:
        return (feature - mean) / stddev if stddev else F.lit(0.0)

    scaled_features = map(standardize, features, moments["means"], moments["spreads"])
    features_df = wallets.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # Unlike the block solver, the row solver handles fewer distinct points than segments.
    params = {"maxIter": 100, "tol": 0.005, "solver": "row", "predictionCol": "segment"}
    estimators = [
        KMeans(k=segments, seed=seed + i, **params) for i in range(_NUM_INITIALIZATIONS)
    ]
    models = map_concurrently(
        spark, lambda estimator: estimator.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
