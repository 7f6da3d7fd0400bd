"""Check that loads use all available cores and avoid unnecessary data movement and sorting."""

from oddsmill.plans import wallet_rules
from oddsmill.plans.comment_rules import filter_from_checkpoints
from oddsmill.sources.feeds import (
    COMMENT_FEED,
    POSITION_FEED,
    TRADE_FEED,
    repartition_by_seq,
)
from oddsmill.sources.tables import COMMENTS, PROFILES
from oddsmill.sources.trade_index import read_wallet_totals
from oddsmill.sources.warehouse import Warehouse, append
from tests.building import (
    comment,
    comment_line,
    event,
    position_line,
    profile,
    trade,
    trade_line,
)
from tests.comparing import collect_plan_metrics, rows


def test_partition_count_rounds_up_to_multiple_of_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    feed_df = spark.range(100, numPartitions=parallelism + 1).toDF("seq")
    assert repartition_by_seq(feed_df).rdd.getNumPartitions() == 2 * parallelism


def test_checkpoint_filter_materializes_resume_offsets_once(spark, folder, output_dir):
    data_dir = folder.write(
        stored_events=[event("1", last_offset=2)],
        comment_feed=[comment_line(1, "old"), comment_line(2, "new")],
    )
    snapshot = Warehouse(spark, output_dir, data_dir).snapshot()
    pending_df = filter_from_checkpoints(COMMENT_FEED.read(spark, data_dir), snapshot)
    assert rows(pending_df, "seq") == [(2,)]
    assert not any("stored_events" in path for path in pending_df.inputFiles())


def test_z_order_values_are_computed_before_sort(
    spark, folder, output_dir, written_plans
):
    snapshot = Warehouse(
        spark, output_dir, folder.write(stored_comments=[comment("1")])
    ).snapshot()
    snapshot.publish([append(COMMENTS, snapshot.read(COMMENTS))])
    (plan,) = written_plans
    sort_nodes = [node for node in plan.splitlines() if "Sort [" in node]
    assert (
        "conv(" in plan
        and sort_nodes
        and not any("conv(" in node for node in sort_nodes)
    )


def test_wallet_feed_validation_does_not_broadcast_wallets(spark, folder, output_dir):
    data_dir = folder.write(
        stored_profiles=[profile("ann", "w")],
        stored_trades=[trade("old")],
        wallet_feed=[
            position_line(1, "w"),
            trade_line(2, "w", 1),
            trade_line(3, "unknown", 1),
        ],
    )
    snapshot = Warehouse(spark, output_dir, data_dir).snapshot()
    profiles_df = snapshot.read(PROFILES)
    watermarks_df = wallet_rules.get_trade_watermarks(
        profiles_df, read_wallet_totals(snapshot)
    )
    positions_df = wallet_rules.validate_positions(
        POSITION_FEED.read(spark, data_dir), profiles_df
    )
    trades_df = wallet_rules.validate_trades(
        TRADE_FEED.read(spark, data_dir), watermarks_df
    )
    for validated_df, seq in ((positions_df, 1), (trades_df, 2)):
        assert rows(validated_df, "seq") == [(seq,)]
        assert not collect_plan_metrics(validated_df, "BroadcastExchange", "dataSize")
