"""Registry of jobs by name. A job takes a SparkSession and directories and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from oddsmill.audits import feeds as feed_audits
from oddsmill.audits import integrity
from oddsmill.audits import prices as price_audits
from oddsmill.audits import wallets as wallet_audits
from oddsmill.ledger import migration, runs
from oddsmill.lookups import comments as comment_lookups
from oddsmill.lookups import listings
from oddsmill.lookups import prices as price_lookups
from oddsmill.lookups import wallets as wallet_lookups
from oddsmill.models import (
    recommendations,
    replies,
    resolution,
    segments,
    sketches,
    topics,
)
from oddsmill.plans import comments as comment_loads
from oddsmill.plans import full, history, orphans, snapshots, takeover
from oddsmill.plans import markets as market_loads
from oddsmill.plans import prices as price_loads
from oddsmill.plans import wallets as wallet_loads
from oddsmill.reports import (
    affinity,
    calibration,
    discussion,
    events,
    fetching,
    followers,
    markets,
    moves,
    positions,
    prices,
    profit,
    trades,
)
from oddsmill.sources import compaction, landing, stored
from oddsmill.streaming.comments import stream_comments
from oddsmill.streaming.full import scheduled_full_load
from oddsmill.streaming.ledger import stream_run_ledger
from oddsmill.streaming.markets import stream_markets
from oddsmill.streaming.prices import stream_prices
from oddsmill.streaming.volume import stream_hourly_volume
from oddsmill.streaming.wallets import stream_positions, stream_trades

Job = Callable[..., DataFrame]

LOADS: tuple[Job, ...] = (
    full.load_all,
    full.restart_full_load,
    market_loads.load_markets,
    market_loads.market_rejects,
    market_loads.load_events,
    market_loads.refresh_events,
    market_loads.load_tags,
    market_loads.load_outcomes,
    market_loads.load_market_links,
    history.market_history,
    comment_loads.load_comments,
    comment_loads.comment_rejects,
    comment_loads.load_profiles,
    comment_loads.load_reactions,
    comment_loads.advance_comment_checkpoints,
    orphans.retry_orphan_comments,
    price_loads.load_price_history,
    price_loads.resume_price_history,
    price_loads.price_load_metadata,
    price_loads.live_load_progress,
    snapshots.capture_price_snapshots,
    wallet_loads.load_positions,
    wallet_loads.load_trades,
    wallet_loads.backfill_trade_fills,
    wallet_loads.sync_user_wallets,
)
STREAMS: tuple[Job, ...] = (
    scheduled_full_load,
    stream_markets,
    stream_comments,
    stream_prices,
    stream_positions,
    stream_trades,
    stream_hourly_volume,
    stream_run_ledger,
)
MAINTENANCE: tuple[Job, ...] = (
    runs.run_ledger,
    runs.recent_runs,
    runs.run_summary,
    runs.run_errors,
    runs.run_health,
    runs.run_progress,
    runs.run_stages,
    migration.migrate_ledger,
    fetching.comment_work_queue,
    fetching.price_work_queue,
    fetching.price_backlog,
    fetching.wallet_watermarks,
    landing.read_landing_files,
    stored.run_sql,
    stored.sql_table_counts,
    stored.export_tables,
    compaction.compact_tables,
    takeover.import_database_dump,
    takeover.export_database_dump,
)
AUDITS: tuple[Job, ...] = (
    feed_audits.audit_feed_pages,
    feed_audits.feed_field_presence,
    feed_audits.unique_key_conflicts,
    price_audits.price_error_budget,
    price_audits.restated_prices,
    wallet_audits.wallet_poll_report,
    wallet_audits.missed_trades,
    integrity.audit_references,
    integrity.verify_counters,
    integrity.check_allowed_values,
)
READS: tuple[Job, ...] = (
    price_lookups.read_prices,
    price_lookups.read_outcomes,
    comment_lookups.read_comments,
    comment_lookups.read_checkpoints,
    wallet_lookups.read_trades,
    wallet_lookups.read_positions,
    listings.read_slug,
    listings.read_events,
)
LOOKUPS: tuple[Job, ...] = (
    price_lookups.outcome_price_ranges,
    comment_lookups.find_comments,
    wallet_lookups.trades_in_time_range,
    wallet_lookups.find_positions,
    listings.lookup_slugs,
    listings.find_events,
)
REPORTS: tuple[Job, ...] = (
    markets.market_state_counts,
    markets.stale_open_markets,
    markets.strip_url_parameter,
    markets.tag_overview,
    markets.snapshot_price_moves,
    events.event_tags,
    events.event_overview,
    events.event_daily_activity,
    events.linked_event_groups,
    prices.resample_prices,
    prices.price_lookback,
    prices.outcome_price_summary,
    prices.trailing_price_intervals,
    prices.rolling_price_volatility,
    prices.outcome_price_sums,
    calibration.price_calibration,
    calibration.wallet_forecast_skill,
    moves.comments_around_price_jumps,
    moves.correlated_markets,
    trades.trades_at_quoted_price,
    trades.daily_trade_bars,
    followers.trade_followers,
    profit.wallet_profit,
    profit.wallet_cost_basis,
    positions.wallet_portfolios,
    positions.holder_concentration,
    positions.position_changes,
    positions.reconcile_positions,
    discussion.comment_details,
    discussion.comment_threads,
    discussion.user_activity,
    discussion.trades_around_comments,
    affinity.co_traded_markets,
    affinity.similar_wallets,
    affinity.frequent_tag_sets,
)
MODELS: tuple[Job, ...] = (
    sketches.approx_active_traders,
    sketches.approx_trade_value_quantiles,
    replies.reply_influence,
    replies.commenter_communities,
    segments.wallet_segments,
    resolution.predict_resolution,
    recommendations.recommend_markets,
    topics.comment_topics,
)

JOBS = {
    job.__name__: job
    for job in (
        *LOADS,
        *STREAMS,
        *MAINTENANCE,
        *AUDITS,
        *READS,
        *LOOKUPS,
        *REPORTS,
        *MODELS,
    )
}
