"""Registry of jobs that can be run by name, from the command line or as a step in a sequence."""

from __future__ import annotations

from tradeyard.catalog import csv_datasets, json_datasets
from tradeyard.feeds.trades import read_json_trades
from tradeyard.jobs import (
    amount_reports,
    bucketed_trades,
    compaction,
    currency_report,
    customers,
    deliveries,
    erasure,
    generators,
    history,
    layout_timings,
    merges,
    quotes,
    trade_folders,
    trade_tables,
    validation,
    watchlist,
)
from tradeyard.models import car_prices, counterparty_segments, job_durations
from tradeyard.plans.sequence import Jobs
from tradeyard.reports import (
    accounts,
    booked_trades,
    counterparties,
    daily_prices,
    feed_profile,
    job_timings,
    screening,
    trade_feed,
    trade_keys,
    watchlist_network,
)
from tradeyard.streaming import erasure_requests, inbox, latest_quotes, trades

_FUNCTIONS = (
    deliveries.load_mixed_csv_deliveries,
    # Feed ingestion and validation
    read_json_trades,
    quotes.read_quote_arrays,
    quotes.read_quote_files,
    customers.map_nested_customers,
    validation.quarantine_bad_trades,
    validation.reconcile_file_loads,
    validation.unify_trade_feeds,
    # Partitioning and file layout
    trade_folders.trades_to_csv_folder,
    trade_folders.trades_to_folders,
    trade_folders.transform_trades_to_named_folders,
    trade_folders.store_trades_by_day,
    trade_folders.read_trade_day,
    trade_folders.trades_to_json_lines,
    trade_folders.rebalance_trades,
    customers.customers_to_state_city_folders,
    compaction.merge_files,
    compaction.compact_folders,
    compaction.folder_inventory,
    layout_timings.compare_layout_timings,
    # Catalog tables
    csv_datasets.discover_csv_datasets,
    json_datasets.discover_item_schema,
    json_datasets.discover_json_datasets,
    trade_tables.publish_trades_table,
    trade_tables.publish_trade_load,
    trade_tables.route_trades_to_listed_currencies,
    trade_tables.publish_monthly_trades,
    trade_tables.backfill_trade_month,
    trade_tables.append_trades_with_identity,
    bucketed_trades.bucket_trades_by_guid,
    bucketed_trades.bucket_sorted_trades,
    bucketed_trades.counterparty_exposure,
    merges.upsert_trade_corrections,
    history.trade_version_history,
    merges.upsert_counterparties,
    merges.remove_double_loaded_trades,
    # Erasure
    erasure.erase_account_holders,
    erasure.erase_holders_at_positions,
    erasure.delete_trades_by_guid,
    erasure.publish_accounts,
    erasure.erase_from_partitioned_accounts,
    erasure.erasure_audit,
    accounts.account_keys_at_positions,
    # Watchlist
    watchlist.fill_blank_cells,
    watchlist.fill_watchlist_blanks,
    watchlist.fill_watchlist_records,
    watchlist.assemble_watchlist_records,
    watchlist.apply_watchlist_changes,
    watchlist_network.watchlist_related_groups,
    watchlist_network.watchlist_distance_to_restricted,
    screening.screen_customers_against_watchlist,
    # Synthetic data
    generators.generate_trade_files,
    generators.generate_account_files,
    generators.generate_trades,
    generators.generate_accounts,
    # Nightly sequence
    currency_report.publish,
    currency_report.delete,
    currency_report.report,
    # Reports
    amount_reports.amount_by_trader,
    amount_reports.write_amount_reports,
    amount_reports.update_trader_report,
    amount_reports.record_run_metrics,
    booked_trades.aggregate_trades_by_spec,
    booked_trades.amount_subtotals,
    booked_trades.daily_currency_running_totals,
    booked_trades.top_counterparties_per_trader,
    booked_trades.estimate_amount_quantiles,
    trade_keys.find_trade_id_gaps,
    trade_keys.balanced_trade_id_ranges,
    trade_feed.preview_first_trades,
    trade_feed.number_trade_lines,
    trade_feed.trade_control_totals,
    trade_feed.amount_by_counterparty_region,
    feed_profile.profile_trade_columns,
    feed_profile.estimate_partition_counts,
    feed_profile.find_hot_trade_keys,
    feed_profile.partition_profile,
    counterparties.diff_counterparty_tables,
    counterparties.consolidate_counterparties,
    daily_prices.daily_quote_summary,
    job_timings.job_duration_summary,
    job_timings.slow_job_runs,
    # Models
    car_prices.predict_car_prices,
    job_durations.forecast_job_durations,
    counterparty_segments.segment_counterparties,
    # Streaming
    trades.stream_new_trade_files,
    trades.stream_distinct_trades,
    trades.stream_daily_currency_totals,
    trades.stream_enriched_json_trades,
    erasure_requests.stream_erasure_requests,
    latest_quotes.stream_latest_quotes,
    inbox.reset_inbox,
)

JOBS: Jobs = {function.__name__: function for function in _FUNCTIONS}
