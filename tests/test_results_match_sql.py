"""Check that each query with a reference SQL statement returns the same result as DuckDB."""

import pytest

from tests.support import assert_matches_sql
from tradeyard.jobs import (
    bucketed_trades,
    customers,
    erasure,
    merges,
    quotes,
    trade_folders,
    trade_tables,
    validation,
    watchlist,
)
from tradeyard.reports import (
    accounts,
    booked_trades,
    counterparties,
    daily_prices,
    feed_profile,
    job_timings,
    trade_feed,
    trade_keys,
)
from tradeyard.reports import watchlist_network as network

REFERENCE_QUERIES = {
    accounts.account_keys_at_positions: accounts.KEYS_AT_POSITIONS_SQL,
    booked_trades.aggregate_trades_by_spec: booked_trades.TRADE_OVERVIEW_SQL,
    booked_trades.amount_subtotals: booked_trades.AMOUNT_SUBTOTALS_SQL,
    booked_trades.daily_currency_running_totals: booked_trades.DAILY_RUNNING_TOTALS_SQL,
    booked_trades.top_counterparties_per_trader: booked_trades.TOP_COUNTERPARTIES_SQL,
    bucketed_trades.counterparty_exposure: bucketed_trades.EXPOSURE_SQL,
    counterparties.consolidate_counterparties: counterparties.CONSOLIDATED_FIRMS_SQL,
    counterparties.diff_counterparty_tables: counterparties.COUNTERPARTY_DIFFERENCES_SQL,
    customers.map_nested_customers: customers.CONTACTS_SQL,
    daily_prices.daily_quote_summary: daily_prices.DAILY_PRICES_SQL,
    erasure.erasure_audit: erasure.ERASURE_AUDIT_SQL,
    feed_profile.find_hot_trade_keys: feed_profile.HOT_KEYS_SQL,
    feed_profile.profile_trade_columns: feed_profile.COLUMN_PROFILE_SQL,
    job_timings.job_duration_summary: job_timings.JOB_DURATION_SUMMARY_SQL,
    job_timings.slow_job_runs: job_timings.SLOW_RUNS_SQL,
    merges.remove_double_loaded_trades: merges.DEDUPLICATED_TRADES_SQL,
    merges.upsert_counterparties: merges.MERGED_COUNTERPARTIES_SQL,
    network.watchlist_distance_to_restricted: network.DISTANCE_TO_RESTRICTED_SQL,
    network.watchlist_related_groups: network.RELATED_GROUPS_SQL,
    quotes.read_quote_arrays: quotes.FLAT_QUOTES_SQL,
    trade_feed.amount_by_counterparty_region: trade_feed.AMOUNT_BY_REGION_SQL,
    trade_feed.number_trade_lines: trade_feed.LINE_NUMBERS_SQL,
    trade_feed.preview_first_trades: trade_feed.FIRST_TRADES_SQL,
    trade_feed.trade_control_totals: trade_feed.CONTROL_TOTALS_SQL,
    trade_folders.trades_to_json_lines: trade_folders.JSON_RECORDS_SQL,
    trade_keys.find_trade_id_gaps: trade_keys.TRADE_ID_GAPS_SQL,
    trade_tables.route_trades_to_listed_currencies: trade_tables.ROUTED_TRADES_SQL,
    validation.quarantine_bad_trades: validation.VALIDATION_RESULTS_SQL,
    validation.reconcile_file_loads: validation.FILE_AUDIT_SQL,
    validation.unify_trade_feeds: validation.UNIFIED_FEEDS_SQL,
    watchlist.assemble_watchlist_records: watchlist.WATCHLIST_RECORDS_SQL,
    watchlist.fill_watchlist_blanks: watchlist.FILLED_WATCHLIST_SQL,
    watchlist.fill_watchlist_records: watchlist.FILLED_RECORDS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_result_matches_sql_and_leaves_session_conf_unchanged(spark, query, data_dir):
    original_conf = spark.conf.getAll
    assert_matches_sql(query(spark, data_dir), REFERENCE_QUERIES[query], data_dir)
    assert spark.conf.getAll == original_conf
