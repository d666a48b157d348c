"""Tests comparing each plan with its reference SQL on sample data, edge cases and empty tables."""

import pytest

from lakeferry.plans import (
    backfills,
    basics,
    extracts,
    lakes,
    layouts,
    profiles,
    requests,
    runs,
    snapshots,
    unloads,
)
from tests.support import NON_DEFAULT_CONF, assert_matches_sql, settings

EXPECTED_SQL_BY_PLAN = {
    basics.scan_stock: basics.ALL_STOCK_SQL,
    basics.select_one_depot: basics.ONE_DEPOT_SQL,
    basics.select_todays_stock: basics.TODAYS_STOCK_SQL,
    basics.sort_stock_by_day: basics.STOCK_BY_DAY_SQL,
    basics.line_items_as_csv: basics.ALL_LINE_ITEMS_SQL,
    basics.line_items_as_orc: basics.ALL_LINE_ITEMS_SQL,
    basics.line_items_as_parquet: basics.ALL_LINE_ITEMS_SQL,
    basics.append_twice: basics.FREIGHT_TWICE_SQL,
    basics.overwrite_earlier_unload: basics.ALL_FREIGHT_SQL,
    basics.ignore_second_unload: basics.ALL_FREIGHT_SQL,
    basics.refuse_second_unload: basics.ALL_FREIGHT_SQL,
    unloads.stock_as_parquet: unloads.UNLOAD_STOCK_PARQUET_SQL,
    unloads.freight_as_orc: unloads.UNLOAD_FREIGHT_ORC_SQL,
    unloads.freight_as_csv: unloads.UNLOAD_FREIGHT_CSV_SQL,
    unloads.events_from_frame: unloads.UNLOAD_EVENTS_SQL,
    unloads.stocktake_day: unloads.STOCKTAKE_DAY_SQL,
    unloads.current_day: unloads.CURRENT_DAY_SQL,
    unloads.freight_due_on_day: unloads.FREIGHT_DUE_SQL,
    unloads.one_lane_as_orc: unloads.SINGLE_LANE_SQL,
    unloads.midnight_pickups_as_csv: unloads.MIDNIGHT_PICKUPS_SQL,
    unloads.nested_in_each_format: unloads.NESTED_COPIES_SQL,
    unloads.stock_sorted_by_day: unloads.DAY_POSITIONS_SQL,
    unloads.schema_in_all_formats: unloads.CONTROL_TOTALS_SQL,
    backfills.day_range: backfills.DAY_RANGE_SQL,
    backfills.priority_list: backfills.PRIORITY_LIST_SQL,
    backfills.every_depot: backfills.ALL_DEPOTS_SQL,
    backfills.every_lane: backfills.LANE_TOTALS_SQL,
    backfills.freight_by_booking_day: backfills.BOOKING_DAYS_SQL,
    backfills.stock_in_increments: backfills.INCREMENTS_SQL,
    backfills.registered_days: backfills.REGISTERED_DAYS_SQL,
    backfills.orders_after_erasure: backfills.REMAINING_ORDERS_SQL,
    backfills.stock_with_retention: backfills.RETENTION_SQL,
    backfills.stock_after_sync: backfills.SYNCED_STOCK_SQL,
    profiles.freight_key_profile: profiles.KEY_PROFILE_SQL,
    profiles.stock_arrival_delays: profiles.ARRIVAL_DELAYS_SQL,
    snapshots.stock_changes: snapshots.STOCK_CHANGES_SQL,
    snapshots.stock_history: snapshots.STOCK_HISTORY_SQL,
    snapshots.orders_with_stock: snapshots.ORDERS_WITH_STOCK_SQL,
    snapshots.weekly_article_turnover: snapshots.WEEKLY_TURNOVER_SQL,
    extracts.northern_extract: extracts.NORTHERN_ROWS_SQL,
    extracts.instructions_after_forgetting: extracts.READABLE_INSTRUCTIONS_SQL,
    layouts.stocktake_week_from_few_files: layouts.STOCKTAKE_WEEK_SQL,
    layouts.control_counts_from_summaries: layouts.CONTROL_COUNTS_SQL,
    layouts.orders_without_receiver: layouts.ORDERS_WITHOUT_RECEIVER_SQL,
    layouts.stock_with_depots_in_buckets: layouts.STOCK_WITH_DEPOTS_SQL,
    layouts.stock_while_undoing: layouts.UNDONE_RUNS_SQL,
    lakes.lake_inventory: lakes.INVENTORY_SQL,
    lakes.layout_faults: lakes.LAYOUT_VIOLATIONS_SQL,
    lakes.missing_days: lakes.MISSING_DAYS_SQL,
    lakes.gaps_after_backfill: lakes.UNLOADED_GAPS_SQL,
    lakes.size_anomalies: lakes.SIZE_ANOMALIES_SQL,
    lakes.convert_fee_postings: lakes.FEE_POSTINGS_SQL,
    requests.launch_inbox: requests.LAUNCHED_EVENTS_SQL,
    requests.resolve_logged_requests: requests.RESOLVED_REQUESTS_SQL,
    requests.jobs_against_quota: requests.JOB_QUOTA_SQL,
    requests.request_outcomes: requests.REQUEST_OUTCOMES_SQL,
    requests.pending_reloads: requests.PENDING_RELOADS_SQL,
    requests.blocked_requests: requests.BLOCKED_REQUESTS_SQL,
    requests.duplicate_loads: requests.DUPLICATE_LOADS_SQL,
    requests.loads_missing_from_lake: requests.MISSING_LOADS_SQL,
    requests.unaccounted_directories: requests.ORPHANED_DIRECTORIES_SQL,
    requests.archive_logs: requests.ARCHIVED_TEXTS_SQL,
    runs.daily_metrics: runs.DAILY_METRICS_SQL,
    runs.daily_counters: runs.DAILY_COUNTERS_SQL,
    runs.failure_streaks: runs.FAILURE_STREAKS_SQL,
    runs.failure_causes: runs.FAILURE_CAUSES_SQL,
    runs.overlapping_runs: runs.OVERLAPPING_RUNS_SQL,
    runs.schema_drift: runs.SCHEMA_DRIFT_SQL,
    runs.rerun_chains: runs.RERUN_CHAINS_SQL,
}

parametrize_plans = pytest.mark.parametrize(
    "plan", EXPECTED_SQL_BY_PLAN, ids=lambda plan: plan.__name__
)

# Disable partition coalescing and broadcast joins so small inputs use multiple tasks and shuffle joins like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@parametrize_plans
def test_plan_matches_sql_on_sample_data(spark, sample_dir, plan):
    assert_matches_sql(plan(spark, sample_dir), EXPECTED_SQL_BY_PLAN[plan], sample_dir)


@parametrize_plans
def test_plan_matches_sql_on_edge_cases_with_non_default_conf(spark, odd_dir, plan):
    with settings(spark, NON_DEFAULT_CONF | LARGE_DATA_CONF):
        result_df = plan(spark, odd_dir)
        assert_matches_sql(result_df, EXPECTED_SQL_BY_PLAN[plan], odd_dir)
        assert not result_df.isEmpty()


@parametrize_plans
def test_plan_matches_sql_on_empty_tables(spark, empty_dir, plan):
    assert_matches_sql(plan(spark, empty_dir), EXPECTED_SQL_BY_PLAN[plan], empty_dir)
