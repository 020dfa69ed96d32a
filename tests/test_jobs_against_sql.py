"""Test that every job with fully deterministic output matches its reference SQL query."""

import pytest

from farelake.plans import (
    demand,
    demand_sql,
    feed,
    feed_sql,
    flow,
    flow_sql,
    gold,
    gold_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    routes,
    routes_sql,
    silver,
    silver_sql,
    upkeep,
    upkeep_sql,
)
from tests.comparison import assert_same_rows

REFERENCE_SQL_BY_JOB = {
    loading.layer_tables_setup: loading_sql.TABLE_COLUMNS,
    loading.zones_load: loading_sql.LOADED_ZONES,
    loading.zone_rejects: loading_sql.REJECTED_ZONE_LINES,
    loading.csv_scan_sorted: loading_sql.RANKED_TRIPS,
    loading.csv_header_check: loading_sql.HEADER_CHECK_RESULTS,
    loading.csv_load_by_header: loading_sql.TRIPS_BY_HEADER,
    ingest.bronze_files_restart: ingest_sql.RUNS_PER_FILE,
    ingest.bronze_topic_restart: ingest_sql.RUNS_PER_PARTITION,
    ingest.drop_file_audit: ingest_sql.LINE_CLASSES_PER_FILE,
    ingest.json_field_drift: ingest_sql.JSON_FIELD_TYPES,
    ingest.topic_dead_letters: ingest_sql.INVALID_MESSAGES,
    ingest.topic_offset_gaps: ingest_sql.MISSING_OFFSETS,
    ingest.topic_partition_load: ingest_sql.PARTITION_STATS,
    ingest.channel_delivery_delays: ingest_sql.DELIVERY_DELAYS,
    ingest.channel_reconcile: ingest_sql.SOURCE_COUNT_MISMATCHES,
    ingest.channel_match_stream: ingest_sql.MATCHED_PAIRS,
    silver.silver_batch: silver_sql.SILVER_ROWS,
    silver.silver_stream: silver_sql.SILVER_ROWS,
    silver.silver_restart_new_zones: silver_sql.SILVER_WITH_TWO_ZONE_VERSIONS,
    silver.silver_rejects: silver_sql.REJECTED_TRIPS,
    silver.quarantine_recovery: silver_sql.RECOVERED_TRIPS,
    silver.silver_backfill: silver_sql.BACKFILLED_SILVER,
    silver.silver_backfill_preview: silver_sql.BACKFILL_IMPACT,
    silver.zone_edition_impact: silver_sql.ZONE_CHANGES,
    gold.gold_batch: gold_sql.GOLD_FROM_BRONZE,
    gold.gold_settled_totals: gold_sql.GOLD_FROM_CLEANED_TRIPS,
    gold.gold_stream: gold_sql.GOLD_FROM_SILVER,
    gold.gold_state_audit: gold_sql.DAILY_RECONCILIATION,
    gold.gold_crash_replay: gold_sql.GOLD_FROM_SILVER,
    gold.gold_after_backfill: gold_sql.GOLD_FROM_BACKFILLED_SILVER,
    gold.gold_single_count_stream: gold_sql.GOLD_FROM_DISTINCT_TRIPS,
    history.gold_upsert: history_sql.CURRENT_GOLD,
    history.gold_recompute_merge: history_sql.RECOMPUTED_GOLD,
    history.gold_as_of_version: history_sql.GOLD_AT_VERSION,
    history.gold_commit_history: history_sql.COMMIT_SUMMARIES,
    history.gold_revisions: history_sql.DAILY_REVISIONS,
    history.gold_history_compaction: history_sql.COMPACTED_HISTORY,
    history.gold_duplicate_audit: history_sql.DUPLICATE_KEYS,
    history.busy_hours_report: history_sql.BUSY_HOURS,
    history.busy_streaks: history_sql.BUSY_STREAKS,
    history.gold_rollup: history_sql.DAILY_ROLLUP,
    history.top_zones_daily: history_sql.TOP_ZONES,
    feed.change_feed_batch: feed_sql.ALL_CHANGES,
    feed.change_feed_from_version: feed_sql.LATER_CHANGES,
    feed.change_feed_net: feed_sql.NET_CHANGES,
    feed.change_feed_refunds: feed_sql.AMOUNT_DECREASES,
    feed.gold_restore_version: feed_sql.RESTORE_CHANGES,
    feed.change_feed_stream: feed_sql.ALL_CHANGES,
    feed.feed_replica_stream: feed_sql.REPLICA_ROWS,
    feed.feed_history_stream: feed_sql.VALIDITY_RANGES,
    feed.feed_borough_totals_stream: feed_sql.BOROUGH_DAYS,
    feed.feed_busy_alerts_stream: feed_sql.BUSY_THRESHOLD_CROSSINGS,
    flow.medallion_end_to_end: flow_sql.GOLD_FROM_BOTH_SOURCES,
    flow.archive_to_gold: flow_sql.GOLD_FROM_DUPLICATED_ARCHIVE,
    flow.medallion_live_mode: flow_sql.GOLD_WITH_BUSY_FLAG,
    flow.medallion_stop_resume: flow_sql.LAYER_TOTALS,
    flow.layer_reset_rebuild: flow_sql.GOLD_WITH_NEXT_ZONES,
    flow.layer_counts: flow_sql.LAYER_ROW_COUNTS,
    flow.layers_live_sql: flow_sql.LAYER_TOTALS_AFTER_EACH_LOAD,
    upkeep.medallion_maintenance: upkeep_sql.GOLD_AFTER_EACH_LOAD,
    upkeep.medallion_trip_purge: upkeep_sql.GOLD_WITHOUT_PURGED_TRIPS,
    upkeep.medallion_add_field: upkeep_sql.GOLD_WITH_TERMINAL_FEES,
    upkeep.zones_live_refresh: upkeep_sql.GOLD_WITH_TWO_ZONE_VERSIONS,
    quality.bronze_repeat_removal: quality_sql.DEDUPLICATED_TRIPS,
    quality.bronze_column_profile: quality_sql.COLUMN_PROFILES,
    quality.trip_rule_violations: quality_sql.RULE_VIOLATIONS,
    quality.fare_reversal_matching: quality_sql.REVERSAL_PAIRS,
    quality.payment_mix_monthly: quality_sql.PAYMENT_MIX,
    demand.silver_view_sql_stream: demand_sql.BOROUGH_PAIR_DAYS,
    demand.sliding_demand_stream: demand_sql.SLIDING_WINDOWS,
    demand.pickup_sessions_stream: demand_sql.PICKUP_SESSIONS,
    demand.zone_status_stream: demand_sql.ZONE_STATUS,
    demand.watermark_delay_costs: demand_sql.WATERMARK_DELAY_IMPACT,
    demand.zone_week_over_week: demand_sql.WEEKLY_TRIPS,
    demand.zone_net_flow: demand_sql.NET_FLOW,
    demand.peak_trips_in_progress: demand_sql.DAILY_PEAKS,
    demand.demand_spikes: demand_sql.DEMAND_SPIKES,
    demand.next_fare_waits: demand_sql.NEXT_FARE_WAITS,
    demand.ride_pooling_potential: demand_sql.POOLABLE_RIDES,
    routes.route_matrix: routes_sql.ROUTE_MATRIX,
    routes.route_fare_outliers: routes_sql.FARE_OUTLIERS,
    routes.zone_catchments: routes_sql.CATCHMENTS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, data, job):
    assert_same_rows(results(job), data.query(REFERENCE_SQL_BY_JOB[job]))
