"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from tests.compare import diff, rows_of_duckdb, rows_of_spark
from traffic_screen.plans import activity, blocklist, detection, followup, reviews, screening

CASES = {
    "keep_known_actions": (activity.keep_known_actions, activity.KEEP_KNOWN_ACTIONS_SQL),
    "action_indicators": (activity.action_indicators, activity.ACTION_INDICATORS_SQL),
    "event_time_from_epoch": (activity.event_time_from_epoch, activity.EVENT_TIME_FROM_EPOCH_SQL),
    "minute_buckets": (activity.minute_buckets, activity.MINUTE_BUCKETS_SQL),
    "assign_sliding_windows": (activity.assign_sliding_windows, activity.ASSIGN_SLIDING_WINDOWS_SQL),
    "assign_inclusive_windows": (activity.assign_inclusive_windows, activity.ASSIGN_INCLUSIVE_WINDOWS_SQL),
    "activity_by_ip": (activity.activity_by_ip, activity.ACTIVITY_BY_IP_SQL),
    "window_activity": (activity.window_activity, activity.WINDOW_ACTIVITY_SQL),
    "minute_bucket_activity": (activity.minute_bucket_activity, activity.MINUTE_BUCKET_ACTIVITY_SQL),
    "merge_activity_buckets": (activity.merge_activity_buckets, activity.MERGE_ACTIVITY_BUCKETS_SQL),
    "busiest_windows_top100": (activity.busiest_windows_top100, activity.BUSIEST_WINDOWS_TOP100_SQL),
    "rule_metric_histograms": (activity.rule_metric_histograms, activity.RULE_METRIC_HISTOGRAMS_SQL),
    "top_ips_per_hour": (activity.top_ips_per_hour, activity.TOP_IPS_PER_HOUR_SQL),
    "hourly_traffic_profile": (activity.hourly_traffic_profile, activity.HOURLY_TRAFFIC_PROFILE_SQL),
    "partner_lateness_profile": (activity.partner_lateness_profile, activity.PARTNER_LATENESS_PROFILE_SQL),
    "redelivered_event_report": (activity.redelivered_event_report, activity.REDELIVERED_EVENT_REPORT_SQL),
    "feed_time_unit_check": (activity.feed_time_unit_check, activity.FEED_TIME_UNIT_CHECK_SQL),
    "ip_daily_profile": (activity.ip_daily_profile, activity.IP_DAILY_PROFILE_SQL),
    "batch_detection_backfill": (detection.batch_detection_backfill, detection.BATCH_DETECTION_BACKFILL_SQL),
    "inclusive_window_detection": (detection.inclusive_window_detection, detection.INCLUSIVE_WINDOW_DETECTION_SQL),
    "tumbling_window_detection": (detection.tumbling_window_detection, detection.TUMBLING_WINDOW_DETECTION_SQL),
    "to_detections": (detection.to_detections, detection.TO_DETECTIONS_SQL),
    "rule_breakdown_summary": (detection.rule_breakdown_summary, detection.RULE_BREAKDOWN_SUMMARY_SQL),
    "compare_window_variants": (detection.compare_window_variants, detection.COMPARE_WINDOW_VARIANTS_SQL),
    "bot_traffic_share_by_hour": (detection.bot_traffic_share_by_hour, detection.BOT_TRAFFIC_SHARE_BY_HOUR_SQL),
    "category_bot_pressure": (detection.category_bot_pressure, detection.CATEGORY_BOT_PRESSURE_SQL),
    "blocklist_intervals": (blocklist.blocklist_intervals, blocklist.BLOCKLIST_INTERVALS_SQL),
    "repeat_offenders": (blocklist.repeat_offenders, blocklist.REPEAT_OFFENDERS_SQL),
    "blocklist_churn_per_hour": (blocklist.blocklist_churn_per_hour, blocklist.BLOCKLIST_CHURN_PER_HOUR_SQL),
    "blocked_ips_per_minute": (blocklist.blocked_ips_per_minute, blocklist.BLOCKED_IPS_PER_MINUTE_SQL),
    "hourly_blocklist_snapshots": (blocklist.hourly_blocklist_snapshots, blocklist.HOURLY_BLOCKLIST_SNAPSHOTS_SQL),
    "blocklist_lookup": (blocklist.blocklist_lookup, blocklist.BLOCKLIST_LOOKUP_SQL),
    "detections_per_source_hour": (blocklist.detections_per_source_hour, blocklist.DETECTIONS_PER_SOURCE_HOUR_SQL),
    "replayed_detection_rows": (blocklist.replayed_detection_rows, blocklist.REPLAYED_DETECTION_ROWS_SQL),
    "detection_profile_per_ip": (blocklist.detection_profile_per_ip, blocklist.DETECTION_PROFILE_PER_IP_SQL),
    "compare_detection_runs": (blocklist.compare_detection_runs, blocklist.COMPARE_DETECTION_RUNS_SQL),
    "detection_agreement_by_hour": (blocklist.detection_agreement_by_hour, blocklist.DETECTION_AGREEMENT_BY_HOUR_SQL),
    "latest_review_per_ip": (reviews.latest_review_per_ip, reviews.LATEST_REVIEW_PER_IP_SQL),
    "review_queue": (reviews.review_queue, reviews.REVIEW_QUEUE_SQL),
    "blocklist_enforcement_job": (screening.blocklist_enforcement_job, screening.BLOCKLIST_ENFORCEMENT_SQL),
    "blocklist_compaction_job": (screening.blocklist_compaction_job, screening.BLOCKLIST_COMPACTION_SQL),
    "ip_burst_sessions": (screening.ip_burst_sessions, screening.IP_BURST_SESSIONS_SQL),
    "detection_correction_job": (followup.detection_correction_job, followup.DETECTION_CORRECTION_SQL),
    "block_retention_sweep": (followup.block_retention_sweep, followup.BLOCK_RETENTION_SQL),
    "detection_case_file": (followup.detection_case_file, followup.DETECTION_CASE_FILE_SQL),
    "click_rate_and_transitions": (followup.click_rate_and_transitions, followup.CLICK_RATE_AND_TRANSITIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    query, sql = CASES[name]
    folder = f"{data_dir.rstrip('/')}/{scale}"
    df = query(spark, folder)
    got = rows_of_spark(df)
    want = rows_of_duckdb(folder, sql, df.columns)
    assert got == want, diff(got, want)
