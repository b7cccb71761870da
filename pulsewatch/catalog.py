"""Names of all queries, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.plans import activity, corrections, fleet, ingest, report_topics, reports, risk, rules, tuning
from pulsewatch.streaming import jobs

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (rules, ingest, reports, report_topics, fleet, activity, tuning, risk, corrections, jobs)
_NAMES = [
    # the rules step by step
    "heartbeat_scan", "event_time", "application_filter", "application_settings", "tumbling_window",
    "late_data_filter", "live_instances", "closed_windows", "open_windows", "previous_window",
    "evicted_instances", "report_window", "dead_instances_history", "last_seen_state",
    # ingest and the whole job
    "heartbeat_decode", "heartbeat_archive", "reject_summary", "heartbeat_volume_hourly",
    "unconfigured_applications", "millisecond_epochs", "duplicate_heartbeats", "instance_name_anomalies",
    "dead_instance_reports", "report_routing", "report_audit", "report_encode",
    # incremental and streaming
    "dead_instance_reports_incremental", "dead_instance_reports_stream", "heartbeat_decode_stream",
    "fleet_size_stream", "late_heartbeats_stream", "report_audit_stream", "report_publish_stream",
    "instance_flap_rate_stream", "application_outages_stream",
    # report topics
    "report_readback", "report_conflicts", "report_topic_mismatch", "instance_death_counts",
    "report_publish_lag",
    # fleet and activity
    "fleet_size_per_window", "instance_arrivals", "instance_downtime_episodes", "flapping_instances",
    "mass_eviction_windows", "daily_dead_counts", "top_apps_by_deaths", "instance_lifetimes",
    "instance_availability", "co_failing_instance_groups", "approx_live_counts",
    "approx_daily_distinct_instances", "lateness_quantiles", "stale_instances_asof", "instance_sessions",
    "irregular_heartbeat_gaps", "noisy_instances", "silent_applications", "late_heartbeat_counts",
    "heartbeat_counts", "detection_delay", "reports_for_period",
    # settings and what-ifs
    "settings_validation", "settings_profile_diff", "dead_instances_for_profile", "grace_whatif",
    "window_size_whatif", "death_risk_model",
    # corrections
    "false_death_reports", "clock_jump_repair", "window_size_change_replay",
]


def query(name: str) -> Query:
    for module in _MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(f"no query named {name!r}")


def names() -> list[str]:
    return list(_NAMES)
