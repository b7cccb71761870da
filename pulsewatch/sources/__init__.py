"""Readers for the heartbeat, settings and report tables."""

from pulsewatch.sources.tables import (
    read_heartbeat_records,
    read_heartbeats,
    read_report_records,
    read_settings,
    read_settings_submissions,
    table_path,
)

__all__ = [
    "read_heartbeat_records",
    "read_heartbeats",
    "read_report_records",
    "read_settings",
    "read_settings_submissions",
    "table_path",
]
