"""Parquet readers with explicit schemas.

Every reader names its schema instead of inferring it, so a file whose
columns drift fails loudly at read time and the scan reads only the columns
a plan asks for (Catalyst prunes the rest and pushes filters into the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsewatch import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, base_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_heartbeat_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw heartbeat topic dump: key/value bytes plus topic coordinates."""
    return _read(spark, base_dir, "heartbeat_records", schemas.HEARTBEAT_RECORDS)


def read_heartbeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed heartbeat archive."""
    return _read(spark, base_dir, "heartbeats", schemas.HEARTBEATS)


def read_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active per-application liveness settings."""
    return _read(spark, base_dir, "liveness_settings", schemas.SETTINGS)


def read_settings_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submitted settings profiles, one row per list entry."""
    return _read(spark, base_dir, "settings_submissions", schemas.SETTINGS_SUBMISSIONS)


def read_report_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw dump of the dead-instance report topics."""
    return _read(spark, base_dir, "report_records", schemas.REPORT_RECORDS)
