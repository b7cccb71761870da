"""Per-application settings: validation and attachment to heartbeats.

Settings are one row per configured application: ``window_seconds`` (> 0),
``grace_seconds`` (>= 0) and ``sink_topic``.  They are small and fixed, so
they are broadcast to every task - but only after a row count proves they
are small; a larger table falls back to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest settings table that is broadcast; beyond it the join shuffles.
MAX_BROADCAST_ROWS = 100_000


class SettingsError(ValueError):
    """Raised when settings would make the job start in an undefined state."""


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Meant for small source tables (settings, scenario lists).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def settings_problems(settings: DataFrame, key_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per problem found in a settings table: ``(*key_cols, application_name, problem)``."""
    keys = list(key_cols)
    per_row = settings.select(
        *keys,
        "application_name",
        F.filter(F.array(
            F.when(F.col("application_name").isNull(), F.lit("null_name")),
            F.when(F.col("window_seconds").isNull() | (F.col("window_seconds") <= 0), F.lit("bad_window")),
            F.when(F.col("grace_seconds") < 0, F.lit("bad_grace")),
            F.when(F.col("sink_topic").isNull(), F.lit("null_sink")),
        ), lambda p: p.isNotNull()).alias("problems"),
    ).select(*keys, "application_name", F.explode("problems").alias("problem"))
    dupes = (
        settings.where(F.col("application_name").isNotNull())
        .groupBy(*keys, "application_name").count()
        .where(F.col("count") > 1)
        .select(*keys, "application_name", F.lit("duplicate_application").alias("problem"))
    )
    return per_row.unionByName(dupes)


def validate_settings(settings: DataFrame) -> DataFrame:
    """Return ``settings`` unchanged, or raise ``SettingsError`` with the number of problems and the first 50.

    Refused: duplicate application names, window <= 0 or null, grace < 0,
    null names or sinks.  A null grace means "omitted" and reads as 0.
    """
    settings = settings.withColumn("grace_seconds", F.coalesce("grace_seconds", F.lit(0).cast("bigint")))
    problems = settings_problems(settings)
    found = problems.limit(50).collect()
    if found:
        listed = ", ".join(f"{r['application_name']!r}: {r['problem']}" for r in found)
        raise SettingsError(f"refusing to start with {problems.count()} invalid settings: {listed}")
    return settings


def attach_settings(heartbeats: DataFrame, settings: DataFrame) -> DataFrame:
    """Heartbeats of configured applications with their window, grace and sink.

    The match is exact: names that differ in case, spaces or code points are
    other applications, and unconfigured applications drop out.
    """
    return heartbeats.join(
        bounded_broadcast(settings.select("application_name", "window_seconds", "grace_seconds", "sink_topic")),
        "application_name",
        "inner",
    )
