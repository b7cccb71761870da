"""Queries over the heartbeat, settings and report tables.

Every public function ``name(spark, base_dir, ...)`` reads the tables it
needs from ``base_dir`` (``<base_dir>/<table>.parquet``) and returns a lazy
DataFrame; nothing is collected to the driver.
"""
