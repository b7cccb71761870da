import glob
import os

import duckdb
import pytest

from pulsewatch.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        app_name="pulsewatch-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_rows(base_dir: str, sql: str):
    """Run reference SQL on DuckDB with every table of ``base_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{base_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(value):
    if isinstance(value, (list, tuple)) or hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_bag(rows):
    from collections import Counter

    return Counter(norm(tuple(r)) for r in rows)
