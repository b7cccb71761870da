"""Command line: ``python -m pulsewatch QUERY TABLES_DIR [--out PATH] [--show N]``.

Runs one query over the tables in TABLES_DIR (``<dir>/<table>.parquet``)
and writes the result as Parquet to PATH, or shows the first N rows.
"""

from __future__ import annotations

import argparse

from pulsewatch.catalog import names, query
from pulsewatch.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pulsewatch", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = query(args.query)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
