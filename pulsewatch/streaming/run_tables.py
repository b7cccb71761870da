"""Tables that grow run by run, each run visible as a whole or not at all.

Every attempt at a run writes to folders of its own (``<table>/attempt=<id>``).
One row in ``commits`` then names the attempt, the run's number and the last
offset taken from every topic partition so far.  What a failed attempt left
behind is never read, and a run that committed is never written again: its
records lie behind the committed offsets, so a repeat finds nothing to do.

``merge`` rewrites all committed runs as one, for tables of many small runs.
Folders that it replaces are no longer read; ``replaced_attempts`` lists them,
to be removed once no reader is at work on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewatch.session import path_exists

PLACE = ["topic", "partition"]
COMMITS = "run long, attempt string, merged boolean, committed_at timestamp, offsets array<struct<topic:string,partition:int,last_offset:long>>"


class RunTables:
    """The committed runs under ``root``; ``schemas`` names the tables and their columns.

    Tables named in ``state`` are written whole by every run, and only the last run's part counts.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType | str], state: tuple[str, ...] = ()):
        self.state = state
        self.spark, self.root = spark, root.rstrip("/")
        self.schemas = {
            name: T.StructType.fromDDL(schema) if isinstance(schema, str) else schema for name, schema in schemas.items()
        }
        newest = self.commits().orderBy(F.desc("run")).first()
        self.last_run: int = newest["run"] if newest else -1
        self.last_attempt: str | None = newest["attempt"] if newest else None
        self._offsets = [tuple(o) for o in newest["offsets"]] if newest else []

    def commits(self) -> DataFrame:
        """One row for each committed run, and one for each merge."""
        path = f"{self.root}/commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMITS)
        return self.spark.read.schema(COMMITS).parquet(path)

    # -- writing ---------------------------------------------------------
    def new_attempt(self) -> str:
        return f"a{uuid.uuid4().hex}"

    def write(self, rows: DataFrame, table: str, attempt: str) -> DataFrame:
        """Write ``rows`` as the attempt's part of ``table``, and read it back."""
        columns = self.schemas[table].fieldNames()
        rows.select(*columns).write.parquet(f"{self.root}/{table}/attempt={attempt}")
        return self.part(table, attempt)

    def commit(self, attempt: str, offsets: DataFrame | None = None) -> int:
        """Make the attempt's tables visible as the next run; ``offsets`` has topic, partition and last_offset."""
        run = self.last_run + 1
        taken = {(topic, partition): last for topic, partition, last in self._offsets}
        if offsets is not None:
            # One row for each topic partition.
            taken |= {(r["topic"], r["partition"]): r["last_offset"] for r in offsets.collect()}
        self._write_commit(run, attempt, False, [(*place, last) for place, last in taken.items()])
        return run

    def _write_commit(self, run: int, attempt: str, merged: bool, offsets: list[tuple]) -> None:
        row = self.spark.createDataFrame([(run, attempt, merged, None, offsets)], COMMITS)
        # One file, which appears at once.
        row.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        self.last_run, self.last_attempt, self._offsets = run, attempt, offsets

    def unseen(self, records: DataFrame) -> DataFrame:
        """Records behind the last offset taken from their topic partition.

        Offsets only rise within a partition, so this drops exactly what was
        delivered again, however late, and keeps every record that is new.
        """
        if not self._offsets:
            return records
        taken = self.spark.createDataFrame(self._offsets, "topic string, partition int, _taken long")
        fresh = F.col("_taken").isNull() | (F.col("offset") > F.col("_taken"))
        return records.join(F.broadcast(taken), PLACE, "left").where(fresh).select(records.columns)

    # -- reading ---------------------------------------------------------
    def part(self, table: str, attempt: str | None) -> DataFrame:
        """What one attempt wrote to ``table``; nothing for None."""
        schema = self.schemas[table]
        if attempt is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/attempt={attempt}")

    def read(self, table: str) -> DataFrame:
        """All committed rows of ``table``, with the ``run`` that wrote them (the merge, for merged runs)."""
        schema = T.StructType([*self.schemas[table].fields, T.StructField("run", T.LongType())])
        path = f"{self.root}/{table}"
        if self.last_attempt is None or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(T.StructType([*self.schemas[table].fields, T.StructField("attempt", T.StringType())]))
        return rows.parquet(path).join(self._valid().select("attempt", "run"), "attempt").select(schema.fieldNames())

    def _valid(self) -> DataFrame:
        """Commits from the last merge on; a merge holds all that came before it."""
        commits = self.commits()
        merged = commits.where("merged").agg(F.max("run")).first()[0]
        return commits if merged is None else commits.where(F.col("run") >= merged)

    def merge(self) -> None:
        """Rewrite all committed runs as one."""
        if self.last_attempt is None or self.commits().count() < 2:
            return
        attempt = self.new_attempt()
        for table in self.schemas:
            rows = self.part(table, self.last_attempt) if table in self.state else self.read(table)
            self.write(rows, table, attempt)
        self._write_commit(self.last_run + 1, attempt, True, self._offsets)

    def replaced_attempts(self) -> DataFrame:
        """Attempts whose folders a merge has replaced."""
        return self.commits().join(self._valid().select("attempt"), "attempt", "left_anti").select("run", "attempt")
