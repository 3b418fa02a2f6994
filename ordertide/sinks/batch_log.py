"""A log of incremental batches: intended bounds first, commits last.

Before a batch writes anything, its id and ``(after, until]`` bounds are
recorded as an intent.  After every sink holds the batch, a commit record
with the new cursor is appended.  A retry after a failure finds the pending
intent and takes exactly the same rows again.  Each record is one small JSON
file, so appends from separate runs never touch each other's files.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("after", T.TimestampNTZType()),
        T.StructField("until", T.TimestampNTZType()),
        T.StructField("cursor", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Batch:
    batch_id: int
    after: datetime
    until: datetime
    cursor: datetime | None = None
    rows: int | None = None


class BatchLog:
    """Intents and commits under ``path``; only the latest of each is ever read back."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._latest: dict[str, Batch | None] = {}

    def _frame(self, kind: str):
        try:
            return self.spark.read.schema(_SCHEMA).json(f"{self.path}/{kind}")
        except Exception as exc:  # an absent log has no records yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    @staticmethod
    def _batch(row) -> Batch | None:
        return None if row is None else Batch(row.batch_id, row.after, row.until, row.cursor, row.rows)

    def _latest_of(self, kind: str, above: int | None = None) -> Batch | None:
        """The record with the greatest batch id (a top-1 query, not a read of the whole log)."""
        df = self._frame(kind)
        if df is None:
            return None
        if above is not None:
            df = df.where(F.col("batch_id") > above)
        return self._batch(df.orderBy(F.col("batch_id").desc()).limit(1).first())

    def _append(self, kind: str, batches: list[Batch]) -> None:
        now = datetime.now()
        data = [(b.batch_id, b.after, b.until, b.cursor, b.rows, now) for b in batches]
        self.spark.createDataFrame(data, _SCHEMA).coalesce(1).write.mode("append").json(f"{self.path}/{kind}")
        newest = max(batches, key=lambda b: b.batch_id)
        known = self._latest.get(kind)
        if kind in self._latest and (known is None or newest.batch_id > known.batch_id):
            self._latest[kind] = newest

    def commits(self) -> list[Batch]:
        """Every commit record, oldest first (for audits; runs only need the latest)."""
        df = self._frame("commits")
        return [] if df is None else [self._batch(r) for r in df.orderBy("batch_id").collect()]

    def last_commit(self) -> Batch | None:
        if "commits" not in self._latest:
            self._latest["commits"] = self._latest_of("commits")
        return self._latest["commits"]

    def pending(self) -> Batch | None:
        """The intent newer than the last commit, if a batch failed before committing."""
        last = self.last_commit()
        done = -1 if last is None else last.batch_id
        if "intents" not in self._latest:
            self._latest["intents"] = self._latest_of("intents")
        intent = self._latest["intents"]
        return intent if intent is not None and intent.batch_id > done else None

    def record_intent(self, batch: Batch) -> None:
        self._append("intents", [batch])

    def commit_frame(self, df) -> None:
        """Append commit records computed by Spark (columns batch_id, after, until, cursor, rows), each batch once."""
        committed = self._frame("commits")
        if committed is not None:
            df = df.join(committed.select("batch_id").distinct(), "batch_id", "left_anti")
        out = df.select(
            *[df[f.name].cast(f.dataType).alias(f.name) for f in _SCHEMA.fields if f.name != "recorded_at"]
        ).withColumn("recorded_at", F.localtimestamp())
        out.write.mode("append").json(f"{self.path}/commits")
        self._latest.pop("commits", None)

    def commit(self, batches: Batch | list[Batch]) -> None:
        self._append("commits", batches if isinstance(batches, list) else [batches])
