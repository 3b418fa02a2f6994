"""Stored tables whose parts are replaced all at once.

A table is a folder of Parquet data and a log of versions.  Each version is
one record that names the data folder of every part (a load day, a month).
New data goes to folders that no version names yet; one more record then
puts them in place.  Readers see the newest version, so a run that fails
before its record leaves the table as it was, and repeating it is safe.
Parts that a version doesn't change keep their files.

One writer at a time is assumed.  Data of older versions is kept.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.sources.tables import is_missing_path

_LOG_SCHEMA = "version long, parts array<struct<name:string,path:string,merged:boolean>>"


@dataclass(frozen=True)
class Part:
    """Data of one part of a table: its name, its folder, and whether the part was written as a whole."""

    name: str
    path: str
    merged: bool = True


class VersionedTable:
    """The table under ``path``, with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _newest(self) -> T.Row | None:
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).json(f"{self.path}/versions")
        except Exception as error:
            if is_missing_path(error):
                return None
            raise
        return log.orderBy(F.desc("version")).limit(1).first()

    def parts(self) -> list[Part]:
        """The parts of the newest version; a part may have several entries."""
        newest = self._newest()
        return [] if newest is None else [Part(*part) for part in newest.parts]

    def read_parts(self, parts: list[Part]) -> DataFrame:
        """The rows of these parts, with the file that holds each as ``_metadata``."""
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        files = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return files.parquet(*[part.path for part in parts])

    def read(self) -> DataFrame:
        return self.read_parts(self.parts()).select(*self.schema.names)

    def write_parts(self, rows: DataFrame, name: Column, chunk: Column | None = None, merged: bool = True) -> list[Part]:
        """Write rows as new parts that no version has yet.

        ``name`` gives each row's part: text of letters, digits and hyphens.
        Rows of one part and ``chunk`` share a file.
        """
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        placed = rows.select(*self.schema.names, name.alias("_part"), (F.lit(0) if chunk is None else chunk).alias("_chunk"))
        placed.repartition("_part", "_chunk").write.partitionBy("_part", "_chunk").parquet(folder)
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("_part", T.StringType())])).parquet(folder)
        return [Part(r._part, f"{folder}/_part={r._part}", merged) for r in stored.select("_part").distinct().orderBy("_part").collect()]

    def commit(self, parts: list[Part]) -> None:
        """Make ``parts`` the table's newest version."""
        newest = self._newest()
        record = (0 if newest is None else newest.version + 1, [(p.name, p.path, p.merged) for p in parts])
        self.spark.createDataFrame([record], _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.path}/versions")

    def replace(self, names: set[str], parts: list[Part]) -> None:
        """A new version in which ``parts`` take the place of the parts called ``names``."""
        self.commit([part for part in self.parts() if part.name not in names] + parts)
