"""Divide a table into contiguous shards of nearly equal size.

Rows are put in order once and written with the running size within their
partition.  The totals of the partitions, one row each, give the size before
every partition, and so the size before every row of the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.tables import free_name, materialise

SHARDS = 8


def assign_shards(rows: DataFrame, size_column: str, order_columns: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row, and keep all its columns.

    Rows sorted by ``order_columns`` are cut where the sum of
    ``size_column`` passes each ``1 / shards`` of the total, so shards follow
    each other and differ from an equal share by less than one row at either
    end.  ``slot`` counts the rows of a shard from 0 without gaps.  A null or
    negative size counts as 0; if all sizes are 0, all rows are in shard 0.
    Null keys come first, ties and repeated rows stand in any order, and an
    empty table gives no rows.  Existing columns ``shard`` and ``slot`` are
    replaced.
    """
    rows = rows.drop("shard", "slot")
    part, number, before, base = (free_name(rows, name) for name in ("_part", "_number", "_before", "_base"))
    size = T.StructField(before, T.LongType())
    schema = T.StructType([*rows.schema.fields, T.StructField(part, T.IntegerType()), T.StructField(number, T.LongType()), size])

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, count, total = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = np.maximum(batch.column(size_column).cast(pa.int64()).fill_null(0).to_numpy(), 0)
            sums = total + np.cumsum(sizes)
            added = [np.full(len(sizes), at, np.int32), count + np.arange(len(sizes)), sums - sizes]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, added)], [*batch.schema.names, part, number, before])
            count, total = count + len(sizes), int(sums[-1]) if len(sums) else total

    # The hash spreads rows with equal keys, so a key that a third of the rows share isn't one partition.
    keys = [*order_columns, F.xxhash64(*rows.columns)]
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialise(rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys).mapInArrow(running, schema), "ordered-rows")

    own = F.greatest(F.coalesce(F.col(size_column).cast("long"), F.lit(0)), F.lit(0))
    totals = ordered.groupBy(part).agg(F.count("*").alias("rows"), F.max(F.col(before) + own).alias("size"))
    # These windows see one row for each partition.
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        part,
        F.struct(
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows"),
            F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("size"),
            F.greatest(F.ceil(F.sum("size").over(Window.partitionBy()) / shards), F.lit(1)).alias("target"),
        ).alias(base),
    )
    row, shard = F.col(f"{base}.rows") + F.col(number), F.least(F.expr(f"({base}.size + `{before}`) div {base}.target"), F.lit(shards - 1))
    placed = ordered.join(bases, part)
    cut = placed.select(*[F.col(f"`{c}`") for c in rows.columns], shard.cast("int").alias("shard"), row.alias(number))
    firsts = cut.groupBy("shard").agg(F.min(number).alias(before))
    return cut.join(firsts, "shard").select(
        *[F.col(f"`{c}`") for c in rows.columns], "shard", (F.col(number) - F.col(before)).alias("slot")
    )
