"""Keeping the stored tables right and quick to read: appends, refreshes, compaction and repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.digests import row_digest
from ordertide.operators.curate import curate
from ordertide.operators.order_view import build_order_view
from ordertide.sinks.facts import append_table
from ordertide.sinks.versions import VersionedTable
from ordertide.sources.tables import is_missing_path, read_table
from ordertide.workspace import new_run_dir

FILE_BYTES = 128 * 1024 * 1024

#: Days and months as part names.
DAY, MONTH = "yyyy-MM-dd", "yyyy-MM"


def rows_checksum(df: DataFrame) -> list[Column]:
    """The number of rows and the sum of their hashes: equal for equal rows in any order."""
    hashes = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(20,0)")
    return [F.count("*").alias("rows"), F.sum(hashes).alias("hashes")]


# Appending


class AppendOnlyTable:
    """A warehouse table of load days that takes new rows but never changes or deletes stored ones."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)
        except Exception as error:
            if is_missing_path(error):
                return self.spark.createDataFrame([], self.schema)
            raise

    def append(self, rows: DataFrame) -> None:
        append_table(rows, self.path, partition_by=["load_date"])


def append_batch(table: AppendOnlyTable, batch: DataFrame, load_date: str) -> int:
    """Append the rows of one load day that the table lacks, and return how many these were.

    The day's stored rows are taken off the batch one for one.  So a batch
    that was stored before adds nothing, one whose append broke off is
    completed, and rows that are equal within a batch all stay.
    """
    stored = table.read().where(F.col("load_date") == F.lit(load_date).cast("date"))
    path = f"{new_run_dir(table.spark, 'append')}/missing"
    # The difference is written first, as the append changes what it is computed from.
    batch.exceptAll(stored).write.parquet(path)
    missing = table.spark.read.schema(table.schema).parquet(path)
    count = missing.count()
    if count:
        table.append(missing)
    return count


def append_fact_to_warehouse(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Curate staging and append it to the warehouse table, one batch for each load day; returns the table."""
    root = work_dir or new_run_dir(spark, "warehouse")
    day = F.to_date("timestamp").alias("load_date")
    fact = curate(read_table(spark, data_dir, "order_staging")).select(day, "*")
    # Curated once, in one folder for each day, so that a batch reads only its own rows.
    batches = f"{new_run_dir(spark, 'batches')}/fact"
    fact.write.partitionBy("load_date").parquet(batches)
    curated = spark.read.schema(fact.schema).parquet(batches).select(*fact.columns)
    table = AppendOnlyTable(spark, f"{root}/order_fact", fact.schema)
    for row in curated.select("load_date").distinct().orderBy("load_date").collect():
        append_batch(table, curated.where(F.col("load_date") == F.lit(row.load_date)), str(row.load_date))
    return table.read()


# Refreshing the order view

ORDER_VIEW_KEY = ["order_id", "payment_sequential"]


def view_month() -> Column:
    """The part of the stored order view that holds an order: its month of purchase."""
    return F.date_format("order_purchase_timestamp", MONTH)


def store_order_view(table: VersionedTable, view: DataFrame) -> None:
    """Store a whole order view as the newest version."""
    table.commit(table.write_parts(view, view_month()))


def order_view_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Rows that differ: the key, ``change`` (insert, update or delete), and the old and new month.

    Only keys, months and digests of rows take part in the comparison.
    """

    def digests(view: DataFrame, side: str) -> DataFrame:
        return view.select(*ORDER_VIEW_KEY, row_digest(view.columns).alias(f"{side}_digest"), view_month().alias(f"{side}_month"))

    both = digests(stored, "old").join(digests(current, "new"), ORDER_VIEW_KEY, "full")
    change = F.when(F.col("old_digest").isNull(), "insert").when(F.col("new_digest").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old_digest").eqNullSafe(F.col("new_digest"))).select(*ORDER_VIEW_KEY, change.alias("change"), "old_month", "new_month")


def refresh_order_view(table: VersionedTable, headers: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Bring a stored order view up to date, and return the key and ``change`` of every row that differed.

    Months without a change keep their files.  The others are built anew from
    the orders bought in them, and replace the old ones in one step.
    """
    spark = table.spark
    path = f"{new_run_dir(spark, 'view-changes')}/changes"
    order_view_changes(table.read(), build_order_view(headers, lines, payments)).write.parquet(path)
    changes = spark.read.parquet(path)
    months = changes.select(F.explode(F.array_compact(F.array("old_month", "new_month"))).alias("month")).distinct()
    changed = {row.month for row in months.collect()}
    if changed:
        bought = headers.where(view_month().isin(sorted(changed)))
        table.replace(changed, table.write_parts(build_order_view(bought, lines, payments), view_month()))
    return changes.select(*ORDER_VIEW_KEY, "change")


# Compaction


def files_by_day(table: VersionedTable) -> DataFrame:
    """For every load day of a stored fact, its number of files and their bytes."""
    rows = table.read_parts(table.parts()).select(F.to_date("timestamp").alias("load_date"), "_metadata.file_path", "_metadata.file_size")
    files = rows.groupBy("load_date", "file_path").agg(F.max("file_size").alias("bytes"))
    return files.groupBy("load_date").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def merge_small_files(table: VersionedTable, file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrite the load days of a stored fact that runs have left in pieces; returns these days.

    A day of up to ``file_bytes`` becomes one file, a larger one several of
    about that size.  The new files take the place of the old ones only if
    they hold the same rows, equal ones as often as before.
    """
    parts = table.parts()
    days = sorted({part.name for part in parts if not part.merged})
    if not days:
        return []
    old = [part for part in parts if part.name in days]
    before = table.read_parts(old)
    sizes = files_by_day(table).select("load_date", F.ceil(F.col("bytes") / file_bytes).alias("chunks"))
    rows = before.select(*table.schema.names).withColumn("load_date", F.to_date("timestamp")).join(sizes, "load_date")
    chunk = F.pmod(F.xxhash64(*table.schema.names), F.greatest("chunks", F.lit(1)))
    merged = table.write_parts(rows, F.date_format("load_date", DAY), chunk)

    def checksums(df: DataFrame) -> list:
        df = df.select(*table.schema.names)
        return sorted(map(tuple, df.groupBy(F.to_date("timestamp").alias("day")).agg(*rows_checksum(df)).collect()))

    if checksums(before) != checksums(table.read_parts(merged)):
        raise RuntimeError("The merged files don't hold the rows of the old ones; the table stays as it was")
    table.replace(set(days), merged)
    return days


def compact_fact_storage(table: VersionedTable) -> DataFrame:
    """Merge the small files of a stored fact; per load day its rows, payments, and files before and after."""
    spark = table.spark
    path = f"{new_run_dir(spark, 'compaction')}/before"
    files_by_day(table).write.parquet(path)
    merge_small_files(table)
    total = F.sum(F.col("payment_value").cast("decimal(30,2)")).cast("double").alias("payment_total")
    facts = table.read().groupBy(F.to_date("timestamp").alias("load_date")).agg(F.count("*").alias("fact_rows"), total)
    before = spark.read.parquet(path).select("load_date", F.col("files").alias("files_before"))
    after = files_by_day(table).select("load_date", F.col("files").alias("files_after"))
    return facts.join(before, "load_date").join(after, "load_date")


# Repair


def compare_with_fact(due: DataFrame, sinks: dict[str, VersionedTable]) -> DataFrame:
    """Per sink and load day: ``due_rows``, and the rows ``missing`` from the sink or in ``surplus`` there.

    Equal rows are counted, so each must stand as often as in ``due``.  One
    shuffle of row digests serves all sinks.
    """
    columns = due.columns

    def counted(rows: DataFrame, source: str) -> DataFrame:
        return rows.select(F.to_date("timestamp").alias("load_date"), row_digest(columns).alias("digest"), F.lit(source).alias("source"))

    rows = counted(due, "")
    for name, sink in sinks.items():
        rows = rows.unionByName(counted(sink.read(), name))
    copies = rows.groupBy("load_date", "digest").agg(
        F.count_if(F.col("source") == "").alias("due"), *[F.count_if(F.col("source") == name).alias(f"in_{name}") for name in sinks]
    )
    found = F.explode(F.array(*[F.struct(F.lit(name).alias("sink"), F.col(f"in_{name}").alias("stored")) for name in sinks]))
    return (
        copies.select("load_date", "due", found.alias("s"))
        .groupBy("s.sink", "load_date")
        .agg(
            F.sum("due").alias("due_rows"),
            F.sum(F.greatest(F.col("due") - F.col("s.stored"), F.lit(0))).alias("missing"),
            F.sum(F.greatest(F.col("s.stored") - F.col("due"), F.lit(0))).alias("surplus"),
        )
        .where("due_rows + surplus > 0")
    )


def reconcile_fact_sinks(due: DataFrame, sinks: dict[str, VersionedTable]) -> DataFrame:
    """Make every sink hold each row of ``due`` exactly as often; returns what was missing or in surplus.

    Only load days that differ are written anew, and each sink takes all of
    them in one step.  A run that fails leaves a sink as it was or repaired,
    so it can be repeated.
    """
    spark = next(iter(sinks.values())).spark
    root = new_run_dir(spark, "reconcile")
    due.withColumn("load_date", F.to_date("timestamp")).write.partitionBy("load_date").parquet(f"{root}/due")
    fact = spark.read.schema(T.StructType([*due.schema.fields, T.StructField("load_date", T.DateType())])).parquet(f"{root}/due")
    compare_with_fact(fact.select(*due.columns), sinks).write.parquet(f"{root}/before")
    before = spark.read.parquet(f"{root}/before")
    wrong = before.where("missing + surplus > 0").select("sink", "load_date").collect()
    for name, sink in sinks.items():
        days = [row.load_date for row in wrong if row.sink == name]
        if days:
            sink.replace({str(day) for day in days}, sink.write_parts(fact.where(F.col("load_date").isin(days)), F.date_format("load_date", DAY)))
    if wrong and not compare_with_fact(fact.select(*due.columns), sinks).where("missing + surplus > 0").isEmpty():
        raise RuntimeError("A sink still differs from the fact after its repair")
    return before
