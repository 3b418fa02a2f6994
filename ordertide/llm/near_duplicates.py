"""Group documents whose word shingles are nearly the same.

ProbMinHash signatures compare documents by their shingles and by how often
each occurs.  Every occurrence count is the rate of a Poisson process; each
arrival falls on one register, which keeps the earliest.  Two documents agree
on a register with the probability that is their probability Jaccard
similarity.  Documents that agree on a whole band of registers share a bucket.
Within a bucket, each document is first compared with two others, which joins
most of every group.  Then all documents of different groups are compared.
Similarities are computed from the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.screens import frequent_cells, passes
from ordertide.llm.tables import free_name, materialise
from ordertide.llm.words import Words, hash_words, mix, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 28
BAND_REGISTERS = 5
#: Shingles that the rows of one part of a large bucket hold together, about, and the most rows of a part.
PART_BYTES = 1 << 22
PART_ROWS = 64

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as (text, hash, occurrences); a text of fewer words is one shingle."""
    count = np.diff(words.first)
    made = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), made)
    at = np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made) + np.repeat(words.first[:-1], made)
    end = words.first[text + 1]
    total = np.zeros(len(text), np.uint64)
    for k in range(size):
        word = words.hashes[np.minimum(at + k, len(words.hashes) - 1)] if len(at) else total
        total = (total + np.where(at + k < end, word, np.uint64(0))) * _GOLDEN
    hashes = mix(total) >> np.uint64(32)
    order = np.argsort((text.astype(np.uint64) << np.uint64(32)) | hashes, kind="stable")
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(hashes) != 0)])) if len(text) else order
    return text[new], hashes[new], np.diff(np.append(new, len(text)))


def signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures, one row of ``registers`` for each text.

    A shingle's arrivals come in turn; it drops out once its next one is later
    than everything that the text's registers hold.
    """
    earliest = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, np.uint64)
    time, turn = np.zeros(len(text)), 0
    while len(text):
        turn += 1
        random = mix(hashes * _GOLDEN + np.uint64(turn))
        time = time - np.log(((random >> np.uint64(12)).astype(float) + 0.5) * 2.0**-52) / weights
        slot = text * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        holder[slot[won]] = hashes[won]
        latest = earliest.reshape(texts, registers).max(1)
        going = time < latest[text]
        text, hashes, weights, time = text[going], hashes[going], weights[going], time[going]
    return holder.reshape(texts, registers)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact similarity of two sorted multisets: the chance that both put the same shingle first."""
    if len(a) == len(b) and np.array_equal(a, b):
        return 1.0
    keys, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(where[: len(a)], minlength=len(keys)).astype(float)
    y = np.bincount(where[len(a) :], minlength=len(keys)).astype(float)
    # Sorted by x / y, the larger of x_j / x_i and y_j / y_i is the second before i and the first from i on.
    order = np.argsort(np.divide(x, y, out=np.full(len(x), np.inf), where=y > 0), kind="stable")
    x, y = x[order], y[order]
    both = (x > 0) & (y > 0)
    later, before = x.sum() - np.cumsum(x) + x, np.cumsum(y) - y
    return float((1 / (later[both] / x[both] + before[both] / y[both])).sum())


def word_keys(words: Words, seed: int) -> np.ndarray:
    """A 64-bit key of the words of each text and their order."""
    place = (np.arange(len(words.hashes)) - words.first[words.text_of_word()]).astype(np.uint64)
    placed = mix(words.hashes ^ mix(place + np.uint64(seed << 40)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed, dtype=np.uint64)])
    return (sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64)


def _sketch(docs: DataFrame, text_column: str) -> DataFrame:
    """For each row: a 128-bit key of its words, one key for each band, and the number of its shingles."""
    kept = [f for f in docs.schema.fields if f.name != text_column]
    added = "key1 long, key2 long, bands array<long>, shingles long"
    schema = T.StructType([*kept, *T.StructType.fromDDL(added).fields])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                words = hash_words(part.column(text_column), "spaced")
                text, hashes, counts = shingles(words)
                n = part.num_rows
                held = signatures(text, hashes, counts.astype(float), n, BANDS * BAND_REGISTERS)
                keys = np.zeros((n, BANDS), np.uint64)
                for k in range(BAND_REGISTERS):
                    keys = mix(keys + _GOLDEN + held[:, k::BAND_REGISTERS])
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
                ids = [word_keys(words, seed) for seed in (1, 2)]
                total = np.bincount(text, counts, minlength=n).astype(np.int64)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS), pa.int32()), pa.array(keys.view(np.int64).ravel()))
                columns = [part.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, ids), bands, pa.array(total)], schema.names)

    return docs.mapInArrow(sketch, schema)


def _add_shingles(texts: DataFrame, docs: DataFrame, text_column: str) -> DataFrame:
    """``texts``, which have different words each, with the shingles of those words in place of their keys.

    They are made from ``docs`` once more, as storing those of all documents
    would take more room than the documents.
    """
    wanted = frequent_cells(texts.select("key1"), lambda batches: (_cells(batch.column(0)) for batch in batches), 1)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in batches:
            for part in slices(batch, text_column):
                words = hash_words(part.column(text_column), "spaced")
                ids = [word_keys(words, seed) for seed in (1, 2)]
                found = {}
                for at in np.flatnonzero(passes(wanted.value, _cells(pa.array(ids[0])))).tolist():
                    found.setdefault((int(ids[0][at]), int(ids[1][at])), at)
                # Copies within a task are made once.
                at = pa.array([at for key, at in found.items() if key not in done], pa.int64())
                done.update(found)
                text, hashes, counts = shingles(hash_words(part.column(text_column).take(at), "spaced"))
                full = np.repeat(hashes, counts).astype("<u4")
                ends = np.cumsum(np.bincount(text, counts, minlength=len(at))).astype(np.int64)
                blobs = [full[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=False)]
                yield pa.RecordBatch.from_arrays([*(pa.array(x).take(at) for x in ids), pa.array(blobs, pa.binary())], ["key1", "key2", "shingles"])

    made = docs.select(F.col(f"`{text_column}`")).mapInArrow(make, "key1 long, key2 long, shingles binary")
    return texts.join(made.dropDuplicates(["key1", "key2"]), ["key1", "key2"]).drop("key1", "key2")


def _verify(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The groups (a, b) of those pairs of rows (x, y) whose exact similarity is high enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.frombuffer(x, "<u4") for x in batch.column(c).to_pylist()] for c in ("of_x", "of_y")]
            good = [probability_jaccard(x, y) >= similarity for x, y in zip(*sets, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    of_x = texts.select(F.col("row").alias("x"), F.col("shingles").alias("of_x"))
    of_y = texts.select(F.col("row").alias("y"), F.col("shingles").alias("of_y"))
    return pairs.join(of_x, "x").join(of_y, "y").mapInArrow(verify, "a long, b long").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every row has one link at most to a smaller row, which itself has none."""
    ends = links.select(F.col("a").alias("row"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    rows = ends.groupBy("row").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return rows.where("up > 1 or up = 1 and least = 0").agg(F.count("*")).first()[0] == 0


def connected(links: DataFrame, job: str = "components") -> DataFrame:
    """The smallest row that each linked row reaches, as (row, root); links are (a, b) with a > b.

    Each step hands a row's smallest neighbour to its other neighbours, first
    to larger ones and then to smaller ones, until every row has one link, to
    its root.  A row with very many links is only ever aggregated and joined.
    """
    links = materialise(links.distinct(), job)
    while not _are_stars(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = materialise(small.where("a != b").distinct(), job)
    return links.select(F.col("a").alias("row"), F.col("b").alias("root"))


def _regroup(members: DataFrame, merged: DataFrame) -> DataFrame:
    """``members`` with the root that ``merged`` gives to their present root, if any."""
    merged = merged.select(F.col("row").alias("root"), F.col("root").alias("_new"))
    return members.join(merged, "root", "left").withColumn("root", F.coalesce("_new", "root")).drop("_new")


def _undecided(members: DataFrame, least: int) -> DataFrame:
    """The members of buckets of ``least`` rows or more in several groups; in others there is nothing left to link."""
    buckets = members.groupBy("band", "key").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.count("*").alias("n"))
    return members.join(buckets.where((F.col("r") != F.col("s")) & (F.col("n") >= least)).select("band", "key"), ["band", "key"], "left_semi")


def _in_shared_buckets(texts: DataFrame) -> DataFrame:
    """A row for each text and band, without nearly all buckets that hold one text only."""
    keys = texts.select("bands")
    shared = frequent_cells(keys, lambda batches: (_cells(batch.column(0).flatten()) for batch in batches), 2)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("bands").flatten()
            at = np.flatnonzero(passes(shared.value, _cells(found)))
            rows = batch.column("row").take(pa.array(at // BANDS))
            columns = [rows, rows, batch.column("size").take(pa.array(at // BANDS)), pa.array((at % BANDS).astype(np.int32)), found.take(pa.array(at))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "root", "size", "band", "key"])

    return texts.mapInArrow(explode, "row long, root long, size long, band int, key long")


def _cells(keys: pa.Array) -> np.ndarray:
    return (mix(keys.to_numpy(zero_copy_only=False).view(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _only_rows(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts whose ``row`` is among ``rows``; most others are left out before the join shuffles texts."""
    wanted = frequent_cells(rows, lambda batches: (_cells(batch.column(0)) for batch in batches), 1)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(wanted.value, _cells(batch.column("row")))))

    return texts.mapInArrow(keep, texts.schema).join(rows, "row", "left_semi")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs of rows (x, y) of different groups (a, b) to verify: each member of a bucket with two others.

    The two are the first and the last in an order of the bucket's own, so the
    pairs grow with the members, and over the bands a row meets many others.
    In buckets of up to three rows these are all pairs.
    """
    order = F.xxhash64("band", "key").bitwiseAND(F.lit((1 << 62) - 1))
    placed = F.struct(F.col("row").bitwiseXOR(order).alias("place"), "row", "root")
    ends = members.groupBy("band", "key").agg(F.array(F.min(placed), F.max(placed)).alias("ends"))
    pairs = members.join(ends.select("band", "key", F.explode("ends").alias("end")), ["band", "key"]).where("root != end.root")
    x, y = F.struct("root", "row"), F.struct("end.root", "end.row")
    pairs = pairs.select(F.greatest(x, y).alias("x"), F.least(x, y).alias("y"))
    return pairs.select(F.col("x.row").alias("x"), F.col("y.row").alias("y"), F.col("x.root").alias("a"), F.col("y.root").alias("b")).distinct()


def _in_parts(members: DataFrame) -> DataFrame:
    """The members with the ``part`` of their bucket, the number of ``parts``, and how many of these (``mixed``) meet all parts.

    Rows of a large bucket's largest group have parts of their own, after the
    mixed ones.  They need not meet each other, so a large group costs no more
    than its size times the rows outside it.
    """
    groups = members.groupBy("band", "key", "root").agg(F.sum("size").alias("size"))
    buckets = groups.groupBy("band", "key").agg(F.sum("size").alias("total"), F.max(F.struct("size", "root")).alias("main"))
    small = F.col("total") <= PART_BYTES
    mixed = F.when(small, 1).otherwise(F.ceil((F.col("total") - F.col("main.size")) / PART_BYTES))
    own = F.when(small, 0).otherwise(F.ceil(F.col("main.size") / PART_BYTES))
    buckets = buckets.select("band", "key", F.col("main.root").alias("main"), mixed.alias("mixed"), own.alias("own"))
    in_main = (F.col("own") > 0) & (F.col("root") == F.col("main"))
    place = F.xxhash64("row")
    part = F.when(in_main, F.col("mixed") + F.pmod(place, F.greatest("own", F.lit(1)))).otherwise(F.pmod(place, "mixed"))
    parts = F.col("mixed") + F.col("own")
    return members.join(buckets, ["band", "key"]).select("band", "key", "row", "root", part.alias("part"), "mixed", parts.alias("parts"))


def _compare_all(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the groups of all rows that share a bucket and are similar enough.

    Every two parts of a bucket meet in a block of their own, so no task holds
    a large bucket.  Rows that share several buckets are compared in the first.
    """

    def compare(block: pa.Table) -> pa.Table:
        root, part = (block.column(c).to_numpy().copy() for c in ("root", "part"))
        band, low, high = (block.column(c)[0].as_py() for c in ("band", "low", "high"))
        bands = block.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        sets = [np.frombuffer(x, "<u4") for x in block.column("shingles").to_pylist()]
        links, others = [], np.flatnonzero(part == high)
        for x in np.flatnonzero(part == low):
            met = others[others > x] if low == high else others
            met = met[root[met] != root[x]]
            for y in met[(bands[met] == bands[x]).argmax(1) == band]:
                if root[x] != root[y] and probability_jaccard(sets[x], sets[y]) >= similarity:
                    links.append((max(root[x], root[y]), min(root[x], root[y])))
                    root[root == root[y]] = root[x]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    meets = F.sequence(F.lit(0), F.when(F.col("part") < F.col("mixed"), F.col("parts")).otherwise(F.col("mixed")) - 1)
    rows = _in_parts(members).join(texts, "row").withColumn("other", F.explode(meets))
    rows = rows.select("band", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "root", "bands", "shingles")
    return rows.groupBy("band", "key", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The columns of ``docs`` without the text, and the group of near duplicates of every row.

    Adds ``row`` (a number for each row), ``group_row`` (the smallest in the
    group, so exactly one row of each group has both alike), and ``key1`` and
    ``key2`` (equal for texts of the same words).  Documents belong together
    if links join them: linked documents have the same words, or a probability
    Jaccard similarity of ``similarity`` or more over shingles of five words,
    case kept and white space aside.  Documents of fewer words are one
    shingle.  Null texts and texts without words are each alone.  Repeated
    rows form a group; an empty table gives no rows.  ``docs`` is read twice.
    """
    texts = materialise(_sketch(docs, text_column).withColumn("row", F.monotonically_increasing_id()), "sketches")
    worded = texts.where("shingles > 0")
    firsts = materialise(worded.groupBy("key1", "key2").agg(F.min("row").alias("first")), "distinct-texts")
    size = F.greatest(F.col("shingles") * 4, F.lit(PART_BYTES // PART_ROWS))
    sized = worded.select("row", "bands", size.alias("size"))
    distinct = materialise(sized.join(firsts.select(F.col("first").alias("row")), "row", "left_semi"), "distinct-bands")
    members = materialise(_undecided(_in_shared_buckets(distinct), 2), "undecided")
    compared = materialise(_only_rows(texts.select("row", "key1", "key2", "bands"), members.select("row").distinct()), "compared-keys")
    compared = materialise(_add_shingles(compared, docs, text_column), "compared")

    roots = connected(_verify(_candidates(members), compared, similarity))
    members = materialise(_undecided(_regroup(members, roots), 4), "undecided")
    merged = connected(_compare_all(members, compared, similarity))
    # Rows that were no root's followers so far may be new to the groups.
    roots = materialise(_regroup(roots, merged).unionByName(merged.join(roots, "row", "left_anti")), "roots")

    rows = texts.drop("bands", "shingles").join(firsts, ["key1", "key2"], "left").withColumn("first", F.coalesce("first", "row"))
    roots = roots.select(F.col("row").alias("first"), "root")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    return rows.join(roots, "first", "left").select(*kept, "key1", "key2", "row", F.coalesce("root", "first").alias("group_row"))


def remove_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs`` as they are.

    Needs the columns ``doc_id`` and ``text``.  Of rows that repeat both, one stays.
    """
    keys = [free_name(docs, name) for name in ("_key1", "_key2")]
    schema = T.StructType([*docs.schema.fields, *(T.StructField(k, T.LongType()) for k in keys)])
    groups = group_near_duplicates(docs.select("doc_id", "text"), similarity=similarity)
    groups = materialise(groups.select(F.col("doc_id").alias("_id"), "key1", "key2", (F.col("row") == F.col("group_row")).alias("stays")), "groups")
    leaving = frequent_cells(groups.where("not stays").select("key1"), lambda batches: (_cells(batch.column(0)) for batch in batches), 1)

    def keyed(open_cases: bool) -> DataFrame:
        """The documents whose text, by its words, is that of one that leaves, or may be repeated without words; or all others."""

        def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    words = hash_words(part.column("text"), "spaced")
                    ids = [pa.array(word_keys(words, seed)) for seed in (1, 2)]
                    is_open = passes(leaving.value, _cells(ids[0])) | (np.diff(words.first) == 0)
                    yield pa.RecordBatch.from_arrays([*part.columns, *ids], schema.names).filter(pa.array(is_open == open_cases))

        return docs.mapInArrow(add_keys, schema)

    # Most texts stay for certain, and only the others are shuffled.
    staying = groups.where("stays").select("_id", "key1", "key2").distinct()
    rest = keyed(True)
    same = (F.col(keys[0]) == staying.key1) & (F.col(keys[1]) == staying.key2) & F.col("doc_id").eqNullSafe(staying["_id"])
    rest = rest.join(staying, same, "left_semi").dropDuplicates(["doc_id", *keys])
    return keyed(False).unionByName(rest).select(*[F.col(f"`{c}`") for c in docs.columns])
