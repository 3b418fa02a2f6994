"""Phrases whose words stand together more often than their parts would suggest.

Frequent phrases are counted as one stream per order: sorted by their words
from the first on, every phrase follows the phrases that it begins with, and
sorted from the last word back, those that it ends with.  One pass over each
stream hands a phrase the counts of its parts and shows which phrases a longer
one covers.  Counting before that shuffles only phrases whose word pairs are
frequent, which a first pass over the texts finds out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.screens import frequent_cells, passes
from ordertide.llm.tables import materialise
from ordertide.llm.words import PHRASE_ENDS, hash_words, mix, slices, text_bytes

LEAST_COUNT = 10
#: A phrase is covered by a longer one with at least this share of its occurrences, in percent.
COVER_PERCENT = 50
TOP = 2000


class _Slice:
    """The words of some texts, with the places where a word and the next one may belong to one phrase."""

    def __init__(self, texts: pa.Array, languages: pa.Array) -> None:
        self.words = hash_words(texts, "phrases")
        data, _ = text_bytes(texts)
        ends = np.zeros(256, bool)
        ends[list(PHRASE_ENDS)] = True
        pieces = np.cumsum(ends[data])[self.words.starts] if len(data) else self.words.starts
        text = self.words.text_of_word()
        self.data = data
        self.followed = np.zeros(len(text), bool)
        self.followed[:-1] = (text[1:] == text[:-1]) & (pieces[1:] == pieces[:-1])
        codes = languages.dictionary_encode()
        self.languages = codes.dictionary
        self.language = codes.indices.to_numpy()[text]

    def pair_cells(self) -> np.ndarray:
        """A number for each word and the next one in their language; only right where it is followed."""
        tag = hash_words(self.languages, "phrases")
        own = np.add.reduceat(np.append(tag.hashes, np.uint64(0)), tag.first[:-1]) if len(self.languages) else tag.hashes
        own = np.where(np.diff(tag.first) > 0, own, np.uint64(0))
        return (mix(self.words.grams(2) + own[self.language]) >> np.uint64(32)).astype(np.uint32)

    def texts(self) -> pa.Array:
        """Every word as text, A-Z lower-cased."""
        lengths = self.words.ends - self.words.starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(offsets[-1]) + np.repeat(self.words.starts - offsets[:-1], lengths)
        held = self.data[at]
        held = np.where((held >= 0x41) & (held <= 0x5A), held + 0x20, held).astype(np.uint8)
        return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(held))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield _Slice(part.column("text"), part.column("lang"))


def _count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """Phrases of one to three words with ``least`` occurrences or more, by language; all words count for the empty phrase."""
    screen = frequent_cells(texts, lambda batches: (part.pair_cells()[part.followed] for part in _slices(batches)), least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = screen.value
        for part in _slices(batches):
            n = len(part.followed)
            if not n:
                continue
            words = part.texts()
            codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            _, at, code, counts = np.unique(part.language * np.int64(n) + codes, return_index=True, return_inverse=True, return_counts=True)
            totals = np.bincount(part.language, minlength=len(part.languages))
            yield _phrases(part.languages, pa.array([""] * len(totals), pa.large_string()), totals)
            yield _phrases(part.languages.take(pa.array(part.language[at])), words.take(pa.array(at)), counts)

            pair = part.followed & passes(frequent, part.pair_cells())
            begins = np.flatnonzero(pair)
            _, at, codes, counts = np.unique(code[begins] * n + code[begins + 1], return_index=True, return_inverse=True, return_counts=True)
            yield _phrases(*_joined(part, words, begins[at], 2), counts)

            code_of_pair = np.zeros(n, np.int64)
            code_of_pair[begins] = codes
            begins = begins[pair[begins + 1]]
            _, at, counts = np.unique(code_of_pair[begins] * n + code[begins + 2], return_index=True, return_counts=True)
            yield _phrases(*_joined(part, words, begins[at], 3), counts)

    counted = texts.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return materialise(counted.where(F.col("a") >= least), "phrases")


def _joined(part: _Slice, words: pa.Array, begins: np.ndarray, size: int) -> tuple[pa.Array, pa.Array]:
    """The language and the text of the phrases of ``size`` words that begin at these words."""
    texts = pc.binary_join_element_wise(*[words.take(pa.array(begins + k)) for k in range(size)], pa.scalar(" ", pa.large_string()))
    return part.languages.take(pa.array(part.language[begins])), texts


def _phrases(languages: pa.Array, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([languages, phrases.cast(pa.string()), pa.array(counts.astype(np.int64))], ["lang", "phrase", "a"])


def _with_parts(phrases: DataFrame, words: Column, side: str) -> DataFrame:
    """Add to every phrase the counts of those that are its first one or two ``words``, as ``{side}1`` and ``{side}2``.

    In the order of their words, a phrase's beginnings are the last phrases
    of one and of two words before it.  A task that starts between a phrase
    and its beginnings gets them from the tasks before it.
    """
    names = [f"{side}1", f"{side}2"]
    schema = T.StructType([*phrases.schema.fields, *T.StructType.fromDDL(f"part int, place long, {names[0]} long, {names[1]} long").fields])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, place, held = TaskContext.get().partitionId(), 0, [0, 0]
        for batch in batches:
            sizes, counts = (batch.column(c).to_numpy() for c in ("size", "a"))
            at, added = np.arange(len(sizes)), []
            for k in (0, 1):
                last = np.maximum.accumulate(np.where(sizes == k + 1, at, -1))
                added.append(np.where(last >= 0, counts[last], held[k]))
                held[k] = int(added[k][-1]) if len(at) else held[k]
            columns = [*batch.columns, pa.array(np.full(len(at), number, np.int32)), pa.array(place + at), *map(pa.array, added)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)
            place += len(at)

    n = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["lang", words]
    merged = materialise(phrases.repartitionByRange(n, *keys).sortWithinPartitions(*keys).mapInArrow(merge, schema), "phrase-stream")
    # This window sees one row for each task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = merged.groupBy("part").agg(*[F.max_by(c, "place").alias(c) for c in names])
    ends = ends.select("part", *[F.last(F.nullif(c, F.lit(0)), ignorenulls=True).over(before).alias(f"before{c}") for c in names])
    filled = {c: F.when(F.col(c) > 0, F.col(c)).otherwise(F.col(f"before{c}")) for c in names}
    return merged.join(ends, "part").withColumns(filled).select(*phrases.columns, *names)


def find_collocations(
    docs: DataFrame, least: int = LEAST_COUNT, cover_percent: int = COVER_PERCENT, top: int = TOP, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of two or three words in every language: lang, rank, phrase, a, l, r, n and score.

    Texts are cut at ``.,;:!?`` and line ends, and words at spaces and tabs;
    A-Z are lower-cased.  ``a`` counts a phrase, overlaps included, and ``n``
    all words of its language.  Cut into two parts that occur ``l`` and ``r``
    times, a phrase scores floor(1,000,000 * a * a / (l * r)); its worst cut
    counts, of equal ones the first.  Phrases need ``least`` occurrences, and
    are left out if a longer one holds them in ``cover_percent`` of theirs.
    Equal scores rank by ``a``, then by the phrase's bytes.  Null texts have
    no words, a null language is ``und``, repeated rows count each, and an
    empty table gives no rows.  ``least`` must be 1 or more.
    """
    texts = docs.select(F.col(f"`{text_column}`").alias("text"), F.coalesce(F.col(f"`{lang_column}`"), F.lit("und")).alias("lang"))
    counted = _count_phrases(texts, least)
    words = F.split("phrase", " ")
    phrases = counted.where("phrase != ''").select("lang", "phrase", "a", F.size(words).alias("size"))
    phrases = _with_parts(_with_parts(phrases, words, "l"), F.reverse(words), "r")

    # Longer phrases are never more frequent, so those of one word more are enough.
    longer = phrases.where("size = 3").select("lang", "a", F.slice(words, 1, 2).alias("first"), "l2", F.slice(words, 2, 2).alias("last"), "r2")
    held = F.explode(F.array(F.struct(F.col("first").alias("part"), F.col("l2").alias("n")), F.struct(F.col("last").alias("part"), F.col("r2").alias("n"))))
    covered = longer.select("lang", "a", held.alias("held")).where(F.col("a") * 100 >= F.col("held.n") * cover_percent)
    covered = covered.select("lang", F.array_join("held.part", " ").alias("phrase")).distinct()

    cut = "named_struct('score', (1000000BD * exact * exact) div (cast({l} as decimal(18, 0)) * cast({r} as decimal(18, 0))), 'k', {k}, 'l', {l}, 'r', {r})"
    two, three = cut.format(l="l1", r="r1", k=1), f"least({cut.format(l='l1', r='r2', k=1)}, {cut.format(l='l2', r='r1', k=2)})"
    scored = phrases.where("size > 1").join(covered, ["lang", "phrase"], "left_anti").withColumn("exact", F.col("a").cast("decimal(15,0)"))
    scored = scored.select("lang", "phrase", "a", F.expr(f"if(size = 2, {two}, {three})").alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counted.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
