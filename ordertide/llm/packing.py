"""Pack documents into as few fixed-length training sequences as possible.

Which mixes of lengths fill a sequence is a linear program over the histogram
of lengths: use as few sequences as possible so that their mixes cover every
length as often as it occurs.  Multiplicative weights solve it: each length has
a price, a knapsack finds the mix worth most, and prices of the lengths that it
covers fall.  The mixes found are rounded to whole sequences, and what is left
over is packed by the same knapsack.  All of that depends on the number of
different lengths alone, so it costs the same for any number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.tables import materialise
from ordertide.llm.tokens import TextEncoder
from ordertide.llm.words import slices

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
#: Steps of the multiplicative weights; more steps come closer to the best cover.
STEPS = 400
#: How fast the price of a length falls once more of it is covered than of others.
EAGERNESS = 5.0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, writer int, place long"


def tokenise(docs: DataFrame, rank_file: str, size: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """The pieces of every document, one row each: token ids of the text and an end token, cut every ``size``.

    Only longer documents are cut, so that all pieces but the first are full.
    ``writer`` and ``place`` number the pieces of one length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, seen, encoder = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64), TextEncoder(rank_file)
        for batch in batches:
            for part in slices(batch, "text"):
                encoded = [np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4") for ids in encoder.encode(part.column("text"))]
                total = np.array([len(ids) for ids in encoded], np.int64)
                count = -(-total // size)
                doc = np.repeat(np.arange(len(total)), count)
                piece = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                first = (total - (count - 1) * size)[doc]
                start = np.where(piece == 0, 0, first + (piece - 1) * size)
                length = np.where(piece == 0, first, size)
                ids = [encoded[d][a : a + n].tobytes() for d, a, n in zip(doc, start, length, strict=True)]
                order = np.argsort(length, kind="stable")
                ranked, place = length[order], np.empty(len(length), np.int64)
                place[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=size + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(doc)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                        pa.array(ids if keep_ids else [None] * len(ids), pa.binary()),
                        pa.array(np.full(len(doc), writer, np.int32)),
                        pa.array(place),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "writer", "place"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, PIECES)


def best_mix(prices: np.ndarray, size: int) -> np.ndarray:
    """How often each length occurs in the mix of at most ``size`` tokens with the greatest sum of prices."""
    worth, choice = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    lengths = np.flatnonzero(prices > 0)
    priced = prices[lengths]
    fitting = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for room in range(int(lengths[0]), size + 1):
        n = fitting[room]
        values = worth[room - lengths[:n]] + priced[:n]
        best = values.argmax()
        worth[room], choice[room] = values[best], lengths[best]
    mix, room = np.zeros(size + 1, np.int64), size
    while choice[room]:
        mix[choice[room]] += 1
        room -= choice[room]
    return mix


def cover(histogram: np.ndarray, size: int, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Mixes, and the fractional number of sequences of each, that cover the histogram with few sequences."""
    lengths = np.flatnonzero(histogram)
    demand = histogram[lengths].astype(float)
    covered, mixes = np.zeros(len(lengths)), {}
    for _ in range(steps):
        # The price of a length falls with the share of it that is covered already.
        prices = np.zeros(size + 1)
        prices[lengths] = np.exp((covered.min() - covered) * EAGERNESS / max(covered.mean(), 1e-9)) / demand
        mix = best_mix(prices, size)
        used = mix[lengths]
        amount = (demand[used > 0] / used[used > 0]).min()
        covered += amount * used / demand
        mixes[mix.tobytes()] = mixes.get(mix.tobytes(), 0.0) + amount
    return np.array([np.frombuffer(key, np.int64) for key in mixes]), np.array(list(mixes.values())) / covered.mean()


def plan_sequences(histogram: np.ndarray, size: int, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Mixes of lengths and the whole number of sequences of each; together they hold the histogram exactly.

    Rounding never takes more of a length than is left.  Leftovers fill
    sequences from the longest to the shortest that still fits.
    """
    left, mixes, times = histogram.astype(np.int64).copy(), [], []
    left[0] = 0

    def take(mix: np.ndarray, most: float) -> None:
        used = mix > 0
        count = int(min(most + 0.5, (left[used] // mix[used]).min()))
        if count > 0:
            left[used] -= count * mix[used]
            mixes.append(mix)
            times.append(count)

    # A full piece has a sequence of its own.
    take(np.eye(1, size + 1, size, dtype=np.int64)[0], np.inf)
    if left.any():
        found, amounts = cover(left, size, steps)
        for k in np.argsort(-amounts, kind="stable"):
            take(found[k], amounts[k])
    while left.any():
        mix, room = np.zeros(size + 1, np.int64), size
        while (fitting := np.flatnonzero(left[: room + 1] > mix[: room + 1])).size:
            length = fitting[-1]
            count = min(room // length, left[length] - mix[length])
            mix[length] += count
            room -= length * count
        take(mix, np.inf)
    return np.array(mixes, np.int64).reshape(-1, size + 1), np.array(times, np.int64)


def _ranges(mixes: np.ndarray, times: np.ndarray) -> dict[str, np.ndarray]:
    """For each length of each mix: its pieces by number, and where they go.  Sorted by length, then number."""
    mix, length = np.nonzero(mixes)
    each = mixes[mix, length]
    inside = np.cumsum(mixes * np.arange(mixes.shape[1]), axis=1)[mix, length] - each * length
    sequence = (np.cumsum(times) - times)[mix]
    order = np.lexsort((mix, length))
    length, each, pieces = length[order], each[order], (each * times[mix])[order]
    before = np.cumsum(pieces) - pieces
    first = before - before[np.searchsorted(length, length)] if len(length) else before
    return {"length": length, "first": first, "each": each, "sequence": sequence[order], "offset": inside[order]}


def pack(docs: DataFrame, rank_file: str, size: int = SEQUENCE_TOKENS, steps: int = STEPS, keep_ids: bool = True) -> DataFrame:
    """Place every token of ``docs`` in sequences of at most ``size`` tokens; one row for each piece of a document.

    Takes the columns ``doc_id`` and ``text``; others are ignored.  Returns
    ``doc_id``, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``ids`` (unsigned 32-bit little-endian; null
    without ``keep_ids``), ``sequence_id`` and ``offset`` (its place there,
    without gaps).  Null and empty texts are one end token.  Repeated rows are
    packed each on their own; an empty table gives no rows.
    """
    pieces = materialise(tokenise(docs, rank_file, size, keep_ids), "pieces")
    counts = materialise(pieces.groupBy("writer", "length").count(), "piece-counts")
    histogram = np.zeros(size + 1, np.int64)
    for length, count in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    # The plan has a row for each length of each mix; their number depends on ``size`` and ``steps`` alone.
    plan = docs.sparkSession.sparkContext.broadcast(_ranges(*plan_sequences(histogram, size, steps)))
    earlier = Window.partitionBy("length").orderBy("writer").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("writer", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = plan.value
        keys = table["length"] * (1 << 48) + table["first"]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            row = np.searchsorted(keys, length * (1 << 48) + number, side="right") - 1
            within, each = number - table["first"][row], table["each"][row]
            placed = [pa.array(table["sequence"][row] + within // each), pa.array(table["offset"][row] + within % each * length)]
            kept = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *placed], [*kept, "sequence_id", "offset"])

    numbered = pieces.join(bases, ["writer", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids", (F.col("before") + F.col("place")).alias("number")
    )
    return numbered.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, sequence_id long, offset long"
    )
