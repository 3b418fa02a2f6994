"""Bitmaps that tell which of very many keys occur often, at one size for any number of keys.

Each key counts in one of 2 ** 32 cells, by its hash.  Tasks send their counts
packed in groups of cells, two or three bytes for each key, and add them up
one group after the other.  The cells that reach a count are marked in a
bitmap that every task can hold.  It never misses a frequent key.  It passes
some others that share a mark, so what passes is only ever counted or joined
exactly; with very many frequent keys it passes most, and saves less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The bitmap has 2 ** SCREEN_BITS bits, 16 MB.
SCREEN_BITS = 27
#: A task counts one group of 2 ** CELL_BITS cells after the other.
CELL_BITS = 22
GROUP_BITS = 32 - CELL_BITS
#: Keys that are counted together before the shuffle.
PACKED_KEYS = 4_000_000


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers with all their first bytes together, then all second ones, and so on, which compress well."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _packed(cells: np.ndarray) -> pa.RecordBatch:
    """How often each cell occurs, in one row for each group of cells."""
    cells, counts = np.unique(cells, return_counts=True)
    edges = np.searchsorted(cells, np.arange(1, 1 << GROUP_BITS, dtype=np.uint32) << np.uint32(CELL_BITS))
    groups = [_planes(x) for x in np.split(cells & np.uint32((1 << CELL_BITS) - 1), edges)], [_planes(x) for x in np.split(counts, edges)]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(1 << GROUP_BITS, dtype=np.int32)), *map(pa.array, groups)], ["group", "cells", "counts"])


def _marked(group: int, counts: np.ndarray, least: int) -> pa.RecordBatch:
    """The bits of a group's frequent cells in the bitmap, by their 64-bit word."""
    bits = ((group << CELL_BITS) + np.flatnonzero(counts >= least)) & ((1 << SCREEN_BITS) - 1)
    at, first = np.unique(bits >> 6, return_index=True)
    words = np.bitwise_or.reduceat(np.uint64(1) << (bits & 63).astype(np.uint64), first) if len(at) else np.zeros(0, np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(at), pa.array(words.view(np.int64))], ["at", "bits"])


def frequent_cells(rows: DataFrame, cells: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], least: int) -> Broadcast:
    """A bitmap of the cells that occur ``least`` times or more, for :func:`passes`.

    ``cells`` turns the batches of ``rows`` into the hashes of their keys, as
    unsigned 32-bit numbers.  ``least`` is 1 or more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint32)]
        for made in cells(batches):
            held.append(made)
            if sum(map(len, held)) >= PACKED_KEYS:
                yield _packed(np.concatenate(held))
                held = held[:1]
        yield _packed(np.concatenate(held))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, current = np.zeros(1 << CELL_BITS, np.uint32), -1
        for batch in batches:
            for group, found, added in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if group != current:
                    yield _marked(current, counts, least)
                    counts[:], current = 0, group
                found = _numbers(found)
                counts[found] = np.minimum(counts[found] + _numbers(added), np.uint32(1 << 31))
        yield _marked(current, counts, least)

    groups = rows.mapInArrow(count, "group int, cells binary, counts binary").where(F.octet_length("cells") > 0)
    bits = groups.repartition("group").sortWithinPartitions("group").mapInArrow(add, "at long, bits long")
    words = bits.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    screen = np.zeros(1 << (SCREEN_BITS - 6), np.uint64)
    screen[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return rows.sparkSession.sparkContext.broadcast(screen)


def passes(screen: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each cell is marked."""
    words = screen[(cells & np.uint32((1 << SCREEN_BITS) - 1)) >> np.uint32(6)]
    return (words >> (cells & np.uint32(63)).astype(np.uint64)) & np.uint64(1) == 1
