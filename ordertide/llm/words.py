"""Hashes of all words of a batch of texts, computed on the bytes of the whole batch at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, so memory doesn't depend on the batch.
SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


#: Bytes that end a phrase.
PHRASE_ENDS = b".,;:!?\n\v\f\r"


def _bytes_of(keep: str) -> np.ndarray:
    """For each byte value, the byte to hash, or 0 where it ends a word."""
    table = np.arange(256, dtype=np.uint8)
    if keep == "phrases":
        table[0x41:0x5B] += 0x20
        table[[0x20, 0x09, *PHRASE_ENDS]] = 0
        table[0] = 0xFF  # no byte of UTF-8 text
        return table
    if keep != "plain":
        table[0] = 1
        table[[0x20, *(range(0x09, 0x0E) if keep == "spaced" else ())]] = 0
        return table
    table[0x41:0x5B] += 0x20
    plain = np.zeros(256, bool)
    plain[0x30:0x3A] = plain[0x41:0x5B] = plain[0x61:0x7B] = plain[0x80:] = True
    return np.where(plain, table, 0).astype(np.uint8)


#: "spaced": runs of anything but white space, as written.
#: "between spaces": runs of anything but the space itself, as written.
#: "plain": runs of digits, letters and non-ASCII characters, A-Z lower-cased.
#: "phrases": runs of anything but spaces, tabs and ``PHRASE_ENDS``, A-Z lower-cased.
_TABLES = {kind: _bytes_of(kind) for kind in ("spaced", "between spaces", "plain", "phrases")}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Hashes of the words of several texts, one text after the other."""

    hashes: np.ndarray
    #: Text ``i`` has the words from ``first[i]`` to ``first[i + 1]``.
    first: np.ndarray
    #: Where each word begins and ends in the bytes of all texts.
    starts: np.ndarray
    ends: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def grams(self, size: int) -> np.ndarray:
        """At each word, the hash of it and its followers; only right where ``size`` words follow in the text."""
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        total = np.zeros(len(self.hashes), np.uint64)
        for k in range(size):
            total = (total + padded[k : k + len(total)]) * _BASE
        return mix(total)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[int(offsets[0]) : int(offsets[-1])], offsets - offsets[0]


def hash_words(texts: pa.Array, kind: str) -> Words:
    """Hash the words of ``texts``; null texts have none."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, none)
    raw = _TABLES[kind][data]
    inside = raw != 0
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate([inside[1:], [False]])
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    powers = _powers(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(raw * powers[0][: len(raw)], out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * powers[1][starts]), np.searchsorted(starts, offsets), starts, ends)


_known_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 ** 64, for ``n`` positions at least."""
    global _known_powers
    if len(_known_powers[0]) < n:
        made = []
        for base in (_BASE, _INVERSE):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps))
        _known_powers = tuple(made)
    return _known_powers


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice take about ``SLICE_BYTES``; no text is cut."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield batch.slice(int(a), int(b - a))
