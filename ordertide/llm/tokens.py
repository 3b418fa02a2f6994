"""Token ids of whole texts with a byte-level BPE vocabulary, each distinct word encoded once."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import tiktoken

from ordertide.llm.words import hash_words, text_bytes

#: How the byte-level vocabulary splits texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that is one token wherever it stands; its id follows the last rank.
END_OF_TEXT = "<|endoftext|>"
_SLOT_BITS = 21
_POOL_IDS = 12_000_000
#: Set apart from the same word after a space.
_AT_START = np.uint64(0x5851F42D4C957F2D)


class TextEncoder:
    """Encodes texts with the ranks of a ``.tiktoken`` file and ``END_OF_TEXT``.

    The vocabulary splits texts before every space that a visible character
    follows.  What stands between two such places has the same ids in every
    text, so each worker keeps the ids of words that it has met, in a table of
    fixed size by their 64-bit hashes.  A text in which white space or the end
    follows a space is encoded as a whole.
    """

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        ranks_and_end = {**ranks, END_OF_TEXT.encode(): max(ranks.values()) + 1}
        special = {END_OF_TEXT: ranks_and_end[END_OF_TEXT.encode()]}
        self._encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        #: Number of text bytes that each token stands for.
        self.token_bytes = np.zeros(max(ranks_and_end.values()) + 1, np.int64)
        for token, rank in ranks_and_end.items():
            self.token_bytes[rank] = len(token)
        self._hash = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._from = np.zeros(1 << _SLOT_BITS, np.int64)
        self._size = np.zeros(1 << _SLOT_BITS, np.int64)
        self._pool = np.zeros(_POOL_IDS + 2_000_000, np.uint32)
        self._used = 0

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode(text, allowed_special="all"), np.uint32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for null."""
        if self._used > _POOL_IDS:
            self._hash[:], self._used = 0, 0
        data, offsets = text_bytes(texts)
        words = hash_words(texts, "between spaces")
        hashes = words.hashes.copy()
        leading = np.isin(words.starts, offsets[:-1])
        hashes[leading] ^= _AT_START
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        start, size = self._from[slots], self._size[slots]
        missing = np.flatnonzero(self._hash[slots] != hashes)
        if len(missing):
            _, one, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new_start, new_size = self._learn(data, words.starts[missing[one]], words.ends[missing[one]], leading[missing[one]])
            start[missing], size[missing] = new_start[which], new_size[which]
            for table, values in ((self._hash, hashes), (self._from, start), (self._size, size)):
                table[slots[missing]] = values[missing]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self._pool[np.arange(before[-1]) + np.repeat(start - before[:-1], size)]
        out = np.split(ids, before[words.first[1:-1]]) if len(texts) else []
        for i in np.unique(np.searchsorted(offsets, _open_spaces(data, offsets), side="right") - 1):
            out[i] = self.encode_text(data[offsets[i] : offsets[i + 1]].tobytes().decode())
        return out

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, leading: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new words and keep their ids; returns where they are kept, and how many each has."""
        raw = data.tobytes()
        found, sizes = [], np.zeros(len(starts), np.int64)
        for k in np.flatnonzero(leading):
            found.append(self.encode_text(raw[starts[k] : ends[k]].decode()))
            sizes[k] = len(found[-1])
        others = np.flatnonzero(~leading)
        if len(others):
            joined = b"".join([b" " + raw[a:b] for a, b in zip(starts[others].tolist(), ends[others].tolist(), strict=True)])
            found.append(self.encode_text(joined.decode()))
            token_ends = np.cumsum(self.token_bytes[found[-1]])
            cuts = np.searchsorted(token_ends, np.cumsum(ends[others] - starts[others] + 1)) + 1
            sizes[others] = np.diff(cuts, prepend=0)
        ids = np.concatenate(found)
        if self._used + len(ids) > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros(len(ids), np.uint32)])
        self._pool[self._used : self._used + len(ids)] = ids
        order = np.concatenate([np.flatnonzero(leading), others])
        at = np.zeros(len(starts), np.int64)
        at[order] = self._used + np.cumsum(sizes[order]) - sizes[order]
        self._used += len(ids)
        return at, sizes


def _open_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of spaces that white space or the end of the text follows."""
    spaces = np.flatnonzero(data == 0x20)
    ending = np.isin(spaces + 1, offsets)
    follower = np.where(ending, 0x20, data[np.minimum(spaces + 1, len(data) - 1)]) if len(spaces) else spaces
    plain = (follower == 0x20) | ((follower >= 0x09) & (follower <= 0x0D))
    wide = np.isin(follower, [0xC2, 0xE1, 0xE2, 0xE3])
    wide[wide] = [data[s + 1 : s + 4].tobytes().decode(errors="ignore")[:1].isspace() for s in spaces[wide]]
    return spaces[plain | wide]
