"""Find and remove training documents that hold passages of a test set.

The words of the training texts are read in shards.  For each shard a suffix
array lists, in the order of the words that follow, every position where a
test passage could begin.  Each suffix of each test item is then looked up by
binary search, which gives all places where its first words stand verbatim.
Neighbouring places on the same offset join up to the longest match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ordertide.llm.tables import free_name
from ordertide.llm.words import Words, hash_words, slices

#: A verbatim run of this many words marks a document; a shorter test item counts as a whole.
WINDOW_WORDS = 10
#: Test sets beyond this size are searched in blocks of it, so what each task holds is bounded.
BLOCK_BYTES = 16_000_000
_PREFIX_BITS = 22

MATCHES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_starts", T.ArrayType(T.LongType())),
        T.StructField("hit_ends", T.ArrayType(T.LongType())),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("longest_item", T.StringType()),
        T.StructField("longest_start", T.LongType()),
        T.StructField("longest_words", T.LongType()),
    ]
)


@dataclass
class TestSuffixes:
    """The distinct windows at which test suffixes begin, sorted by their words."""

    size: int
    vocabulary: np.ndarray
    #: Window ``w``: its length, and its first and last possible key in a suffix array.
    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray
    #: Window ``w`` begins the suffixes numbered from ``first[w]`` to ``first[w + 1]``, each of an item and a place in it.
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    names: list[str | None]
    prefix_words: int
    prefixes: np.ndarray


def _keys(ids: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(ids.astype(">u4")).view(f"S{4 * ids.shape[1]}").ravel()


def _prefix_slots(words: Words, size: int) -> np.ndarray:
    return (words.grams(size) >> np.uint64(64 - _PREFIX_BITS)).astype(np.int64)


def _following(numbers: np.ndarray, ends: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` word numbers from each position on, 0 beyond the end of its text."""
    places = at[:, None] + np.arange(size)
    return np.where(places < ends[:, None], numbers[np.minimum(places, len(numbers) - 1)], 0)


def index_test_items(names: list[str | None], texts: list[str | None], size: int) -> TestSuffixes | None:
    """Sort the suffixes of the test items by their first ``size`` words; None if no item has a word."""
    words = hash_words(pa.array(texts, pa.large_string()), "plain")
    if not len(words.hashes):
        return None
    vocabulary = np.unique(words.hashes)
    numbers = np.searchsorted(vocabulary, words.hashes) + 1
    item = words.text_of_word()
    count = np.diff(words.first)[item]
    place = np.arange(len(item)) - words.first[item]
    begins = np.flatnonzero((place + size <= count) | (place == 0))
    rows = _following(numbers, words.first[item[begins] + 1], begins, size)
    keys, window, uses = np.unique(_keys(rows), return_inverse=True, return_counts=True)
    order = np.argsort(window, kind="stable")
    distinct = rows[order[np.cumsum(uses) - uses]]
    shortest = int(min(size, count.min()))
    prefix_words = min(3, shortest)
    prefixes = np.zeros(1 << _PREFIX_BITS, bool)
    prefixes[_prefix_slots(words, prefix_words)[begins]] = True
    return TestSuffixes(
        size=size,
        vocabulary=vocabulary,
        lengths=(distinct > 0).sum(1),
        low=keys,
        high=_keys(np.where(distinct > 0, distinct, 0xFFFFFFFF)),
        first=np.concatenate([[0], np.cumsum(uses)]),
        item=item[begins][order],
        place=place[begins][order],
        names=names,
        prefix_words=prefix_words,
        prefixes=prefixes,
    )


def search_shard(words: Words, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a word position of the shard and a test window that stands there."""
    none = np.zeros(0, np.int64)
    if not len(words.hashes):
        return none, none
    # A suffix whose first words begin no test window can't match one, so the array leaves it out.
    at = np.flatnonzero(tests.prefixes[_prefix_slots(words, tests.prefix_words)])
    text = np.searchsorted(words.first, at, side="right") - 1
    at, text = at[at + tests.prefix_words <= words.first[text + 1]], text[at + tests.prefix_words <= words.first[text + 1]]
    if not len(at):
        return none, none
    ends = words.first[text + 1]
    following = _following(words.hashes, ends, at, tests.size)
    beyond = at[:, None] + np.arange(tests.size) >= ends[:, None]
    numbers = np.minimum(np.searchsorted(tests.vocabulary, following), len(tests.vocabulary) - 1)
    known = (tests.vocabulary[numbers] == following) & ~beyond
    # Words that no test item has share the number after the last one; a suffix that ends early is filled with 0.
    keys = _keys(np.where(known, numbers + 1, np.where(beyond, 0, len(tests.vocabulary) + 1)))
    suffix_array = np.argsort(keys, kind="stable")
    keys = keys[suffix_array]
    low = np.searchsorted(keys, tests.low, side="left")
    high = np.searchsorted(keys, tests.high, side="right")
    found = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(found)), found)
    rank = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
    return at[suffix_array[rank]], window


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open spans, as sorted spans that don't touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(starts) - 1]])]


def _longest(at: np.ndarray, window: np.ndarray, tests: TestSuffixes) -> tuple[int, int, int]:
    """Longest verbatim match of one text as (words, start, item): windows of an item on one offset join up."""
    uses = tests.first[window + 1] - tests.first[window]
    use = np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses) + np.repeat(tests.first[window], uses)
    start, item = np.repeat(at, uses), tests.item[use]
    offset, length = start - tests.place[use], np.repeat(tests.lengths[window], uses)
    order = np.lexsort((start, offset, item))
    start, item, offset, length = start[order], item[order], offset[order], length[order]
    new = np.concatenate([[True], (np.diff(item) != 0) | (np.diff(offset) != 0) | (np.diff(start) != 1)])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:] - 1, [len(start) - 1]])
    run = start[last] + length[last] - start[first]
    best = int(np.argmax(run))
    return int(run[best]), int(start[first[best]]), int(item[first[best]])


def _annotate(batch: pa.RecordBatch, text: str, result: str, tests: TestSuffixes | None) -> list[dict]:
    """What ``MATCHES`` names for each row, added to what earlier blocks of the test set gave."""
    words = hash_words(batch.column(text), "plain")
    known = batch.column(result).to_pylist() if result in batch.schema.names else None
    rows = known or [
        {"n_words": int(n), "hit_starts": [], "hit_ends": [], "items": [], "longest_item": None, "longest_start": None, "longest_words": 0}
        for n in np.diff(words.first)
    ]
    at, window = search_shard(words, tests) if tests else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    text_of = np.searchsorted(words.first, at, side="right") - 1
    order = np.argsort(text_of, kind="stable")
    at, window, text_of = at[order], window[order], text_of[order]
    touched, begin = np.unique(text_of, return_index=True)
    for i, a, b in zip(touched, begin, np.append(begin, len(at))[1:], strict=True):
        row, here, which = rows[i], at[a:b] - words.first[i], window[a:b]
        starts, ends = _spans(
            np.concatenate([np.array(row["hit_starts"], np.int64), here]),
            np.concatenate([np.array(row["hit_ends"], np.int64), here + tests.lengths[which]]),
        )
        items = {tests.names[k] for w in np.unique(which) for k in tests.item[tests.first[w] : tests.first[w + 1]]}
        row |= {"hit_starts": starts.tolist(), "hit_ends": ends.tolist(), "items": sorted((items | {*row["items"]}) - {None})}
        length, start, item = _longest(here, which, tests)
        if length > row["longest_words"]:
            row |= {"longest_words": length, "longest_start": start, "longest_item": tests.names[item]}
    return rows


def _test_blocks(benchmark: DataFrame, item_column: str, text_column: str, block_bytes: int) -> Iterator[tuple[list, list]]:
    names, texts, held = [], [], 0
    for name, text in benchmark.select(F.col(item_column).cast("string"), text_column).toLocalIterator():
        names.append(name)
        texts.append(text)
        held += len(text or "")
        if held >= block_bytes:
            yield names, texts
            names, texts, held = [], [], 0
    if names:
        yield names, texts


def find_test_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    result: str = "matches",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to every document a struct ``result`` that tells which test passages it holds, and where.

    Words are runs of digits, letters and non-ASCII characters with A-Z in
    lower case.  The struct has the number of words, the word spans inside
    test passages (sorted, end exclusive), the ids of the items they come
    from (as sorted strings), and the longest verbatim match with its start
    and item.  Null and empty texts have no words and no match; so does every
    document if the test set is empty.  Items without a word never match; an
    item without an id marks words but isn't listed.  Repeated rows are
    treated alike, and all columns of ``docs`` stay; a column named like
    ``result`` is an error.
    """
    if free_name(docs, result) != result:
        raise ValueError(f"the documents already have a column {result!r}")
    spark = docs.sparkSession
    schema = T.StructType([*docs.schema.fields, T.StructField(result, MATCHES)])
    out, n_blocks = docs, 0
    for names, texts in _test_blocks(benchmark, item_column, item_text_column, block_bytes):
        out = _search(out, spark.sparkContext.broadcast(index_test_items(names, texts, window_words)), schema, text_column, result)
        n_blocks += 1
    return out if n_blocks else _search(out, spark.sparkContext.broadcast(None), schema, text_column, result)


def _search(docs: DataFrame, tests, schema: T.StructType, text_column: str, result: str) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = to_arrow_type(MATCHES)
        for batch in batches:
            for part in slices(batch, text_column):
                found = pa.array(_annotate(part, text_column, result, tests.value), kind)
                columns = {name: part.column(name) for name in part.schema.names if name != result}
                yield pa.RecordBatch.from_arrays([*columns.values(), found], [*columns, result])

    return docs.mapInArrow(search, schema)


def hit_words(matches: str) -> F.Column:
    """Number of words inside test passages."""
    ends, starts = F.col(f"{matches}.hit_ends"), F.col(f"{matches}.hit_starts")
    return F.aggregate(F.zip_with(ends, starts, lambda e, s: e - s), F.lit(0).cast("long"), lambda a, n: a + n)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Keep the documents that hold no test passage, with their columns as they are."""
    matches = free_name(docs, "matches")
    found = find_test_passages(docs, benchmark, result=matches, **options)
    return found.where(F.size(f"{matches}.hit_starts") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
