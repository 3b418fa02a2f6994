"""Count the tokens of every section of every document.

Counting sections one by one would tokenise their edges differently from the
whole text.  Here each text is encoded once; the span of every token is joined
to the spans of the sections, and a token that crosses a boundary goes to one
of them by a stated rule, so that the counts add up to the tokens of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertide.llm.tokens import TextEncoder
from ordertide.llm.words import slices, text_bytes

_LINE_END = 0x0A


def count_section_tokens(docs: DataFrame, rank_file: str, rule: str = "first") -> DataFrame:
    """One row for each section of each text: ``doc_id``, ``section``, ``start``, ``n_bytes``, ``n_tokens``, ``n_crossing``.

    Sections are lines with their line ends, numbered from 0; ``start`` and
    ``n_bytes`` are UTF-8 bytes.  A token that crosses into the next section
    counts where it starts (``rule="first"``) or where it ends (``"last"``),
    and the section that gets it counts it in ``n_crossing`` too.  Null and
    empty texts are one section without tokens.  Repeated rows are counted
    each; columns other than ``doc_id`` and ``text`` are ignored.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"rule must be 'first' or 'last', not {rule!r}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(rank_file)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                ids = encoder.encode(part.column("text"))
                # Tokens cover the bytes of each text, so their ends in all texts are one running sum.
                ends = np.cumsum(encoder.token_bytes[np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int64)])
                starts = np.concatenate([np.zeros(1, np.int64), ends[:-1]])[: len(ends)]
                breaks = np.flatnonzero(data == _LINE_END) + 1
                breaks = breaks[~np.isin(breaks, offsets)]
                text = np.concatenate([np.arange(part.num_rows), np.searchsorted(offsets, breaks, side="right") - 1])
                begins = np.concatenate([offsets[:-1], breaks])
                order = np.lexsort((begins, text))
                text, begins = text[order], begins[order]
                first = np.searchsorted(begins, starts, side="right") - 1
                last = np.searchsorted(begins, ends - 1, side="right") - 1
                home, crossing = (first if rule == "first" else last), first != last
                section = np.arange(len(text)) - np.searchsorted(text, text)
                columns = [
                    section.astype(np.int32),
                    begins - offsets[text],
                    np.diff(np.append(begins, offsets[-1])),
                    np.bincount(home, minlength=len(text)),
                    np.bincount(home[crossing], minlength=len(text)),
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), *map(pa.array, columns)],
                    ["doc_id", "section", "start", "n_bytes", "n_tokens", "n_crossing"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, section int, start long, n_bytes long, n_tokens long, n_crossing long"
    return docs.select("doc_id", "text").mapInArrow(count, schema)
