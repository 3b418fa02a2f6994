"""Score text quality by which of two dictionaries compresses a text better.

One zstandard dictionary is built from good texts and one from bad ones.  A
text that the good dictionary shortens more resembles good text.  The
difference of the two sizes, relative to their sum, becomes a probability by
logistic calibration on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.tables import free_name

#: Texts are compressed in blocks of this many bytes, so a dictionary helps throughout a long text.
BLOCK_BYTES = 2048
DICTIONARY_BYTES = 65_536
#: Labelled documents of each class that the classifier learns from at most, and bytes of each class.
SAMPLE_DOCS = 3000
SAMPLE_BYTES = 12_000_000


@dataclass
class CompressionClassifier:
    good: bytes
    bad: bytes
    slope: float = 0.0
    bias: float = 0.0

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        if "_made" not in self.__dict__:
            self._made = []
            for content in (self.good, self.bad):
                dictionary = zstandard.ZstdCompressionDict(content)
                dictionary.precompute_compress(level=3)
                options = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
                self._made.append(zstandard.ZstdCompressor(dict_data=dictionary, **options))
        return self._made

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_made"}

    def difference(self, text: str) -> float:
        """(bad - good) / (bad + good) of the compressed sizes of the whole text; 0 for an empty one."""
        good, bad = self._compressors()
        a = b = 0
        for block in blocks(text):
            a += len(good.compress(block))
            b += len(bad.compress(block))
        return (b - a) / (a + b) if a + b else 0.0

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.difference(text) + self.bias))))


def blocks(text: str) -> list[bytes]:
    raw = text.encode()
    return [raw[i : i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary of the texts; too few texts serve as they are."""
    samples = [block for text in texts for block in blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or b" " * 8


def calibrate(differences: list[float], labels: list[int]) -> tuple[float, float]:
    """Slope and bias of the logistic curve of greatest likelihood, by Newton's steps with a slight ridge."""
    slope, bias, ridge = 0.0, 0.0, 1e-4
    for _ in range(50):
        g0, g1, h00, h01, h11 = ridge * bias, ridge * slope, ridge, 0.0, ridge
        for x, y in zip(differences, labels, strict=True):
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, slope * x + bias))))
            w = p * (1 - p)
            g0, g1, h00, h01, h11 = g0 + p - y, g1 + (p - y) * x, h00 + w, h01 + w * x, h11 + w * x * x
        det = h00 * h11 - h01 * h01
        step0, step1 = (h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det
        bias, slope = bias - step0, slope - step1
        if abs(step0) + abs(step1) < 1e-9:
            break
    return slope, bias


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> CompressionClassifier:
    """Learn from ``labels`` (``doc_id`` and a column ``label`` of 0 or 1) and the texts of those documents.

    At most ``SAMPLE_DOCS`` documents of each class are read, those whose ids
    have the smallest hashes, and of these at most ``SAMPLE_BYTES``.  Every
    other one builds the dictionaries, the rest calibrate.  Rows with a null
    in either column are left out.
    """
    named = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("_label")).distinct()
    chosen = [named.where(F.col("_label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS) for k in (0, 1)]
    # At most SAMPLE_DOCS ids of each class.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    texts: dict[int, list[str]] = {0: [], 1: []}
    held = {0: 0, 1: 0}
    for row in sample.orderBy(F.xxhash64("doc_id"), "text").toLocalIterator():
        if row.text and held[row._label] < SAMPLE_BYTES:
            texts[row._label].append(row.text)
            held[row._label] += len(row.text)
    model = CompressionClassifier(_dictionary(texts[1][::2]), _dictionary(texts[0][::2]))
    unseen = [(model.difference(text), k) for k in (0, 1) for text in texts[k][1::2]]
    if unseen:
        counts = named.groupBy("_label").count().collect()
        model.slope, model.bias = calibrate([d for d, _ in unseen], [k for _, k in unseen])
        # The sample may hold another share of good texts than the labels do.
        odds = {r["_label"]: r["count"] for r in counts}
        share = {k: max(len(texts[k][1::2]), 1) for k in (0, 1)}
        model.bias += math.log(odds.get(1, 1) / odds.get(0, 1)) - math.log(share[1] / share[0])
    return model


def score_quality(docs: DataFrame, model: CompressionClassifier, result: str = "score") -> DataFrame:
    """Replace the ``text`` of ``docs`` by the chance that its quality is good.

    Null and empty texts get the score of a text that both dictionaries
    compress alike.  Repeated rows get the same score.
    """
    if free_name(docs, result) != result:
        raise ValueError(f"the documents already have a column {result!r}")
    kept = [f for f in docs.schema.fields if f.name != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(text or "") for text in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), scores], [*(f.name for f in kept), result])

    return docs.mapInArrow(score, T.StructType([*kept, T.StructField(result, T.DoubleType())]))
