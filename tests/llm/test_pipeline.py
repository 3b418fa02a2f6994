"""The stages from raw documents to packed sequences, on documents made up for the test."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertide.workspace import shared_root

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def sentence(seed, n=60):
    return " ".join(f"w{seed}x{(seed * 31 + i * i) % 997}" for i in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    passage = "the answer to this question of the test is forty two and nothing else at all"
    secret = "password=abcd1234efgh5678"
    rows = {i: sentence(i) for i in range(30)}
    rows |= {100: rows[0], 101: rows[1] + " more", 102: rows[2]}  # copies
    rows |= {200: f"{sentence(200)} {passage} {sentence(201)}"}  # holds a benchmark item
    rows |= {300: f"{sentence(300)} {secret} {sentence(301)}"}
    rows |= {400: "too short", 401: "same words here " * 40, 402: None, 403: ""}
    docs = [(i, text, "en", "made up", len(text or "")) for i, text in rows.items()]
    docs += [docs[5]]  # a repeated row
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    kept = {r.doc_id for r in packed}
    assert kept & {200, 400, 401, 402, 403} == set()
    assert all(len(kept & pair) == 1 for pair in ({0, 100}, {1, 101}, {2, 102})) and {*range(3, 30), 300} < kept
    assert len(packed) == len(kept)

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for r in packed:
        text = rows[r.doc_id].replace(secret, "[secret]")
        assert np.frombuffer(r.ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_stages_keep_the_columns_of_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{data_root}/odd").schema.names == docs.columns
    assert docs.where(F.col("text").isNull()).count() > 0


def test_removing_near_duplicates_leaves_little_to_later_stages(spark):
    """Its tables stay on disk while the later stages run."""
    texts = [sentence(i, 400) for i in range(1000)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    root = Path(shared_root(spark).removeprefix("file:"))
    before = set(root.rglob("*.parquet"))
    assert corpus_pipeline.remove_near_duplicates(spark, docs, "").count() == 1000
    stored = sum(path.stat().st_size for path in set(root.rglob("*.parquet")) - before if path.is_file())
    assert stored < 0.3 * sum(map(len, texts))
