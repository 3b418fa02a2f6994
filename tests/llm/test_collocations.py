"""Phrases against a plain count of all of them.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from ordertide.llm import collocations, queries
from ordertide.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def collocate(docs, least=10, cover_percent=50, top=2000):
    counts = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    made = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = [p for p, c in f.items() if len(p) > 1 and c >= least]
        covered = {q for p in candidates if len(p) == 3 for q in (p[:2], p[1:]) if 100 * f[p] >= cover_percent * f[q]}
        scored = []
        for p in candidates:
            if p not in covered:
                cuts = [(1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            made.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(made)


def found(phrases):
    return sorted(tuple(r) for r in phrases.collect())


def test_phrases_match_a_count_of_all(spark):
    rng = random.Random(8)
    kinds = ["a", "b", "A", "c", "a\x01", "\x00", "é", "É", "x-y", "😀", "of", "the", "\x1f"]
    texts = ["".join(rng.choice(kinds) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\r\n"]) for _ in range(60)) for _ in range(120)]
    rows = [(t, rng.choice(["en", "en", "en", None, "und", "", ". ,"])) for t in texts]
    rows += [(None, "en"), ("", "en"), (" ,\t.", None), ("x" * 100_000, "en"), ("on and " * 50_000, "en"), ("on and on", "xx"), ("b a" * 9, "yy")]
    docs = spark.createDataFrame([(t, lang, 1, "mine") for t, lang in rows], "text string, lang string, a int, phrase string").repartition(4)
    for limits in ({}, {"least": 3, "cover_percent": 70, "top": 20}):
        assert found(collocations.find_collocations(docs, **limits)) == collocate(rows, **limits)
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_counts_pass_from_task_to_task(spark):
    """Phrases that begin with one word fill several tasks of the sorted stream."""
    rows = [(f"the w{i} v{i % 7}", "en") for i in range(200) for _ in range(3)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert found(collocations.find_collocations(docs, least=2)) == collocate(rows, least=2)


def test_exact_scores_of_large_counts(spark):
    """Counts whose products need more than 64 bits."""
    least = 4_000_000
    docs = spark.range(least).selectExpr("'big deal' as text", "'en' as lang")
    assert found(collocations.find_collocations(docs)) == [("en", 1, "big deal", least, least, least, 2 * least, 1_000_000)]


def test_all_documents(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = [(r.text, r.lang) for r in read_table(spark, f"{data_root}/{folder}", "documents").collect()]
        assert found(queries.find_collocations(spark, f"{data_root}/{folder}")) == collocate(docs)
