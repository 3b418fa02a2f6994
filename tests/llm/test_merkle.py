"""Manifests against a plain version that builds the trees in memory.  All rows are made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from ordertide.llm import merkle, queries
from ordertide.sources.tables import read_table


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(leaves, arity):
    """The root, and for every leaf the (before, after) texts on its way to it."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i : i + arity] for i in range(0, len(level), arity)]
        for path, at in zip(paths, places, strict=True):
            run, slot = runs[at // arity], at % arity
            path.append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        places, level = [at // arity for at in places], [digest(*run) for run in runs]
    return level[0], paths


def manifest(rows, arity):
    """(key, leaf, subroot, root, path) of every (group, key, leaf)."""
    groups = defaultdict(list)
    for group, key, own in rows:
        groups[group].append((key is not None, key or 0, own, key))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    made = {g: climb([own for *_, own, _ in sorted(groups[g])], arity) for g in names}
    root, upper = climb([made[g][0] for g in names], arity) if names else (None, [])
    return [
        (key, own, made[g][0], root, path + up)
        for g, up in zip(names, upper, strict=True)
        for (*_, own, key), path in zip(sorted(groups[g]), made[g][1], strict=True)
    ]


def test_manifest_matches_trees_in_memory(spark):
    rng = random.Random(3)
    sizes = {"en": 150, None: 1, "": 9, "-": 8, "é": 7, "z" * 300: 2, **{f"g{i}": 1 for i in range(12)}}
    rows = [(g, rng.choice([None, *range(60)]), leaf(rng.randrange(80))) for g, n in sizes.items() for _ in range(n)]
    rows += rows[:3]
    made = spark.createDataFrame([(g, k, d, "mine", "mine") for g, k, d in rows], "lang string, id long, leaf string, tree string, root string")
    for arity in (8, 2):
        built = merkle.build_manifest(made.repartition(5), "leaf", "lang", "id", arity)
        assert built.columns == ["lang", "id", "leaf", "tree", "subroot", "root", "path"]
        built = built.withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
        assert all(r.folded == r.root for r in built)
        got = [(r.id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in built]
        assert sorted(got, key=str) == sorted(manifest(rows, arity), key=str)
    assert merkle.build_manifest(made.limit(0), "leaf", "lang", "id").count() == 0


def test_tampering_with_documents_shows(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = read_table(spark, data_dir, "documents").collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = {
        d.doc_id: zlib.crc32(str(d.doc_id).encode()) % 3 == 0 and d.text is not None and d.text.translate(lower) != d.text for d in docs
    }
    rows = [(d.lang, d.doc_id, leaf(d.doc_id, d.source, d.lang, d.n_chars, d.text)) for d in docs]
    expected = {key: (own, sub, root, digest(*[b + a for b, a in path])) for key, own, sub, root, path in manifest(rows, 8)}
    proven = queries.prove_documents(spark, data_dir).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in proven} == expected
    assert len(proven) == len(docs) and {r.doc_id: not r.verified for r in proven} == changed
    assert all(r.verified == (r.folded_root == r.root) for r in proven)
