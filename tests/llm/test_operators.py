"""Corpus operators against brute-force versions.  All texts, names and credentials are made up for the tests."""

import itertools
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ordertide.llm import (
    compression,
    decontamination,
    licences,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    secrets,
    sharding,
    token_counts,
)
from ordertide.llm.tokens import END_OF_TEXT, TextEncoder
from ordertide.workspace import shared_root

VOCABULARY = f"{os.environ.get('TOKENIZER_DIR', '')}/byte_bpe_50k"
#: Rows that every operator must take: null, empty, only white space, repeated, one very long word.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "same row"), (4, "same row"), (None, "no id"), (5, "x" * 30_000)]


def words_of(seed, n, kinds=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def docs(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    made = [(i, text, 7, "mine") for i, text in rows]
    return spark.createDataFrame(made, "doc_id long, text string, n_words int, row string").repartition(3)


def test_near_duplicates_match_all_pairs(spark):
    base = words_of(1, 300)
    rows = [(i, " ".join(base[: 30 * i] + ["changed"] + base[30 * i + 1 :])) for i in range(9)]
    rows += [(20 + i, " ".join(words_of(20 + i, 50))) for i in range(20)] + [(50, rows[0][1]), (51, "a b"), (52, "a b")] + ODD
    sets = [Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) if (w := (t or "").split()) else Counter() for _, t in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        a, b = sets[i], sets[j]
        similar = sum(1 / sum(max(a[k] / a[z], b[k] / b[z]) for k in a | b) for z in a.keys() & b.keys())
        if similar >= 0.8:
            group = [group[i] if g == group[j] else g for g in group]
    found = near_duplicates.group_near_duplicates(docs(spark, rows).select("doc_id", "text")).collect()
    mine = defaultdict(list)
    for row in found:
        mine[row.group_row].append(str(row.doc_id))
    expected = defaultdict(list)
    for (doc_id, _), g in zip(rows, group, strict=True):
        expected[g].append(str(doc_id))
    assert sorted(map(sorted, mine.values())) == sorted(map(sorted, expected.values()))
    kept = near_duplicates.remove_near_duplicates(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "n_words", "row"]
    assert kept.count() == len(expected)


def test_near_duplicates_in_a_large_family(spark):
    """All documents share a passage and are 0.75 alike, but each is 0.82 alike to one other."""
    passage = words_of(1, 90, 10**6)
    rows = [(i, " ".join(passage + words_of(1000 + i % 200, 4, 10**6) + words_of(2000 + i, 10, 10**6))) for i in range(400)]
    found = near_duplicates.group_near_duplicates(docs(spark, rows).select("doc_id", "text")).collect()
    groups = defaultdict(list)
    for row in found:
        groups[row.group_row].append(row.doc_id)
    assert sorted(map(sorted, groups.values())) == [[i, i + 200] for i in range(200)]


def test_near_duplicates_store_little_for_texts_that_are_alone(spark):
    rows = [(i, " ".join(words_of(i, 400, 10**6))) for i in range(1500)]
    rows += [(9000, rows[0][1] + " more"), (9001, rows[1][1].replace(" ", "  "))]
    root = Path(shared_root(spark).removeprefix("file:"))
    before = set(root.rglob("*.parquet"))
    found = near_duplicates.group_near_duplicates(docs(spark, rows).select("doc_id", "text")).collect()
    stored = sum(path.stat().st_size for path in set(root.rglob("*.parquet")) - before if path.is_file())
    assert len({r.group_row for r in found}) == 1500
    assert stored < 0.4 * sum(len(text) for _, text in rows)


def test_packing_round_trip(spark):
    rows = [(100 + i, " ".join(words_of(i, random.Random(i).randrange(1, 700)))) for i in range(60)] + ODD
    packed = packing.pack(docs(spark, rows), f"{VOCABULARY}.tiktoken", size=128, steps=40).collect()
    tokenizer = Tokenizer.from_file(f"{VOCABULARY}.json")
    whole = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t in rows)
    sequences = defaultdict(list)
    by_doc = defaultdict(list)
    for piece in packed:
        assert zlib.crc32(piece.ids) == piece.ids_crc32 and len(piece.ids) == 4 * piece.length
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        by_doc[piece.doc_id].append((piece.start, tuple(np.frombuffer(piece.ids, "<u4").tolist())))
    for spans in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(spans)))
        assert [offset for offset, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 128
    for (doc_id, ids), copies in whole.items():
        if copies == 1:
            assert sum((part for _, part in sorted(by_doc[doc_id])), ()) == ids
    assert len(sequences) <= 1.05 * -(-sum(p.length for p in packed) // 128)


def test_shards_are_contiguous_and_even(spark):
    rows = spark.createDataFrame([(i, (i * 37) % 101, "a") for i in range(1000)] + [(None, None, "a")], "doc_id long, size long, shard string")
    placed = sharding.assign_shards(rows, "size", ["doc_id"]).collect()
    placed.sort(key=lambda r: (r.shard, r.slot))
    ids = [r.doc_id for r in placed]
    assert ids == [None, *range(1000)]
    sizes = Counter()
    for row in placed:
        sizes[row.shard] += row["size"] or 0
    assert max(sizes.values()) - min(sizes.values()) <= 202
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(rows.limit(0), "size", ["doc_id"]).count() == 0


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 100])
def test_test_passages_match_a_plain_search(spark, block_bytes):
    items = [(1, " ".join(words_of(901, 30))), (2, " ".join(words_of(902, 14))), (3, "tiny Item"), (4, None), (5, "--")]
    own = [(i, " ".join(words_of(i, 200))) for i in range(10)]
    quoted = items[0][1].upper().replace(" ", ", ")
    rows = own + [(50, own[0][1] + " " + quoted), (51, " ".join(items[1][1].split()[2:13])), (52, "a TINY-item b tiny item"), *ODD]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = Counter()
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(len(p), 10)
            windows = {tuple(p[i : i + size]) for i in range(len(p) - size + 1)} if p else set()
            for i in range(len(w) - size + 1):
                if size and tuple(w[i : i + size]) in windows:
                    hit |= {*range(i, i + size)}
                    found.add(str(item))
        expected[doc_id, len(w), len(hit), ",".join(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_test_passages(docs(spark, rows), benchmark, block_bytes=block_bytes)
    mine = Counter((r.doc_id, r.matches.n_words, r.h, ",".join(r.matches["items"])) for r in found.withColumn("h", decontamination.hit_words("matches")).collect())
    assert mine == expected
    clean = decontamination.remove_contaminated(docs(spark, rows), benchmark, block_bytes=block_bytes)
    assert clean.columns == ["doc_id", "text", "n_words", "row"]
    assert clean.count() == sum(n for (_, _, h, _), n in expected.items() if not h)


def test_section_tokens_add_up(spark):
    rows = [(10, "one two\nthree  four\n\n\nfive"), (11, "é ñ\n日本\n")] + ODD
    counted = token_counts.count_section_tokens(docs(spark, rows), f"{VOCABULARY}.tiktoken").collect()
    tokenizer = Tokenizer.from_file(f"{VOCABULARY}.json")
    expected, mine = Counter(), Counter()
    for doc_id, text in rows:
        expected[doc_id] += len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    for row in counted:
        mine[row.doc_id] += row.n_tokens
    assert mine == expected


def test_personal_data_spans(spark):
    rows = [(10, "write to a@b.com_x@y.org, 1.2.3.4.5.6.7.8 or 999.1.1.1"), (11, "é😀 4111 1111 1111 1111, 4111111111111112 +1 (555) 123-4567")]
    rows += [(12, "a" * 3000 + "@b" + ".c" * 3000), (13, "phone 555-123-4567, on 2024-01-02")] + ODD
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs(spark, rows)).collect()}
    texts = dict(rows)
    kinds = {i: [(s.kind, texts[i][s.start : s.end]) for s in found[i].known] for i in (10, 11, 12, 13)}
    assert kinds[10] == [("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert kinds[11] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567")]
    assert [len(span) for _, span in kinds[12]] == [9002]
    assert "555-123-4567" in [rows[3][1][s.start : s.end] for s in found[13].learned]


def test_names_without_a_title(spark):
    """Names and numbers made up for the test."""
    rows = [(i, f"My name is Maria Lopez{i % 7 * 'a'}, from New York. Call 555-12{i % 10}-4567.") for i in range(40)]
    found = personal_data.find_personal_data(docs(spark, rows)).collect()
    texts = dict(rows)
    spans = [[texts[r.doc_id][s.start : s.end] for s in r.learned] for r in found]
    assert all(len(s) == 2 and s[0].startswith("Maria Lopez") and s[1].startswith("555-12") for s in spans)


def test_texts_full_of_personal_data(spark):
    """Positions and overlaps are right far into a text, and a long text takes little more than its share of the time."""
    line = "é a@b.com 1.2.3.4 555-123-4567 and 12.34.56.78 "
    start = time.monotonic()
    (row,) = personal_data.locate(docs(spark, [(1, line * 20_000)])).collect()
    assert time.monotonic() - start < 60
    emails, places = [s.start for s in row.known if s.kind == "email"], [s.start for s in row.known if s.kind == "ip"]
    assert emails == [len(line) * i + 2 for i in range(20_000)]
    assert places == [len(line) * i + at for i in range(20_000) for at in (10, 35)]
    assert [(s.start, s.value) for s in row.others] == [(len(line) * i + 18, "555-123-4567") for i in range(20_000)]


def test_licence_phrases_and_notices(spark):
    rows = [(10, "Released under the MIT License. under THE mit license"), (11, "licensed under the GNU General Public License, version 3")]
    found = {r.doc_id: r for r in licences.find_licences(docs(spark, rows + ODD)).collect()}
    assert (found[10].n_words, found[10].n_phrases, found[10].first_word, found[10].last_word) == (9, 2, 1, 5)
    assert (found[11].n_phrases, found[11].labels, found[2].labels, found[1].n_words, found[2].score) == (0, ["gpl"], [], 0, 0.0)


def test_similar_licences_are_told_apart(spark):
    notices = {
        "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "cc-by-sa": "Text is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License",
        "cc-by-nc": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "cc-by-nc-sa": "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "gpl": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "lgpl": "redistribute it and/or modify it under the terms of the GNU Lesser General Public License, as published by the Free Software Foundation",
        "agpl": "Licensed under the GNU Affero General Public License v3",
        "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    }
    labels = list(notices)
    rows = [(i, notices[label]) for i, label in enumerate(labels)]
    # Words repeated on neighbouring diagonals are no larger part of a notice.
    rows += [(90, "licensed under the licensed under the licensed under the licensed under the rules"), (91, " and ".join([notices["lgpl"], notices["gpl"]]))]
    found = {r.doc_id: r.labels for r in licences.find_licences(docs(spark, rows)).collect()}
    assert found == {**{i: [label] for i, label in enumerate(labels)}, 90: [], 91: ["gpl", "lgpl"]}


def test_secrets_of_known_and_learned_forms(spark):
    rng = random.Random(3)
    tokens = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    rows = [(i, f'see token = "{t}" in release-{i}.2024') for i, t in enumerate(tokens)] + ODD[:4]
    table = docs(spark, rows)
    formats = secrets.learn_formats(table)
    assert formats.gain("A1B2" * 9 + tokens[0][:4]) < formats.gain(tokens[0])
    masked = secrets.mask_secrets(table)
    assert masked.columns == table.columns
    assert masked.where("text LIKE '%[secret]%'").count() == 60
    assert masked.where("text LIKE '%release-%'").count() == 60


def test_secrets_without_a_known_form(spark):
    """Credentials made up for the test: 100 labelled ones, of which 20 stand bare elsewhere too, and 20 only bare ones."""
    rng = random.Random(4)
    tokens = ["".join(rng.choice("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") for _ in range(32)) for _ in range(120)]
    rows = [(i, f"password={t} for release-{i}.2024") for i, t in enumerate(tokens[:100])]
    rows += [(200 + i, f"use {t} for order-number-{i}") for i, t in enumerate(tokens[80:])]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs(spark, rows)).collect()}
    assert sum(masked[200 + i] == f"use [secret] for order-number-{i}" for i in range(40)) >= 36
    assert all(masked[i] == f"[secret] for release-{i}.2024" for i in range(100))


def test_secrets_of_letters_only_and_texts_full_of_them():
    """Tokens made up for the test: capitals for credentials, small letters for ordinary words."""
    rng = random.Random(6)
    made = ["".join(rng.choice(kinds) for _ in range(24)) for kinds in ["ABCDEFGHIJKLM", "nopqrstuvwxyz"] for _ in range(60)]
    formats = secrets.SecretFormats(made[:50], made[60:110])
    assert sum(map(formats.is_secret, made[50:60])) >= 8 and not any(map(formats.is_secret, made[110:]))
    text = " ".join([f"password={made[0]} {made[1]} ------------- x"] * 20_000)
    known = secrets.known_secrets(text)
    found = [token.group() for token in secrets._candidates(text, known)]
    assert len(known) == 20_000 and set(found) == {made[1]} and len(found) == 20_000


def test_quality_rules_count_and_learn(spark):
    line = " ".join(words_of(5, 12))
    rows = [(i, " ".join(words_of(i, 40))) for i in range(200)] + [(300 + i, "# ".join(words_of(i, 40))) for i in range(100)]
    rows += [(500, f"{line}\n{line}\nother")] + ODD
    table = docs(spark, rows).select("doc_id", "text")
    measured = quality_rules.measure(table)
    one = measured.where("doc_id = 500").first()
    assert (one.n_words, one.n_dup_lines, one.n_repeat_words) == (25, 1, 24)
    labels = spark.createDataFrame([(i, int(i < 300)) for i, _ in rows[:300]], "doc_id long, quality int")
    kept = quality_rules.keep_good_documents(docs(spark, rows), labels)
    assert kept.columns == ["doc_id", "text", "n_words", "row"]
    assert {r.doc_id for r in kept.collect()} == {*range(200)}


def test_compression_score_separates_unseen_texts(spark):
    rows = [(i, " ".join(words_of(i, 80))) for i in range(200)] + [(300 + i, "!! ".join(words_of(i, 80)).upper()) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i < 300)) for i, _ in rows if i % 2], "doc_id long, quality int")
    table = docs(spark, rows + ODD).select("doc_id", "text")
    scored = compression.score_quality(table, compression.learn_quality(table, labels)).collect()
    unseen = [((r.score >= 0.5) == (r.doc_id < 300)) for r in scored if r.doc_id is not None and r.doc_id % 2 == 0 and r.doc_id not in (2, 4)]
    assert sum(unseen) / len(unseen) > 0.95
    assert len(scored) == len(rows) + len(ODD)


def test_ids_around_the_end_of_text_token():
    rng = random.Random(5)
    parts = [END_OF_TEXT, END_OF_TEXT, "<|endoftext", "|>", " ", "  ", "\n", "\u00a0", "word", "it's", "é", "12", ".", "\t"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(f"{VOCABULARY}.json")
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder = TextEncoder(f"{VOCABULARY}.tiktoken")
    for _ in range(2):  # the second time, words are known
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
