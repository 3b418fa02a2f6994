"""Find licence texts and notices in documents.

Every run of three words of every document is joined to the places where it
stands in the licence templates.  Each pair votes for a diagonal: the offset
between document and template.  A template quoted word for word has all its
votes on one diagonal; one with words added or left out has them on
neighbouring diagonals, which are merged.  A match is verified by the places
of the template that it covers: most of them, and all that name the licence.
So a notice of one licence is no notice of another with a similar name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.words import hash_words, slices

GRAM_WORDS = 3
#: Share of a notice's word runs that must be found near one diagonal.
LEAST_SHARE = 0.6
#: Diagonals at most this many words apart are one match.
SHIFT_WORDS = 4

#: Phrases that name a licence; they count where they stand word for word.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Sentences of common licences: the label, the words that name the licence (none in texts that don't name it), and the
#: sentence around them.  One counts where most of it is found, with all words of the name.
NOTICES = [
    (
        "mit",
        "",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
    ),
    ("isc", "", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    (
        "bsd",
        "",
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to",
    ),
    ("unlicense", "", "this is free and unencumbered software released into the public domain"),
    (
        "apache-2",
        "apache license version 2",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    ),
    ("mpl-2", "mozilla public license v 2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    (
        "epl",
        "eclipse public license",
        "this program and the accompanying materials are made available under the terms of the eclipse public license",
    ),
]
GNU_LICENCES = {"gpl": "gnu general public license", "lgpl": "gnu lesser general public license", "agpl": "gnu affero general public license"}
NOTICES += [(label, name, f"licensed under the {name}") for label, name in GNU_LICENCES.items()]
NOTICES += [
    (label, name, f"redistribute it and or modify it under the terms of the {name} as published by the free software foundation")
    for label, name in GNU_LICENCES.items()
]
CREATIVE_COMMONS = {
    "cc-by": "attribution",
    "cc-by-sa": "attribution sharealike",
    "cc-by-nc": "attribution noncommercial",
    "cc-by-nd": "attribution noderivatives",
    "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
}
NOTICES += [
    (label, f"commons {name} {version.split()[0]}", f"licensed under a creative commons {name} {version} license")
    for label, name in CREATIVE_COMMONS.items()
    for version in ("4 0 international", "3 0 unported")
]
#: Stands after the last word run of each document, so that documents without any match are kept by the join.
_END = -1


def _template_runs() -> list[tuple[int, int, str | None, bool, int, int, int]]:
    """Each word run of each template: its hash, template, label, whether it is a phrase, its place, the number of runs, and the name's places as bits."""
    rows = [(_END, -1, None, False, 0, 0, 0)]
    templates = [(label, "", text) for label, text in PHRASES] + NOTICES
    for number, (label, name, text) in enumerate(templates):
        words = hash_words(pa.array([text]), "plain")
        runs = words.grams(GRAM_WORDS)[: len(words.hashes) - GRAM_WORDS + 1].view(np.int64)
        if len(runs) > 63:
            raise ValueError(f"Too long for a set of places in 64 bits: {text}")
        first = len(text[: text.index(name)].split())
        named = sum(1 << place for place in range(first, first + len(name.split()) - GRAM_WORDS + 1))
        rows += [(int(run), number, label, number < len(PHRASES), place, len(runs), named) for place, run in enumerate(runs)]
    return rows


def find_licences(docs: DataFrame) -> DataFrame:
    """For every document, the licences that its text names or quotes.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Words are runs
    of digits, letters and non-ASCII characters, A-Z in lower case.  Returns
    ``doc_id``, ``n_words``, ``n_phrases`` (places of all ``PHRASES``),
    ``first_word`` and ``last_word`` (the first and last such place, null
    without one), ``phrase_labels`` and ``labels`` (with those of notices; both
    sorted arrays) and ``score`` (the largest share of a template found, 0
    without a label).  Null and empty texts have no words; repeated rows come
    back each; an empty table gives no rows.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part.column("text"), "plain")
                hashes = words.grams(GRAM_WORDS).view(np.int64)
                # Each document keeps one place for each word, and gets one more for the end.
                ends = words.first[1:]
                held = np.insert(hashes, ends, _END)
                text = words.text_of_word()
                cut = np.arange(len(hashes)) + GRAM_WORDS > words.first[text + 1]
                held[np.flatnonzero(cut) + text[cut]] = 0
                bounds = words.first + np.arange(len(words.first))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(held))
                ids = pa.array(row + np.arange(part.num_rows))
                row += part.num_rows
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, lists], ["doc_id", "row", "runs"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    placed = docs.select("doc_id", "text").mapInArrow(runs, f"doc_id {id_type}, row long, runs array<long>")
    templates = docs.sparkSession.createDataFrame(
        _template_runs(), "run long, template int, label string, phrase boolean, place int, total int, named long"
    )
    # The templates are the few constants above.
    votes = placed.select("doc_id", "row", F.posexplode("runs").alias("word", "run")).join(F.broadcast(templates), "run")

    diagonal = ["doc_id", "row", "template", "label", "phrase", "total", "named"]
    # The places found are kept as bits, so one that is found on two diagonals counts once.
    places = F.expr("bit_or(shiftleft(1L, place))").alias("places")
    votes = votes.groupBy(*diagonal, (F.col("word") - F.col("place")).alias("start")).agg(places)
    along = Window.partitionBy("row", "template").orderBy("start")
    apart = F.col("phrase") | (F.col("start") - F.lag("start").over(along) > SHIFT_WORDS)
    votes = votes.withColumn("match", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
    matches = votes.groupBy(*diagonal, "match").agg(F.min("start").alias("start"), F.bit_or("places").alias("places"))
    matches = matches.withColumn("share", F.bit_count("places") / F.nullif("total", F.lit(0)))

    whole = F.col("phrase") & (F.col("share") == 1)
    named = F.col("places").bitwiseAND(F.col("named")) == F.col("named")
    good = whole | ((F.col("total") > 0) & ~F.col("phrase") & (F.col("share") >= LEAST_SHARE) & named)
    return (
        matches.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max(F.when(F.col("template") == -1, F.col("start"))).cast("long").alias("n_words"),
            F.count(F.when(whole, 1)).alias("n_phrases"),
            F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
            F.sort_array(F.collect_set(F.when(whole, F.col("label")))).alias("phrase_labels"),
            F.sort_array(F.collect_set(F.when(good, F.col("label")))).alias("labels"),
            F.coalesce(F.max(F.when(good, F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
