"""Reject poor documents by rules that people can read.

Each rule is a conjunction of thresholds on simple measures of a text, such as
"symbols per character above 0.04 and mean word length above 7".  Rules are
learned from labelled documents by sequential covering: grow one rule until it
holds for hardly any good document, prune it on documents kept apart, set
aside what it covers, and start on the next.  Counting is done by Spark, and
the finished list is one Spark conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.tables import free_name, materialise

#: Documents of fewer words fail, and so do those of which repeated windows make up more than this percentage.
LEAST_WORDS = 10
MOST_REPEATED = 20
WINDOW_WORDS = 5

#: Thresholds tried for each measure, conditions in a rule, and rules in a list, at most.
THRESHOLDS = 24
CONDITIONS = 3
RULES = 12
#: A rule must be right for this share of the documents that it rejects among those kept apart.
PRECISION = 0.9

_WORD = r"[^\x20\x09-\x0D]+"

#: What rules may look at, as functions of the counts of ``measure``.
MEASURES = {
    "words": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    held = F.lit(True)
    for condition in rule:
        held &= condition.column()
    return held


def rejecting_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that holds, or null."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(_holds(rule), " and ".join(map(str, rule))).otherwise(verdict)
    return verdict


def _without_spaces(text: Column) -> Column:
    for space in " \n\r\t\v\f":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``COUNTS`` of every text.  Words are runs of anything but white space; null is an empty text.

    ``n_repeat_words`` are the words inside windows of five words that occur
    more than once in the text, ``n_dup_lines`` the lines with a word that
    equal an earlier one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes, windows, ordered = (free_name(docs, name) for name in ("_hashes", "_windows", "_ordered"))
    lined = free_name(docs, "_lines")
    docs = docs.withColumns(
        {
            hashes: F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), lambda word: F.xxhash64(word)),
            lined: lines,
            "word_chars": F.length(_without_spaces(text)).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
            "n_marks": F.regexp_count(text, F.lit("!")).cast("long"),
        }
    )
    rest = ", ".join(f"get(`{hashes}`, i + {k})" for k in range(1, WINDOW_WORDS))
    docs = docs.withColumns(
        {
            "n_words": F.size(hashes).cast("long"),
            "n_lines": F.size(lined).cast("long"),
            "n_dup_lines": (F.size(lined) - F.size(F.array_distinct(lined))).cast("long"),
            windows: F.expr(
                f"transform(slice(`{hashes}`, 1, greatest(size(`{hashes}`) - {WINDOW_WORDS - 1}, 0)), (x, i) -> xxhash64(x, {rest}))"
            ),
        }
    )
    # Windows with their places, sorted by hash so that equal ones are neighbours; only needed where some are equal.
    docs = docs.withColumn(
        ordered,
        F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.expr(f"sort_array(transform(`{windows}`, (x, i) -> struct(x AS x, i AS i)))"),
        ),
    )
    repeated = f"""
        sort_array(transform(
            filter(`{ordered}`, (w, k) -> w.x <=> get(`{ordered}`, k - 1).x OR w.x <=> get(`{ordered}`, k + 1).x),
            w -> w.i))"""
    covered = f"""
        aggregate({repeated}, struct(0 AS reach, 0L AS total),
            (a, i) -> struct(i + {WINDOW_WORDS} AS reach, a.total + i + {WINDOW_WORDS} - greatest(a.reach, i) AS total),
            a -> a.total)"""
    docs = docs.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0)).cast("long"))
    return docs.drop(hashes, lined, windows, ordered)


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def learn_rules(measured: DataFrame, labels: DataFrame, label: str = "quality") -> list[Rule]:
    """Learn an ordered list of rules that reject documents labelled 0 and spare those labelled 1.

    ``measured`` has ``doc_id`` and the ``COUNTS``; labels with a null are left
    out.  Only counts per measure and threshold reach the driver.  Without
    labelled documents, or if no rule is precise enough, the list is empty.
    """
    names = list(MEASURES)
    values = F.array(*[F.expr(MEASURES[name]).cast("double") for name in names])
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("good"))
    rows = measured.join(known, "doc_id").select(
        *COUNTS, values.alias("measures"), "good", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("apart")
    )
    rows = materialise(rows, "labelled-measures")
    steps = [k / (THRESHOLDS + 1) for k in range(1, THRESHOLDS + 1)]
    cuts = rows.agg(*[F.percentile_approx(F.col("measures")[k], steps, 10_000).alias(f"c{k}") for k in range(len(names))]).first()
    thresholds = [sorted(set(cut or [])) for cut in cuts]
    if not any(thresholds):
        return []
    # The number of thresholds below a value is its bin.
    bins = F.array(*[sum((F.col("measures")[k] > c).cast("int") for c in cut) for k, cut in enumerate(thresholds)])
    binned = materialise(rows.withColumn("bins", bins).drop("measures"), "binned-measures")

    rules: list[Rule] = []
    while len(rules) < RULES:
        left = binned.where(~F.coalesce(rejecting_rule(rules).isNotNull(), F.lit(False)))
        rule = _grow(left.where(~F.col("apart")), names, thresholds)
        rule = _prune(left.where("apart"), rule)
        if not rule:
            break
        rules.append(rule)
    return rules


def _grow(rows: DataFrame, names: list[str], thresholds: list[list[float]]) -> Rule:
    """Add the condition of greatest information gain until no good document is covered or none gains."""
    rule: Rule = ()
    while len(rule) < CONDITIONS:
        counted = (
            rows.where(_holds(rule))
            .select("good", F.posexplode("bins").alias("measure", "bin"))
            .groupBy("measure", "bin")
            .agg(F.sum(1 - F.col("good")).alias("bad"), F.sum("good").alias("good"))
            .collect()
        )
        first = [r for r in counted if r.measure == 0]
        bad, good = sum(r.bad for r in first), sum(r.good for r in first)
        if not bad or not good:
            break
        best, choice = 1e-9, None
        for k, name in enumerate(names):
            for at, threshold in enumerate(thresholds[k]):
                for above in (True, False):
                    inside = [r for r in counted if r.measure == k and (r.bin > at) == above]
                    b, g = sum(r.bad for r in inside), sum(r.good for r in inside)
                    if b:
                        gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good)))
                        if gain > best:
                            best, choice = gain, Condition(name, above, threshold)
        if choice is None:
            break
        rule += (choice,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The beginning of the rule that does best on documents it hasn't seen; empty if none is precise enough."""
    if not rule:
        return ()
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    counts = rows.agg(*[F.count(F.when(_holds(s) & (F.col("good") == k), 1)) for s in starts for k in (0, 1)]).first()
    best, choice = 0, ()
    for start, bad, good in zip(starts, counts[::2], counts[1::2], strict=True):
        if bad and bad / (bad + good) >= PRECISION and bad - good > best:
            best, choice = bad - good, start
    return choice


def judge(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (the learned rule that holds, or null) and ``kept`` to measured documents."""
    judged = measured.withColumns({"base_failed": base_failed(), "rejected_by": rejecting_rule(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base limits and every learned rule, with their columns as they are.

    Needs ``doc_id`` and ``text``.  Null and empty texts are too short and go;
    repeated rows are judged alike.
    """
    rules = learn_rules(materialise(measure(docs.select("doc_id", "text")).drop("text"), "measures"), labels)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    # A filter on "kept" would be moved below the measures and compute them anew at every use; rows out of a list are not.
    kept = F.when(F.col("kept"), F.array("doc"))
    return judge(measure(whole), rules).select(F.explode(kept).alias("doc")).select("doc.*")
