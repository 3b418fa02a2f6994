"""Find personal data in texts, with labelers that are weighed by how far they can be trusted.

Fixed patterns find addresses, numbers and the like.  Other candidates are
judged by several weak labelers: the form of the span, word lists, and the
words before it.  None is reliable alone and no text is labelled.
Expectation-maximisation over the votes estimates how often each labeler is
right, and the expected labels then train a classifier of the span's features.
All of it is Spark expressions; only counts of vote patterns reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.tables import free_name, materialise

#: The fixed patterns in the order of their kinds.  Repetition never gives back what it took, so long texts are safe;
#: a match starts at the first character of a run, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Common first names of several languages.
FIRST_NAMES = (
    "Ahmed Alice Ali Amanda Amy Ana Andrea Andrew Anna Anne Anthony Antonio Barbara Ben Beatriz Brian Carlos Carol Catherine Charles Chen Chris "
    "Christian Christopher Claire Claudia Daniel David Deborah Diego Elena Elizabeth Emily Emma Eric Fatima Fernando Francisco Frank Gabriel George "
    "Hannah Hans Helen Henry Ivan Jack James Jan Jane Jason Jean Jennifer Jessica Joan Johan John Jorge Jose Joseph Juan Julia Julie Karen Karl "
    "Katherine Kevin Klaus Laura Linda Lisa Lucas Lucia Luis Manuel Marco Margaret Maria Marie Mark Marta Martin Mary Matthew Michael Michelle "
    "Miguel Mohammed Monica Nancy Nicole Olga Oliver Pablo Patricia Patrick Paul Paula Pedro Peter Pierre Priya Rachel Rafael Raj Rebecca Richard "
    "Robert Rosa Ruth Sandra Sara Sarah Simon Sofia Sophie Stefan Stephen Steven Susan Thomas Victor William Yuki"
).split()
_TITLE = "(?:Mr|Mrs|Ms|Dr|Prof)"
_NAME = f"(?:{'|'.join(FIRST_NAMES)})"
#: Other candidates: numbers in groups, names after a title, and common first names with a surname.
CANDIDATE = (
    r"(?<![\p{L}\p{N}])(?:[0-9]{2,5}+(?:[-/.\x20][0-9]{2,5}+){2,4}+"
    rf"|{_TITLE}\.?\x20\p{{Lu}}\p{{Ll}}++(?:\x20\p{{Lu}}\p{{Ll}}++)?+"
    # Most words are ruled out before the list of names is gone through.
    rf"|(?=\p{{Lu}}\p{{Ll}}++\x20\p{{Lu}}\p{{Ll}}){_NAME}\x20\p{{Lu}}\p{{Ll}}++)(?![\p{{L}}\p{{N}}])"
)
#: Characters before a candidate in which the context labeler looks for its words.
CONTEXT_CHARS = 30

#: Spans gathered in one list before lists are joined.
_LIST_SPANS = 256

#: Weak labelers: an expression on a candidate ``c`` (value, before) that is true, false, or null for no opinion.
LABELERS = {
    "form": r"""CASE WHEN c.value RLIKE '^[0-9]{3}[- ][0-9]{2}[- ][0-9]{4}$|^[0-9]{3}[-. ][0-9]{3}[-. ][0-9]{4}$|^(Mr|Mrs|Ms|Dr|Prof)[. ]' THEN true
                     WHEN c.value RLIKE '^[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}$|^[0-9]{2}[-/.][0-9]{2}[-/.][0-9]{4}$' THEN false END""",
    "names": f"""CASE WHEN c.value RLIKE '(^| ){_NAME}( |$)' THEN true END""",
    "context": r"""CASE WHEN c.before RLIKE '(?i)(phone|tel|call|mobile|fax|ssn|security|passport|account|contact|name|is)[^a-z0-9]*$' THEN true
                        WHEN c.before RLIKE '(?i)(version|release|isbn|pages?|chapter|figure|order|item|date|on)[^a-z0-9]*$' THEN false END""",
    "length": r"""CASE WHEN c.value RLIKE '[0-9]' THEN length(regexp_replace(c.value, '[^0-9]', '')) BETWEEN 9 AND 12 END""",
}
#: What the final classifier knows of a candidate.
FEATURES = {
    "digits": "least(length(regexp_replace(c.value, '[^0-9]', '')), 20)",
    "separator": "regexp_extract(c.value, '[^0-9A-Za-z]', 0)",
    "title": f"c.value RLIKE '^{_TITLE}[. ]'",
    "word_before": "lower(regexp_extract(c.before, '([A-Za-z]{2,12})[^A-Za-z0-9]*$', 1)) IN ('phone', 'tel', 'call', 'ssn', 'name', 'contact')",
}


def locate(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the text by ``known`` (spans of the fixed patterns by kind) and ``others`` (further candidates)."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    # A text without the character that every match has needs no search.
    needs = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "[+]", "other": r"[0-9]|\p{Lu}\p{Ll}+\.?\x20\p{Lu}"}
    valid = {
        "email": "true",
        "ip": rf"p.m RLIKE '^{_BYTE}([.]{_BYTE}){{3}}$'",
        "card": "length(regexp_replace(p.m, '[^0-9]', '')) BETWEEN 16 AND 19 AND luhn_check(regexp_replace(p.m, '[^0-9]', ''))",
        "phone": "length(regexp_replace(p.m, '[^0-9]', '')) BETWEEN 8 AND 15",
        "other": "true",
    }
    pieces, spans, covers = {}, {}, {}
    for kind, pattern in {**PATTERNS, "other": CANDIDATE}.items():
        name = free_name(docs, f"_{kind}")
        between = F.split(text, pattern, -1)
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        pieces[name] = F.when(text.rlike(needs[kind]), F.zip_with(between, found, lambda s, m: F.struct(s.alias("s"), m.alias("m"))))
        span = f"'{kind}' AS kind, b.at + length(p.s) AS start, b.at + length(p.s) + length(p.m) AS end"
        if kind == "other":
            span += f", p.m AS value, right(p.s, {CONTEXT_CHARS}) AS before"
        spans[name] = F.expr(_spans_of(name, span, valid[kind], "'' AS value, '' AS before" if kind == "other" else ""))
        if kind != "other":
            covers[name] = f"""array_join(transform(`{name}`, p -> concat(repeat('0', length(p.s)),
                repeat(IF(p.m IS NOT NULL AND {valid[kind]}, '1', '0'), coalesce(length(p.m), 0)))), '')"""
    located = docs.withColumns(pieces).drop(text_column)
    # One byte for each character of the text, '1' inside known spans: looking up a candidate takes the time of its length.
    masks = F.expr(f"array({', '.join(f'CAST({cover} AS BINARY)' for cover in covers.values())})")
    *known, other = pieces
    mask = free_name(located, "_masks")
    located = located.withColumn(mask, F.when(F.col(other).isNotNull(), masks)).withColumns(spans)
    nothing = {name: F.coalesce(name, F.expr("array()")) for name in pieces}
    free = f"""element_at(transform(array(`{mask}`), ms -> filter(`{other}`, c ->
        NOT exists(ms, m -> m IS NOT NULL AND contains(CAST(substring(m, c.start + 1, c.end - c.start) AS STRING), '1')))), 1)"""
    located = located.withColumn(other, F.expr(free))
    return located.withColumns({"known": F.concat(*[nothing[name] for name in known]), "others": nothing[other]}).drop(*pieces, mask)


def _spans_of(pieces: str, span: str, valid: str, more: str) -> str:
    """An expression for the valid spans among ``pieces``: an array of the text before each match (s) and the match (m).

    Positions are running sums.  Appending to an array copies it, so spans are
    gathered in short lists, which are joined at the end.
    """
    none = ", ".join(filter(None, ["'' AS kind, 0 AS start, 0 AS end", more]))
    no_spans = f"filter(array(struct({none})), x -> false)"
    # What follows the last match has no match of its own.
    matches = f"filter(`{pieces}`, p -> p.m IS NOT NULL)"
    part = f"""aggregate(part, struct(a.at AS at, {no_spans} AS spans),
        (b, p) -> struct(b.at + length(p.s) + length(p.m) AS at, IF({valid}, concat(b.spans, array(struct({span}))), b.spans) AS spans))"""
    return f"""element_at(transform(array({matches}), ps -> aggregate(
        transform(sequence(0, size(ps) div {_LIST_SPANS}), i -> slice(ps, i * {_LIST_SPANS} + 1, {_LIST_SPANS})),
        struct(0 AS at, filter(array({no_spans}), x -> false) AS lists),
        (a, part) -> element_at(transform(array({part}), r -> struct(r.at AS at, concat(a.lists, array(r.spans)) AS lists)), 1),
        a -> flatten(a.lists))), 1)"""


def estimate_reliability(patterns: list[tuple[tuple[bool | None, ...], int]], steps: int = 100) -> list[float]:
    """For each pattern of votes and its count, the chance that its spans are personal data.

    Expectation-maximisation: labelers are as reliable as they agree with the
    expected labels, and expected labels follow the reliable labelers.
    """
    if not patterns:
        return []
    labelers, prior = len(patterns[0][0]), 0.5
    right = [{True: 0.8, False: 0.8} for _ in range(labelers)]
    chances = []
    for _ in range(steps):
        chances = []
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior))
            for vote, known in zip(votes, right, strict=True):
                if vote is not None:
                    yes, no = (known[True], 1 - known[False]) if vote else (1 - known[True], known[False])
                    odds += math.log(yes / no)
            chances.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
        total = sum(n for _, n in patterns)
        prior = (1 + sum(p * n for p, (_, n) in zip(chances, patterns, strict=True))) / (2 + total)
        for j, known in enumerate(right):
            for truth in (True, False):
                weights = [((p if truth else 1 - p) * n, votes[j]) for p, (votes, n) in zip(chances, patterns, strict=True)]
                voted = sum(w for w, vote in weights if vote is not None)
                # Eight imagined votes, most of them right, hold a labeler with few votes near its start.
                known[truth] = (6.4 + sum(w for w, vote in weights if vote is truth)) / (8 + voted)
    return chances


def learn_span_classifier(located: DataFrame) -> str:
    """A Spark condition on a candidate ``c``, learned from the votes on all candidates."""
    spans = located.select(F.explode("others").alias("c"))
    counted = spans.groupBy(
        *[F.expr(vote).alias(f"v_{name}") for name, vote in LABELERS.items()], *[F.expr(f).cast("string").alias(name) for name, f in FEATURES.items()]
    ).count()
    # At most three votes for each labeler times the few values of the features.
    rows = counted.collect()
    votes = [(tuple(row[f"v_{name}"] for name in LABELERS), row["count"]) for row in rows]
    chances = estimate_reliability(votes)
    if not rows:
        return "false"
    personal = sum(p * row["count"] for p, row in zip(chances, rows, strict=True))
    total = sum(row["count"] for row in rows)
    score = [repr(math.log((personal + 0.5) / (total - personal + 0.5)))]
    for name, feature in FEATURES.items():
        cases = []
        for value in sorted({row[name] for row in rows if row[name] is not None}):
            own = [(p * row["count"], row["count"]) for p, row in zip(chances, rows, strict=True) if row[name] == value]
            yes, n = sum(a for a, _ in own), sum(b for _, b in own)
            weight = math.log((yes + 0.5) / (personal + 1)) - math.log((n - yes + 0.5) / (total - personal + 1))
            quoted = value.replace("\\", "\\\\").replace("'", "\\'")
            cases.append(f"WHEN '{quoted}' THEN {weight!r}D")
        score.append(f"CASE CAST({feature} AS STRING) {' '.join(cases)} ELSE 0D END")
    return f"({' + '.join(score)}) > 0"


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The columns of ``docs`` without the text, with ``known`` and ``learned`` spans of personal data.

    Spans are structs (kind, start, end) in code points, the end exclusive.
    ``known`` holds the valid matches of ``PATTERNS`` by kind, then by start;
    ``learned`` the further candidates that the trained classifier accepts,
    of kind ``other``.  Null and empty texts have none; repeated rows are
    treated alike.  Columns of ``docs`` called ``known``, ``learned`` or
    ``others`` are replaced or left out.
    """
    located = materialise(locate(docs, text_column), "personal-data")
    accepted = f"filter(others, c -> {learn_span_classifier(located)})"
    learned = F.expr(f"transform({accepted}, c -> struct(c.kind AS kind, c.start AS start, c.end AS end))")
    return located.withColumn("learned", learned).drop("others")
