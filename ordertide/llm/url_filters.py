"""Allow or block URLs by lists of host and path rules, and by words in host names.

Every URL is expanded into expressions: the ends of its host joined with the
beginnings of its path, in those sizes that occur among the rules, and the
words of its host.  Expressions meet the rules in a join on short prefixes of
their digests.  The full digests then confirm a match, and the longest rule
that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import materialise

#: Words that mark a host as spam, where no rule fits.
BLOCKED_WORDS = ("adult", "bet", "casino", "escort", "loan", "pills", "poker", "porn", "replica", "sex", "spam", "viagra", "xxx")
#: Hex digits of a digest that the join compares.
PREFIX_DIGITS = 8
#: A rule that fits very many URLs is met in this many groups.
SALTS = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules (verdict, host, path) as a table for :func:`judge_urls`."""
    names = ("verdict", "host", "path")
    made = [F.struct(*[F.lit(v).alias(n) for v, n in zip(rule, names, strict=True)]) for rule in rules]
    empty = "array<struct<verdict:string,host:string,path:string>>"
    return spark.range(1).select(F.inline(F.array(*made).cast(empty)))


def _labels(host: Column) -> Column:
    return F.split(host, r"\.", -1)


def _expressions(rules: DataFrame) -> Column:
    """All expressions of a URL (columns ``host`` and ``path``) that could be one of ``rules`` or a word of a host."""
    shape = F.struct(F.size(_labels(F.col("host"))).alias("labels"), F.length("path").alias("chars"))
    # One entry for each combination of host depth and path length among the rules.
    shapes = sorted(rules.select(shape.alias("s")).distinct().select("s.*").collect())
    labels, words = _labels(F.col("host")), F.split("host", "[^a-z0-9]+")
    made = [
        F.when(
            (F.size(labels) >= n) & (F.length("path") >= chars) & (F.col("host") != ""),
            F.concat(F.array_join(F.slice(labels, -n, n), "."), F.substring("path", 1, chars)),
        )
        for n, chars in shapes
    ]
    return F.array_distinct(F.concat(F.array_compact(F.array(*made).cast("array<string>")), F.transform(words, _word)))


def _word(word: Column) -> Column:
    """The expression of a host's word; those of addresses never begin with a slash."""
    return F.concat(F.lit("//"), word)


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", blocked_words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_word`` to every row of ``pages``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and
    ``path``.  A rule fits its host and all subdomains, if the path begins
    with the rule's.  The longest rule wins, then the longer host, then a
    block.  ``rule`` is its host and path, null if none fits.  Then a host
    with one of ``blocked_words`` between its dots and hyphens is blocked, and
    anything else is allowed.  Null URLs and those without ``://`` have an
    empty host and path and are allowed.  Repeated rows are judged alike, an
    empty table gives no rows, and existing columns of the new names are
    replaced.  Pass only the columns that are needed: all are written once.
    """
    rules = rules.select("verdict", F.translate("host", _UPPER, _LOWER).alias("host"), "path").where("host != ''")
    url = F.col(f"`{url_column}`").cast("string")
    numbered = pages.select(F.struct("*").alias("row"), url_host(url).alias("host"), url_path(url).alias("path"))
    numbered = materialise(numbered.withColumn("number", F.monotonically_increasing_id()), "urls")

    address = F.concat("host", "path")
    strength = F.struct(F.length(address), F.length("host"), (F.col("verdict") == "block").cast("int"))
    words = rules.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, blocked_words)).cast("array<string>")).alias("word"))
    known = rules.select(address.alias("text"), F.struct(strength.alias("strength"), address.alias("rule"), "verdict").alias("rule"), F.lit(None).cast("string").alias("word"))
    known = known.unionByName(words.select(_word(F.col("word")).alias("text"), "word"), allowMissingColumns=True)
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    known = known.select("rule", "word", F.sha2("text", 256).alias("full"), salts).withColumn("prefix", F.left("full", F.lit(PREFIX_DIGITS)))

    made = numbered.select("number", (F.col("number") % SALTS).cast("int").alias("salt"), F.explode(_expressions(rules)).alias("text"))
    made = made.select("number", "salt", F.sha2("text", 256).alias("digest")).withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS)))
    found = made.join(known, ["prefix", "salt"]).where("digest = full").groupBy("number").agg(F.max("rule").alias("rule"), F.min("word").alias("word"))

    new = ("host", "path", "rule", "verdict", "blocked_word")
    kept = [F.col(f"row.`{c}`") for c in pages.columns if c.lower() not in new]
    word = F.when(F.col("rule").isNull(), F.col("word"))
    verdict = F.coalesce("rule.verdict", F.when(word.isNotNull(), "block").otherwise("allow"))
    judged = numbered.join(found, "number", "left")
    return judged.select(*kept, "host", "path", F.col("rule.rule").alias("rule"), verdict.alias("verdict"), word.alias("blocked_word"))
