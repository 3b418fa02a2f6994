"""Find credentials in texts, by known forms and by formats learned from them.

From credentials of known forms, grammar inference learns what credentials
look like: their characters' classes make a prefix tree, whose states are
merged where the continuations seen from them could be the same by chance.
The result is a probabilistic automaton.  Another one, learned from ordinary
tokens, is its opponent.  Every long enough token of a text is a candidate,
and counts as a secret if the first automaton explains it much better than the
second.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.tables import free_name, materialise

#: The known forms, in the order in which equal starts are listed: pattern, group to measure, least length.
FORMS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        1,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Credentials, ordinary tokens with a digit, and others, that the automata learn from at most.
SAMPLE = 1000
#: Longest token that they learn from; longer ones are judged too.
LEARNED_CHARS = 200
#: Least length of a candidate.
TOKEN_CHARS = 12
#: How unlikely (per test) a difference must be by chance before two states stay apart.
ALPHA = 0.05

_TOKEN = re.compile(rf"[A-Za-z0-9+/_.=-]{{{TOKEN_CHARS},}}")
_SIGNS = "+/_.=-"
_CLASSES = {
    **dict.fromkeys("0123456789", "d"),
    **dict.fromkeys("abcdef", "x"),
    **dict.fromkeys("ghijklmnopqrstuvwxyz", "l"),
    **dict.fromkeys("ABCDEF", "X"),
    **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "L"),
}
_CLASS_OF = {ord(character): kind for character, kind in _CLASSES.items()}
_SYMBOLS = 12

SPANS = "array<struct<kind:string,start:int,end:int>>"


class Automaton:
    """A deterministic probabilistic automaton over character classes."""

    def __init__(self, examples: list[str]) -> None:
        self.visits, self.ends, self.next = [0], [0], [{}]
        for example in examples:
            self._add(example.translate(_CLASS_OF))
        self._merge_states()
        self._costs = [
            {symbol: -math.log((self.visits_to(state, symbol) + 0.1) / (self.visits[state] + 0.1 * _SYMBOLS)) for symbol in self.next[state]}
            for state in range(len(self.next))
        ]
        self._unseen = [-math.log(0.1 / (visits + 0.1 * _SYMBOLS)) for visits in self.visits]

    def _add(self, word: str) -> None:
        state = 0
        self.visits[0] += 1
        for symbol in word:
            if symbol not in self.next[state]:
                self.next[state][symbol] = [len(self.next), 0]
                self.next.append({})
                self.visits.append(0)
                self.ends.append(0)
            self.next[state][symbol][1] += 1
            state = self.next[state][symbol][0]
            self.visits[state] += 1
        self.ends[state] += 1

    def visits_to(self, state: int, symbol: str) -> int:
        return self.next[state].get(symbol, (0, 0))[1]

    def _differ(self, k: int, n: int, m: int, o: int) -> bool:
        """Hoeffding's bound: could the shares k / n and m / o come from one probability?"""
        return n > 0 < o and abs(k / n - m / o) > math.sqrt(0.5 * math.log(2 / ALPHA)) * (n**-0.5 + o**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = deque([(a, b)])
        while pairs:
            a, b = pairs.popleft()
            if self._differ(self.ends[a], self.visits[a], self.ends[b], self.visits[b]):
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                if self._differ(self.visits_to(a, symbol), self.visits[a], self.visits_to(b, symbol), self.visits[b]):
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol][0], self.next[b][symbol][0]))
        return True

    def _merge_states(self) -> None:
        """Go through the tree from the root; each state joins the first one kept that it is compatible with."""
        kept, waiting = [0], deque((0, symbol) for symbol in sorted(self.next[0]))
        while waiting:
            parent, symbol = waiting.popleft()
            state = self.next[parent][symbol][0]
            if state in kept:
                continue
            match = next((k for k in kept if self._compatible(k, state)), None)
            if match is None:
                kept.append(state)
                waiting.extend((state, following) for following in sorted(self.next[state]))
                continue
            self.next[parent][symbol][0] = match
            self._fold(match, state)
            known = set(kept)
            waiting.extend((k, s) for k in kept for s in sorted(self.next[k]) if self.next[k][s][0] not in known and (k, s) not in waiting)

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the states that its words now reach."""
        pairs = deque([(into, tree)])
        while pairs:
            a, b = pairs.popleft()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for symbol, (state, count) in self.next[b].items():
                if symbol in self.next[a]:
                    self.next[a][symbol][1] += count
                    pairs.append((self.next[a][symbol][0], state))
                else:
                    self.next[a][symbol] = [state, count]

    def cost(self, token: str) -> float:
        """Mean negative log-likelihood of a character of the token."""
        state, total = 0, 0.0
        for symbol in token.translate(_CLASS_OF):
            known = self._costs[state].get(symbol)
            if known is None:
                total += self._unseen[state]
                state = 0
            else:
                total += known
                state = self.next[state][symbol][0]
        return total / max(len(token), 1)


class SecretFormats:
    """Tells tokens that look like credentials from ordinary ones."""

    def __init__(self, credentials: list[str], ordinary: list[str]) -> None:
        # Every fifth credential is kept apart from learning, for a threshold that 19 in 20 new ones should pass.
        apart, learned = credentials[::5], [c for i, c in enumerate(credentials) if i % 5]
        self._credential = Automaton(learned or credentials)
        while True:
            self._ordinary = Automaton(ordinary)
            gains = sorted(map(self.gain, apart))
            self.threshold = max(0.0, gains[max((len(gains) + 1) // 20 - 1, 0)]) if gains else math.inf
            # Credentials that no known form labels are among the ordinary tokens, and would hide their like.
            rest = [token for token in ordinary if not self.is_secret(token)]
            if len(rest) == len(ordinary):
                break
            ordinary = rest

    def gain(self, token: str) -> float:
        return self._ordinary.cost(token) - self._credential.cost(token)

    def is_secret(self, token: str) -> bool:
        return self.gain(token) >= self.threshold


def known_secrets(text: str) -> list[tuple[int, int, str, str]]:
    """Credentials of the known forms: start, place of the form in ``FORMS``, end, and the secret itself.

    Matches of a form follow each other from the left; too short ones are dropped.
    """
    found = []
    for order, (pattern, group, least) in enumerate(FORMS.values()):
        if order == 0 and "=" not in text and ":" not in text:
            continue
        found += [(m.start(), order, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def _candidates(text: str, known: list[tuple[int, int, str, str]]) -> Iterator[re.Match]:
    """Tokens with a letter or digit that no known secret overlaps; both lists are sorted and walked together."""
    at, covered = 0, 0
    for token in _TOKEN.finditer(text):
        while at < len(known) and known[at][0] < token.end():
            covered, at = max(covered, known[at][2]), at + 1
        if covered <= token.start() and token.group().strip(_SIGNS):
            yield token


def learn_formats(docs: DataFrame, text_column: str = "text", sample: int = SAMPLE, longest: int = LEARNED_CHARS) -> SecretFormats:
    """Learn from the credentials of known forms in all documents, and from the other tokens.

    ``sample`` bounds how many different credentials, ordinary tokens with a
    digit, and ordinary tokens without one the automata learn from: those with
    the smallest hashes, so that the choice is the same each time.  Tokens of
    more than ``longest`` characters are not learned from, but judged.
    A token that is a credential in any document is not ordinary in the others.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for text in batch.column(0).to_pylist():
                known = known_secrets(text or "")
                rows.update((secret, True) for *_, secret in known)
                rows.update((token.group(), False) for token in _candidates(text or "", known))
            tokens, labels = zip(*rows, strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.string()), pa.array(labels, pa.bool_())], ["token", "secret"])

    found = docs.select(text_column).mapInArrow(label, "token string, secret boolean").where(F.length("token") <= longest)
    labelled = materialise(found.groupBy("token").agg(F.max("secret").alias("secret")), "labelled-tokens")
    digit = F.col("token").rlike("[0-9]")
    credentials, numbered, plain = (
        [r.token for r in labelled.where(kind).orderBy(F.xxhash64("token"), "token").limit(sample).collect()]
        for kind in (F.col("secret"), ~F.col("secret") & digit, ~F.col("secret") & ~digit)
    )
    return SecretFormats(credentials, numbered + plain)


def find_secrets(
    docs: DataFrame, formats: SecretFormats, result: str = "secrets", text_column: str = "text", mask: str | None = None
) -> DataFrame:
    """Add the spans of all secrets to every document as ``result``, an array of (kind, start, end).

    Positions are code points, the end exclusive, sorted by start.  Kinds are
    those of ``FORMS`` and ``learned``.  With ``mask``, the text comes back
    with every secret replaced by it.  Null and empty texts have no secrets;
    repeated rows are treated alike; the other columns stay as they are.
    """
    if free_name(docs, result) != result:
        raise ValueError(f"the documents already have a column {result!r}")
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    kinds = [*FORMS, "learned"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = lru_cache(maxsize=100_000)(shared.value.is_secret)
        for batch in batches:
            spans, texts = [], []
            for text in batch.column(text_column).to_pylist():
                known = known_secrets(text or "")
                added = [(t.start(), len(FORMS), t.end(), "") for t in _candidates(text or "", known) if learned(t.group())]
                found = sorted(known + added)
                spans.append([{"kind": kinds[order], "start": start, "end": end} for start, order, end, _ in found])
                texts.append(_masked(text, found, mask) if mask is not None and found else text)
            columns = {name: batch.column(name) for name in batch.schema.names}
            if mask is not None:
                columns[text_column] = pa.array(texts, batch.column(text_column).type)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(spans, kind)], [*columns, result])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, *T.StructType.fromDDL(f"`{result}` {SPANS}").fields]))


def _masked(text: str, found: list[tuple[int, int, int, str]], mask: str) -> str:
    parts, at = [], 0
    for start, _, end, _ in found:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, and ``n_chars``, if there, counted anew."""
    spans = free_name(docs, "secrets")
    masked = find_secrets(docs, learn_formats(docs), result=spans, mask=mask)
    length = F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars")) if "n_chars" in docs.columns else None
    return masked.select(*[length.cast(t).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c, t in docs.dtypes])
