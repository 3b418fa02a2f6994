"""The export loader against a plain-Python parser of the same lines."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertide.functions.lists import parse_brace_list
from ordertide.schemas import EXTRACT_FIELDS, INT_FIELDS, MONEY_FIELDS, TIME_FIELDS
from ordertide.sources.tables import read_table

WS = " \t\r\n\x0b\x0c"


def parse_time(text):
    if text is None or text.strip(WS) == "":
        return None, True
    t = text.strip(WS)
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
        return None, False
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S"), True
    except ValueError:
        return None, False


def parse_int(text):
    if text is None or not re.fullmatch(r"[+-]?\d+", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def parse_amount(text):
    if text is None or not re.fullmatch(r"[+-]?\d{1,8}(\.\d{1,2})?", text):
        return None
    return Decimal(text).quantize(Decimal("0.01"))


def parse_array_literal(text):
    """A one-dimensional array literal, or None when malformed."""
    if text is None:
        return None
    s, i, n = text, 0, len(text)

    def skip(i):
        while i < n and s[i].isspace():
            i += 1
        return i

    i = skip(i)
    if i >= n or s[i] != "{":
        return None
    i = skip(i + 1)
    items = []
    if i < n and s[i] == "}":
        return [] if skip(i + 1) == n else None
    while True:
        i = skip(i)
        if i < n and s[i] == '"':
            i += 1
            buf = []
            while i < n and s[i] != '"':
                if s[i] == "\\" and i + 1 < n:
                    i += 1
                buf.append(s[i])
                i += 1
            if i >= n:
                return None
            items.append("".join(buf))
            i += 1
        else:
            start = i
            while i < n and s[i] not in ',{}"\\':
                i += 1
            token = s[start:i].strip()
            if token == "":
                return None
            items.append(None if token.upper() == "NULL" else token)
        i = skip(i)
        if i < n and s[i] == ",":
            i += 1
            continue
        if i < n and s[i] == "}":
            return items if skip(i + 1) == n else None
        return None


def python_load(row):
    """(reason, typed fields) for one data line."""
    f = {c: row[c] for c in EXTRACT_FIELDS}
    for c in ("order_id", "customer_id"):
        if not f[c] or len(f[c]) > 32:
            return c, None
    if f["order_status"] is None or f["order_status"].strip(WS) == "":
        return "order_status", None
    purchase, ok = parse_time(f["order_purchase_timestamp"])
    if purchase is None:
        return "order_purchase_timestamp", None
    typed = {"order_purchase_timestamp": purchase}
    for c in TIME_FIELDS:
        if c == "order_purchase_timestamp":
            continue
        value, ok = parse_time(f[c])
        if not ok:
            return "time", None
        typed[c] = value
    for c in INT_FIELDS:
        typed[c] = parse_int(f[c])
        if typed[c] is None:
            return c, None
    for c in MONEY_FIELDS:
        typed[c] = parse_amount(f[c])
        if typed[c] is None:
            return c, None
    typed["product_id"] = parse_array_literal(f["product_id"])
    if typed["product_id"] is None:
        return "product_id", None
    # The export's seller ids are 32 hex digits each; test_seller_lists has the other forms.
    typed["seller_ids"] = re.findall("[0-9a-f]{32}", f["seller_ids"]) if (f["seller_ids"] or "")[-1:] == "}" else []
    for c in ("order_id", "customer_id", "order_status", "payment_type"):
        typed[c] = f[c]
    return None, typed


SELLER_LISTS = {
    "{a}": ["a"],
    "{a, b}": ["a", "b"],
    "{ a ,\tb}": ["a", "b"],
    "{a,}": ["a", ""],
    '{"a, b"}': ['"a', 'b"'],
    "{}": [],
    "{ }": [],
    "": [],
    "a, b": [],
    "{a": [],
}


def test_seller_lists(spark):
    texts = spark.createDataFrame([(text,) for text in [*SELLER_LISTS, None]], "text string")
    assert [r[0] for r in texts.select(parse_brace_list(F.col("text"))).collect()] == [*SELLER_LISTS.values(), []]
