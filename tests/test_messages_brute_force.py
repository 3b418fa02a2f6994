"""Message jobs against a plain-Python decoder over the same envelopes."""

import base64
import binascii
import json
from collections import defaultdict

import pytest

from ordertide.operators.message_fields import profile_message_fields
from ordertide.plans import collection
from ordertide.schemas import RECORD_FIELDS
from ordertide.sources.tables import read_table

KEY = ("order_id", "order_item_id", "payment_sequential", "log_time")


def _reject_constant(name):
    raise ValueError(name)


def python_decode(data):
    """(reason, record) for one payload, decided by the standard library."""
    if not data or len(data) % 4:
        return "base64", None
    try:
        raw = base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return "base64", None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "utf8", None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "json", None
    if not isinstance(value, dict):
        return "not_object", None
    return None, value


def key_of(record):
    def norm(v):
        return None if v == "" else v

    out = []
    for k in KEY:
        v = norm(record.get(k))
        if k == "log_time" and v is not None:
            v = str(v).replace("T", " ")
        if k in ("order_item_id", "payment_sequential") and v is not None:
            v = int(v) if isinstance(v, int) or str(v).lstrip("-").isdigit() else None
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def envelopes(request, spark, data_root):
    data = f"{data_root}/{request.param}"
    rows = read_table(spark, data, "order_messages").collect()
    return data, rows


def test_rejects_match_the_standard_library(spark, envelopes):
    data, rows = envelopes
    expected = sorted(
        (r.ack_id, r.message.message_id, python_decode(r.message.data)[0])
        for r in rows
        if python_decode(r.message.data)[0] is not None
    )
    got = sorted((r.ack_id, r.message_id, r.reason) for r in collection.message_rejects(spark, data).collect())
    assert got == expected


def test_redelivered_records_match(spark, envelopes):
    data, rows = envelopes
    groups = defaultdict(list)
    for r in rows:
        reason, record = python_decode(r.message.data)
        if reason is None:
            groups[key_of(record)].append(r)
    expected = sorted(
        (k[0], k[1], k[2], len(v), len({x.ack_id for x in v}), len({x.message.message_id for x in v if x.message.message_id is not None}))
        for k, v in groups.items()
        if len(v) > 1
    )
    got = sorted(
        (r.order_id, r.order_item_id, r.payment_sequential, r.copies, r.acks, r.message_ids)
        for r in collection.redelivered_messages(spark, data).collect()
    )
    assert got == expected


def test_rounds_match_a_sequential_collector(spark, envelopes, work_dir):
    data, rows = envelopes
    ordered = sorted(rows, key=lambda r: (r.message.publish_time is None, r.message.publish_time, r.ack_id is None, r.ack_id))
    seen, expected = set(), []
    for i in range(0, len(ordered), 100):
        chunk, failed, added = ordered[i : i + 100], 0, 0
        for r in chunk:
            reason, record = python_decode(r.message.data)
            if reason is not None:
                failed += 1
            elif key_of(record) not in seen:
                seen.add(key_of(record))
                added += 1
        expected.append((i // 100 + 1, len(chunk), failed, added))
    got = sorted(
        (r["round"], r.fetched, r.failed, r.added)
        for r in collection.collect_until_drained(spark, data, max_messages=100, work_dir=work_dir).collect()
    )
    assert got == expected


def test_collected_rows_match_a_sequential_collector(spark, envelopes, work_dir):
    data, rows = envelopes
    stored = {
        (r.order_id, r.order_item_id, r.payment_sequential, str(r.log_time) if r.log_time is not None else None)
        for r in read_table(spark, data, "order_staging").collect()
    }
    first = {}
    for r in rows:
        reason, record = python_decode(r.message.data)
        if reason is not None:
            continue
        k = key_of(record)
        rank = (r.message.publish_time is None, r.message.publish_time, r.ack_id is None, r.ack_id)
        if k not in first or rank < first[k][0]:
            first[k] = (rank, r.ack_id)
    expected = sorted((k[0], k[1], k[2], k[3], ack) for k, (rank, ack) in first.items() if k not in stored)
    added = collection.collect_messages_to_staging(spark, data, work_dir=work_dir).collect()
    got = sorted(
        (r.order_id, r.order_item_id, r.payment_sequential, str(r.log_time) if r.log_time is not None else None, r.ack_id)
        for r in added
    )
    assert got == expected


def python_profile(rows):
    """Messages per (field, type), with the first and last publish time, counted one message at a time."""
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object", type(None): "null"}
    seen = defaultdict(list)
    for r in {r.ack_id: r for r in rows}.values():
        reason, record = python_decode(r.message.data)
        if reason is None:
            for field, kind in {**{k: "missing" for k in RECORD_FIELDS}, **{k: kinds[type(v)] for k, v in record.items()}}.items():
                seen[field, kind].append(r.message.publish_time)
    for (field, kind), times in seen.items():
        known = [t for t in times if t is not None]
        yield field, kind, field in RECORD_FIELDS, len(times), min(known, default=None), max(known, default=None)


def test_message_fields_match(spark, envelopes):
    data, rows = envelopes
    got = sorted(tuple(r) for r in collection.profile_message_fields(spark, data).collect())
    assert got == sorted(python_profile(rows))


def test_fields_of_odd_messages(spark):
    # Payloads made up for this test.
    texts = [
        r'{"a":"x\"y:","b" : {"a":[1,"]"],"a":2}, "c":["{"],"a":1}',
        r'{"a":"","b":"{\\","C":true,"c":null,"é ":-1.5e3," é":"né:\"","order_id":[]}',
        '{"long":"' + "q\\n" * 50_000 + '"}',
        "{}",
        "[1]",
    ]
    rows = [(f"k{i % 5}", (base64.b64encode(t.encode()).decode(), f"m{i}", None, "")) for i, t in enumerate(texts + texts[:2])]
    messages = spark.createDataFrame(rows, "ack_id string, message struct<data:string,message_id:string,publish_time:timestamp,ordering_key:string>")
    found = profile_message_fields(messages)
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(map(repr, python_profile(messages.collect())))
    totals = found.where("known").groupBy("field").sum("messages").collect()
    assert {r[1] for r in totals} == {4} and len(totals) == len(RECORD_FIELDS)
