"""Edge cases of the column functions and operators, on small rows built here."""

import base64
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.lists import array_to_json_text, is_array_literal, parse_array_literal, parse_brace_list
from ordertide.functions.money import parse_plain_amount, parse_plain_int, round_money
from ordertide.functions.text import blank_to_null, empty_to_null
from ordertide.functions.timestamps import export_time_fails, hours_between, lenient_time, parse_export_time
from ordertide.operators.curate import curate
from ordertide.operators.cursor import high_water_mark, latest_row, rows_between
from ordertide.operators.records import order_record_errors
from ordertide.schemas import FACT_COLUMNS, STAGING_SCHEMA


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType() if type_ == "string" else type_)]))


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_blank_times_become_null(spark):
    df = one_column(spark, ["", "   ", "\t", "2024-03-30 00:40:17"])
    assert values(df, blank_to_null(F.col("v"))) == [None, None, None, "2024-03-30 00:40:17"]
    assert values(df, parse_export_time(F.col("v"))) == [None, None, None, dt.datetime(2024, 3, 30, 0, 40, 17)]


def test_unparseable_export_times_fail(spark):
    df = one_column(spark, ["31/13/2024 10:00", "2024-13-01 00:00:00", "", "2024-01-01 00:00:00"])
    assert values(df, export_time_fails(F.col("v"))) == [True, True, False, False]


def test_brace_lists(spark):
    df = one_column(spark, ["{a, b}", "{}", "{ }", "a,b", "", None, "{a,,b,}", '{"a,b"}'])
    got = values(df, parse_brace_list(F.col("v")))
    assert got == [["a", "b"], [], [], [], [], [], ["a", "", "b", ""], ['"a', 'b"']]


def test_array_literals(spark):
    df = one_column(spark, ['{"a,b"}', "{x,NULL,y}", "{}", "{ a , b }", "{abc", "", '{"a"b}', '{"q\\"x"}'])
    assert values(df, is_array_literal(F.col("v"))) == [True, True, True, True, False, False, False, True]
    got = values(df, parse_array_literal(F.col("v")))
    assert got[:4] == [["a,b"], ["x", None, "y"], [], ["a", "b"]]
    assert got[4:7] == [None, None, None]
    assert got[7] == ['q"x']


def test_strict_numbers(spark):
    df = one_column(spark, ["1", "-3", "1.0", "", "99999999999", "12,50", "100000000", "12.5", "12.345", "12.34"])
    assert values(df, parse_plain_int(F.col("v")))[:5] == [1, -3, None, None, None]
    amounts = values(df, parse_plain_amount(F.col("v")))
    assert amounts[5:] == [None, None, Decimal("12.50"), None, Decimal("12.34")]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("-0.125"),)], "v decimal(10,3)")
    assert values(df, round_money(F.col("v")).cast("double")) == [0.13, -0.13]


def test_junk_time_gives_null(spark):
    assert values(one_column(spark, ["junk"]), lenient_time(F.col("v"))) == [None]


def test_hours_are_floored(spark):
    start = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [(start, start + dt.timedelta(seconds=s)) for s in (3599, 3600, -1800)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert values(df, hours_between(F.col("a"), F.col("b"))) == [0, 1, -1]


def test_hours_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(dt.datetime(2017, 10, 14, 12), dt.datetime(2017, 10, 15, 12))], "a timestamp_ntz, b timestamp_ntz")
        assert values(df, hours_between(F.col("a"), F.col("b"))) == [24]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_empty_strings_only_exactly(spark):
    df = one_column(spark, ["", " ", None])
    assert values(df, empty_to_null(F.col("v"))) == [None, " ", None]


def test_seller_list_json_text(spark):
    df = spark.createDataFrame([(None,), ([],), (["a", "b"],)], "v array<string>")
    assert values(df, array_to_json_text(F.col("v"))) == ["null", "[]", '["a", "b"]']


def b64(text: bytes) -> str:
    return base64.b64encode(text).decode("ascii")


def staging_row(**overrides):
    base = {
        "ack_id": "a1",
        "timestamp": dt.datetime(2025, 3, 3, 1, 0, 0),
        "log_time": dt.datetime(2025, 3, 3, 0, 59, 0),
        "order_id": "o1",
        "customer_id": "c1",
        "order_status": "delivered",
        "order_purchase_timestamp": dt.datetime(2024, 1, 1, 10, 0, 0),
        "order_approved_at": None,
        "order_delivered_carrier_date": None,
        "order_delivered_customer_date": dt.datetime(2024, 1, 3, 9, 30, 0),
        "order_estimated_delivery_date": None,
        "payment_sequential": 1,
        "payment_type": "voucher",
        "payment_installments": 1,
        "payment_value": Decimal("10.00"),
        "order_item_id": 1,
        "product_id": ["p1"],
        "seller_ids": "null",
        "shipping_limit_date": dt.datetime(2024, 1, 2),
        "price": Decimal("8.00"),
        "freight_value": Decimal("2.00"),
        "publish_time": dt.datetime(2025, 3, 3, 1, 0, 0, tzinfo=dt.timezone.utc),
        "ordering_key": None,
    }
    base.update(overrides)
    return tuple(base[f.name] for f in STAGING_SCHEMA.fields)


def test_curation_keeps_and_drops_the_right_rows(spark):
    rows = [
        staging_row(ack_id="kept"),
        staging_row(ack_id="no_delivery", order_delivered_customer_date=None),
        staging_row(ack_id="no_payment_type", payment_type=None),
        staging_row(ack_id="empty_payment_type", payment_type=""),
    ]
    fact = curate(spark.createDataFrame(rows, STAGING_SCHEMA))
    got = {r.ack_id: r for r in fact.collect()}
    assert set(got) == {"kept", "empty_payment_type"}
    assert got["kept"].delivery_time == 47
    assert fact.columns == FACT_COLUMNS


def test_curation_of_nothing_has_the_fact_schema(spark):
    fact = curate(spark.createDataFrame([], STAGING_SCHEMA))
    assert fact.columns == FACT_COLUMNS and fact.count() == 0


def test_range_bounds_are_open_below_closed_above(spark):
    t = dt.datetime(2025, 3, 3, 0, 0, 0)
    df = spark.createDataFrame([(t,), (t + dt.timedelta(seconds=1),), (None,)], "ts timestamp_ntz")
    got = rows_between(df, "ts", t, t + dt.timedelta(seconds=1)).collect()
    assert [r.ts for r in got] == [t + dt.timedelta(seconds=1)]


def test_high_water_mark_is_the_greatest_load_time(spark):
    t = dt.datetime(2025, 3, 3)
    df = spark.createDataFrame([(t, 3), (t + dt.timedelta(hours=1), 1)], "ts timestamp_ntz, published int")
    assert high_water_mark(df, "ts", "2000-01-01 00:00:00").first()[0] == t + dt.timedelta(hours=1)
    assert high_water_mark(df, "ts", t + dt.timedelta(hours=2)).first()[0] == t + dt.timedelta(hours=2)


def test_latest_row_breaks_ties_by_smallest_id(spark):
    t = dt.datetime(2025, 3, 3)
    df = spark.createDataFrame([(t, "b", 1), (t, "a", 2), (t, "a", 1), (None, "0", 1)], "log_time timestamp_ntz, order_id string, payment_sequential int")
    row = latest_row(df, "log_time", ["order_id", "payment_sequential"]).first()
    assert (row.order_id, row.payment_sequential) == ("a", 1)


def test_record_rules(spark):
    from ordertide.schemas import ORDER_LOG_SCHEMA

    good = {f.name: None for f in ORDER_LOG_SCHEMA.fields}
    good.update(
        log_time=dt.datetime(2025, 3, 3), order_id="o" * 32, customer_id="c", order_status="delivered",
        order_purchase_timestamp=dt.datetime(2024, 1, 1), payment_sequential=1, payment_installments=1,
        payment_value=Decimal("1.00"), order_item_id=1, price=Decimal("1.00"), freight_value=Decimal("1.00"),
    )
    long_id = dict(good, order_id="o" * 33, price=None)
    rows = [tuple(r[f.name] for f in ORDER_LOG_SCHEMA.fields) for r in (good, long_id)]
    errors = order_record_errors(spark.createDataFrame(rows, ORDER_LOG_SCHEMA)).collect()
    assert [r.errors for r in errors] == [["order_id", "price"]]


@pytest.mark.parametrize("text,expected", [("{a, b}", ["a", "b"]), ("{d,,}", ["d", "", ""])])
def test_brace_list_examples(spark, text, expected):
    assert values(one_column(spark, [text]), parse_brace_list(F.col("v"))) == [expected]


def test_time_conversions_round_trip(spark):
    from ordertide.functions.timestamps import convert_time_columns

    t = dt.datetime(2025, 3, 3, 2, 27, 25)
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    assert convert_time_columns(df, ["t"], "epoch_seconds").first().t == 1740968845
    assert convert_time_columns(df, ["t"], "text").first().t == "2025-03-03 02:27:25"
    assert convert_time_columns(df, ["t"], "text_millis").first().t == "2025-03-03 02:27:25.000"
    back = convert_time_columns(convert_time_columns(df, ["t"], "epoch_seconds"), ["t"], "timestamp")
    assert back.first().t == t
    assert convert_time_columns(convert_time_columns(df, ["t"], "text"), ["t"], "timestamp").first().t == t


def test_dimension_csv_with_byte_order_mark_and_crlf(spark, work_dir):
    from ordertide.operators.categories import clean_category_names
    from ordertide.sources.files import read_dimension_csv

    path = f"{work_dir}/names.csv"
    with open(path, "wb") as f:
        f.write("\ufeffproduct_category_name,product_category_name_english\r\n".encode("utf-8"))
        f.write("beleza_saude,health_beauty\r\n".encode("utf-8"))
        f.write("cama_mesa_banho,bed_bath_table ".encode("utf-8"))
    schema = "product_category_name string, product_category_name_english string"
    rows = clean_category_names(read_dimension_csv(spark, path, T._parse_datatype_string(schema))).collect()
    assert [(r[0], r[1]) for r in rows] == [("beleza_saude", "health_beauty"), ("cama_mesa_banho", "bed_bath_table")]
