"""Complaint words against a plain version, trends against their totals, and the forecast's error on held-out orders."""

import statistics
import unicodedata
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from ordertide.operators.complaints import complaint_words
from ordertide.operators.expected_scores import fit_scores
from ordertide.plans import catalog, regional
from ordertide.sources.tables import read_table
from tests.compare import spark_rows

def words(text):
    """Runs of letters, with the combining marks after a letter."""
    found, open_word = set(), ""
    for c in (text or "").lower() + " ":
        kind = unicodedata.category(c)[0]
        if kind == "L" or (kind == "M" and open_word):
            open_word += c
        else:
            found, open_word = found | {open_word}, ""
    return found - {""}


def complaints(reviews, regions_of):
    seen = defaultdict(lambda: ([], []))
    for r in set(reviews):
        held = words(r.review_comment_title) | words(r.review_comment_message)
        for region in regions_of.get(r.order_id, ()) if held else ():
            seen[region][r.review_score > 2].append(held)
    for region, (low, other) in seen.items():
        if low and other:
            counts = {w: (sum(w in h for h in low), sum(w in h for h in other)) for w in set().union(*low)}
            rated = sorted((Fraction(b, len(other)) - Fraction(a, len(low)), w) for w, (a, b) in counts.items())
            for rank, (excess, word) in enumerate([x for x in rated if x[0] < 0][:10], 1):
                yield region, rank, word, *counts[word], float(f"{-float(excess):.9g}")


def test_complaint_words_match_a_plain_count(spark, data_root):
    for folder in ("sf0.01", "odd"):
        places = defaultdict(set)
        for r in regional.order_line_regions(spark, f"{data_root}/{folder}").collect():
            places[r.order_id].add(r.region)
        reviews = read_table(spark, f"{data_root}/{folder}", "order_reviews").collect()
        found = regional.complaint_words_by_region(spark, f"{data_root}/{folder}")
        assert spark_rows(found, found.columns) == sorted(complaints(reviews, places), key=lambda r: [(False, str(type(x)), str(x)) for x in r])


def test_words_keep_accents_and_ties_go_by_code_points(spark):
    texts = [("Não ã É-o", 1), ("zz éa", 2), ("bom", 5), (None, 1), ("12 !", 1)]
    rows = [(f"o{i}", score, None, text) for i, (text, score) in enumerate(texts)]
    reviews = spark.createDataFrame(rows, "order_id string, review_score int, review_comment_title string, review_comment_message string")
    regions = spark.createDataFrame([(f"o{i}", "AV") for i in range(5)], "order_id string, region string")
    assert [r.word for r in complaint_words(reviews, regions).orderBy("rank").collect()] == ["ã", "não", "o", "zz", "é", "éa"]


def test_months_add_up_to_the_region(spark, data_root):
    months = regional.region_month_trend(spark, f"{data_root}/sf0.01").groupBy("region")
    months = months.agg(F.sum("orders").alias("orders"), (F.sum(F.col("mean_days") * F.col("orders")) / F.sum("orders")).alias("mean_days"))
    whole = regional.delivery_by_region(spark, f"{data_root}/sf0.01").select("region", "orders", "mean_days")
    assert spark_rows(months, months.columns) == spark_rows(whole, whole.columns)


def test_forecast_beats_the_median(spark, data_root):
    scored = catalog.delivery_time_forecast(spark, f"{data_root}/sf0.01").collect()
    trained = regional.order_regions(spark, f"{data_root}/sf0.01").where("hours >= 0 and substring(order_id, 1, 1) < 'c'")
    median = statistics.median(r.hours for r in trained.select("order_id", "hours").distinct().collect())
    assert all(r.predicted_hours >= 0 and r.order_id[0] in "cdef" for r in scored) and len({r.order_id for r in scored}) == len(scored) > 100
    assert sum(abs(r.hours - r.predicted_hours) for r in scored) <= 0.95 * sum(abs(r.hours - median) for r in scored)


def test_features_that_say_nothing_new_change_no_estimate(spark):
    rows = [(float(i), 2.0 * i + 1, 7.0, float(i % 3)) for i in range(20)]
    orders = spark.createDataFrame(rows, "x double, twice double, same double, score double")
    plain = [r[0] for r in orders.select(fit_scores(orders, ["x"], "score")).collect()]
    more = [r[0] for r in orders.select(fit_scores(orders, ["x", "twice", "same"], "score")).collect()]
    assert all(abs(a - b) < 1e-9 for a, b in zip(plain, more, strict=True)) and max(plain) > min(plain)
    assert orders.select(fit_scores(orders.limit(0), ["x"], "score")).first()[0] is None
