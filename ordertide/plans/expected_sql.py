"""DuckDB SQL stating what the jobs return, over tables registered as views under their names.

These statements are an independent second implementation used by the test
suite: each is plain set-based SQL written from the definition of the job,
so a difference from the Spark job points at a bug in one of them.  Shared
pieces (curation, the order-region basis) are CTE constants composed into
the per-job statements.
"""

from __future__ import annotations

# Whitespace characters trimmed from codes: space, tab, LF, VT, FF, CR.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

FACT_COLUMN_LIST = """ack_id, "timestamp", log_time, order_id, customer_id, order_status,
       order_purchase_timestamp, order_delivered_customer_date, payment_sequential,
       payment_type, payment_installments, payment_value, order_item_id, product_id,
       seller_ids, shipping_limit_date, price, freight_value, publish_time, delivery_time"""

# Staging rows after rounding, the delivery-hours derivation and the column
# drop, before the completeness filter.
PREPARED_FACT_CTE = """prepared AS (
  SELECT ack_id, "timestamp", log_time, order_id, customer_id, order_status,
         order_purchase_timestamp, order_delivered_customer_date, payment_sequential,
         payment_type, payment_installments,
         CAST(round(payment_value, 2) AS DOUBLE) AS payment_value,
         order_item_id, product_id, seller_ids, shipping_limit_date,
         CAST(round(price, 2) AS DOUBLE) AS price,
         CAST(round(freight_value, 2) AS DOUBLE) AS freight_value,
         publish_time,
         CAST(floor(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 3600) AS BIGINT)
           AS delivery_time,
         id
  FROM {source}
)"""

COMPLETE_ROW = """ack_id IS NOT NULL AND "timestamp" IS NOT NULL AND log_time IS NOT NULL
  AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
  AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
  AND payment_sequential IS NOT NULL AND payment_type IS NOT NULL AND payment_installments IS NOT NULL
  AND payment_value IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
  AND seller_ids IS NOT NULL AND shipping_limit_date IS NOT NULL AND price IS NOT NULL
  AND freight_value IS NOT NULL AND publish_time IS NOT NULL AND delivery_time IS NOT NULL"""

# The curated fact of all staging rows.
CURATED_FACT_CTES = (
    PREPARED_FACT_CTE.format(source="order_staging")
    + f""",
fact AS (SELECT {FACT_COLUMN_LIST} FROM prepared WHERE {COMPLETE_ROW})"""
)

SELLER_REGIONS_CTE = f"""seller_regions AS (
  SELECT s.seller_id,
         CASE WHEN st.state_name IS NOT NULL THEN upper(trim(s.seller_state, {_WS})) END AS region,
         st.state_name, st.macro_region
  FROM sellers s
  LEFT JOIN states st ON upper(trim(s.seller_state, {_WS})) = upper(trim(st.state_code, {_WS}))
)"""

ORDER_SCORES_CTE = """order_scores AS (
  SELECT order_id, count(*) AS reviews, sum(review_score) / count(*) AS score
  FROM (SELECT DISTINCT * FROM order_reviews)
  GROUP BY order_id
)"""

# One row per (order, seller region) with the order's greatest delivery hours
# and its review score; ``basis_all`` adds a NULL-region row for orders
# without any region.
REGION_BASIS_CTES = (
    CURATED_FACT_CTES
    + ",\n"
    + SELLER_REGIONS_CTE
    + ",\n"
    + ORDER_SCORES_CTE
    + """,
order_hours AS (SELECT order_id, max(delivery_time) AS hours FROM fact GROUP BY order_id),
order_sellers AS (
  SELECT DISTINCT order_id, unnest(from_json(seller_ids, '["VARCHAR"]')) AS seller_id FROM fact
),
pairs AS (
  SELECT DISTINCT o.order_id, r.region, r.macro_region
  FROM order_sellers o JOIN seller_regions r ON o.seller_id = r.seller_id
  WHERE r.region IS NOT NULL
),
basis AS (
  SELECT p.order_id, p.region, p.macro_region, h.hours, sc.score
  FROM pairs p JOIN order_hours h ON p.order_id = h.order_id
  LEFT JOIN order_scores sc ON p.order_id = sc.order_id
),
basis_all AS (
  SELECT h.order_id, p.region, p.macro_region, h.hours
  FROM order_hours h LEFT JOIN pairs p ON p.order_id = h.order_id
),
counted AS (SELECT * FROM basis WHERE hours >= 0),
region_measures AS (
  SELECT region, count(*) AS orders,
         CAST(sum(hours) AS DOUBLE) / count(*) / 24 AS mean_days,
         count(score) AS reviewed_orders,
         sum(score) / count(score) AS mean_score
  FROM counted GROUP BY region
),
overall AS (
  SELECT CAST(sum(hours) AS DOUBLE) / count(*) / 24 AS max_days
  FROM (SELECT DISTINCT order_id, hours FROM counted)
)"""
)

DELIVERY_BY_REGION_SQL = f"""WITH {REGION_BASIS_CTES}
SELECT region, CAST(orders AS BIGINT) AS orders, mean_days FROM region_measures"""

REVIEWS_BY_REGION_SQL = f"""WITH {REGION_BASIS_CTES}
SELECT region, CAST(reviewed_orders AS BIGINT) AS reviewed_orders, mean_score
FROM region_measures WHERE reviewed_orders > 0"""

ORDER_REGIONS_SQL = f"""WITH {REGION_BASIS_CTES}
SELECT order_id, region, macro_region, hours, score FROM basis"""

ORDER_REVIEW_SCORES_SQL = f"""WITH {ORDER_SCORES_CTE}
SELECT order_id, CAST(reviews AS BIGINT) AS reviews, score FROM order_scores"""

SELLER_REGION_DIMENSION_SQL = f"""WITH {SELLER_REGIONS_CTE}
SELECT seller_id, region, state_name, macro_region FROM seller_regions"""

ORDER_KPIS_SQL = f"""WITH {CURATED_FACT_CTES}, {ORDER_SCORES_CTE},
fact_orders AS (SELECT DISTINCT order_id FROM fact)
SELECT CAST(count(*) AS BIGINT) AS orders, sum(s.score) / count(s.score) AS mean_score
FROM fact_orders f LEFT JOIN order_scores s ON f.order_id = s.order_id"""

DELIVERY_VS_REVIEWS_SQL = f"""WITH {REGION_BASIS_CTES},
points AS (SELECT mean_days AS x, mean_score AS y FROM region_measures WHERE mean_score IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS regions,
       CASE WHEN var_samp(x) > 0 THEN covar_samp(y, x) / var_samp(x) END AS slope,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(y, x) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM points"""

MACRO_REGION_SUMMARY_SQL = f"""WITH {REGION_BASIS_CTES},
levels AS (
  SELECT DISTINCT 0 AS level, macro_region, region, order_id, hours, score FROM counted
  UNION ALL
  SELECT DISTINCT 1, macro_region, NULL, order_id, hours, score FROM counted
  UNION ALL
  SELECT DISTINCT 2, NULL, NULL, order_id, hours, score FROM counted
)
SELECT macro_region, region, CAST(level AS INTEGER) AS level, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(hours) AS DOUBLE) / count(*) / 24 AS mean_days,
       CAST(count(score) AS BIGINT) AS reviewed_orders,
       sum(score) / count(score) AS mean_score
FROM levels GROUP BY level, macro_region, region"""

LABELLED_REGIONS_CTE = """labelled AS (
  SELECT m.*, CASE WHEN m.mean_score IS NULL THEN NULL
                   WHEN m.mean_score >= 4.2 AND m.mean_days <= o.max_days THEN 'benchmark'
                   ELSE 'needs improvement' END AS label
  FROM region_measures m, overall o
)"""

CLASSIFY_REGIONS_SQL = f"""WITH {REGION_BASIS_CTES}, {LABELLED_REGIONS_CTE}
SELECT region, mean_days, mean_score, label FROM labelled WHERE mean_score IS NOT NULL"""

REGIONAL_DASHBOARD_SQL = f"""WITH {REGION_BASIS_CTES}, {LABELLED_REGIONS_CTE},
names AS (SELECT DISTINCT region, state_name, macro_region FROM seller_regions WHERE region IS NOT NULL)
SELECT l.region, n.state_name, n.macro_region, CAST(l.orders AS BIGINT) AS orders, l.mean_days,
       CAST(l.reviewed_orders AS BIGINT) AS reviewed_orders, l.mean_score, l.label
FROM labelled l LEFT JOIN names n ON l.region = n.region"""

REGION_RANKINGS_SQL = f"""WITH {REGION_BASIS_CTES},
ranked AS (
  SELECT 'fastest' AS list, row_number() OVER (ORDER BY mean_days ASC, region ASC) AS rank, region, mean_days AS value
  FROM region_measures
  UNION ALL
  SELECT 'best_reviewed', row_number() OVER (ORDER BY mean_score DESC, region ASC), region, mean_score
  FROM region_measures WHERE mean_score IS NOT NULL
  UNION ALL
  SELECT 'slowest', row_number() OVER (ORDER BY mean_days DESC, region ASC), region, mean_days
  FROM region_measures
  UNION ALL
  SELECT 'worst_reviewed', row_number() OVER (ORDER BY mean_score ASC, region ASC), region, mean_score
  FROM region_measures WHERE mean_score IS NOT NULL
)
SELECT list, CAST(rank AS INTEGER) AS rank, region, value FROM ranked
WHERE (list IN ('fastest', 'best_reviewed') AND rank <= 3) OR (list IN ('slowest', 'worst_reviewed') AND rank = 1)"""

REVIEW_SCORE_DISTRIBUTION_SQL = f"""WITH {REGION_BASIS_CTES},
per_score AS (
  SELECT region, CAST(round(score) AS INTEGER) AS score, count(*) AS orders
  FROM counted WHERE score IS NOT NULL GROUP BY region, CAST(round(score) AS INTEGER)
)
SELECT region, score, CAST(orders AS BIGINT) AS orders,
       orders / sum(orders) OVER (PARTITION BY region) AS share
FROM per_score"""

NEGATIVE_DELIVERY_ORDERS_SQL = f"""WITH {REGION_BASIS_CTES}
SELECT region, CAST(count(*) AS BIGINT) AS orders, min(hours) AS min_hours
FROM basis_all WHERE hours < 0 GROUP BY region"""

CURATED_FACT_SQL = f"""WITH {CURATED_FACT_CTES}
SELECT * FROM fact"""

CURATION_GATE_SQL = """SELECT count(*) > 0 AS has_new, CAST(count(*) AS BIGINT) AS new_rows
FROM order_staging WHERE "timestamp" > TIMESTAMP '2000-01-01 00:00:00'"""

STAGING_HIGH_WATER_MARK_SQL = """SELECT coalesce(max("timestamp"), TIMESTAMP '2000-01-01 00:00:00') AS next_cursor
FROM order_staging WHERE "timestamp" > TIMESTAMP '2000-01-01 00:00:00'"""

STAGING_ROWS_AFTER_CURSOR_SQL = """SELECT * FROM order_staging WHERE "timestamp" > TIMESTAMP '2000-01-01 00:00:00'"""

# One fact row per ack id: the smallest staging id among its copies.
FACT_PER_ACK_SQL = (
    "WITH "
    + PREPARED_FACT_CTE.format(
        source="(SELECT * FROM order_staging QUALIFY row_number() OVER (PARTITION BY ack_id ORDER BY id) = 1)"
    )
    + f"""
SELECT {FACT_COLUMN_LIST} FROM prepared WHERE {COMPLETE_ROW}"""
)

CURATION_RECONCILIATION_SQL = (
    "WITH "
    + PREPARED_FACT_CTE.format(source="order_staging")
    + f"""
SELECT CAST("timestamp" AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS staging_rows,
       CAST(count(*) FILTER (WHERE {COMPLETE_ROW}) AS BIGINT) AS fact_rows,
       CAST(count(*) - count(*) FILTER (WHERE {COMPLETE_ROW}) AS BIGINT) AS removed
FROM prepared GROUP BY CAST("timestamp" AS DATE)"""
)

FIVE_MINUTE_ROUNDS_SQL = (
    "WITH "
    + PREPARED_FACT_CTE.format(source="order_staging")
    + f""",
rounds AS (
  SELECT *, date_trunc('hour', "timestamp")
            + to_minutes(CAST(5 * ceil((extract(epoch FROM "timestamp") - extract(epoch FROM date_trunc('hour', "timestamp"))) / 300) AS BIGINT))
            AS window_end
  FROM prepared
)
SELECT window_end, CAST(count(*) AS BIGINT) AS staging_rows,
       CAST(count(*) FILTER (WHERE {COMPLETE_ROW}) AS BIGINT) AS fact_rows,
       max("timestamp") AS cursor
FROM rounds GROUP BY window_end"""
)

INCOMPLETE_ROW_CAUSES_SQL = (
    "WITH "
    + PREPARED_FACT_CTE.format(source="order_staging")
    + """
UNPIVOT (
  SELECT """
    + ",\n         ".join(
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}"
        for c in [
            "ack_id", '"timestamp"', "log_time", "order_id", "customer_id", "order_status",
            "order_purchase_timestamp", "order_delivered_customer_date", "payment_sequential",
            "payment_type", "payment_installments", "payment_value", "order_item_id", "product_id",
            "seller_ids", "shipping_limit_date", "price", "freight_value", "publish_time", "delivery_time",
        ]
    )
    + """
  FROM prepared
) ON COLUMNS(*) INTO NAME column_name VALUE rows"""
)

FACT_ORDER_GRAIN_SQL = f"""WITH {CURATED_FACT_CTES},
payments AS (SELECT DISTINCT order_id, payment_sequential, CAST(payment_value AS DECIMAL(20, 2)) AS v FROM fact),
totals AS (
  SELECT order_id, count(DISTINCT payment_sequential) AS payments, CAST(sum(v) AS DOUBLE) AS payment_total
  FROM payments GROUP BY order_id
)
SELECT f.order_id, min(customer_id) AS customer_id, min(order_purchase_timestamp) AS order_purchase_timestamp,
       min(order_delivered_customer_date) AS order_delivered_customer_date, max(delivery_time) AS delivery_time,
       CAST(any_value(t.payments) AS BIGINT) AS payments, any_value(t.payment_total) AS payment_total,
       max(price) AS price, max(freight_value) AS freight_value
FROM fact f JOIN totals t ON f.order_id = t.order_id
GROUP BY f.order_id"""

COLLECTION_RATE_PER_MINUTE_SQL = """SELECT date_trunc('minute', "timestamp") AS minute, CAST(count(*) AS BIGINT) AS records
FROM order_staging WHERE "timestamp" IS NOT NULL GROUP BY 1"""

PEAK_COLLECTION_MINUTE_SQL = f"""SELECT minute, records FROM ({COLLECTION_RATE_PER_MINUTE_SQL})
ORDER BY records DESC, minute ASC LIMIT 1"""

DEDUPE_STAGING_REPLAYS_SQL = """SELECT id, ack_id, "timestamp", log_time, order_id, customer_id, order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, payment_type, payment_sequential, payment_installments, payment_value,
       order_item_id, product_id, seller_ids, shipping_limit_date, price, freight_value, publish_time, ordering_key
FROM order_staging
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id, payment_sequential, log_time
                           ORDER BY "timestamp", id) = 1"""

NEWEST_PUBLISHED_FIRST_SQL = """SELECT id, publish_time,
       CAST(row_number() OVER (ORDER BY publish_time DESC NULLS FIRST, id ASC) AS BIGINT) AS rank
FROM order_staging"""

ORDER_LOG_COLUMNS = """log_time, order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, payment_type,
       payment_sequential, payment_installments, payment_value, order_item_id, product_id, seller_ids,
       shipping_limit_date, price, freight_value"""

SERVE_LATEST_ORDER_SQL = f"""SELECT {ORDER_LOG_COLUMNS} FROM order_log WHERE log_time IS NOT NULL
ORDER BY log_time DESC, order_id ASC, payment_sequential ASC LIMIT 1"""

LATEST_RECORD_PER_ORDER_SQL = f"""SELECT DISTINCT {ORDER_LOG_COLUMNS} FROM order_log
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY log_time DESC NULLS LAST, payment_sequential DESC NULLS LAST) = 1"""

ORDER_LOG_REPLAYS_SQL = f"""SELECT order_id, log_time, payment_sequential, CAST(count(*) AS BIGINT) AS copies
FROM order_log GROUP BY ALL HAVING count(*) > 1""".replace("GROUP BY ALL", f"GROUP BY {ORDER_LOG_COLUMNS}")

RECORD_RULE_ERRORS_SQL = """SELECT order_id, log_time, errors FROM (
  SELECT order_id, log_time, list_sort(list_filter([
    CASE WHEN customer_id IS NULL OR length(customer_id) > 32 THEN 'customer_id' END,
    CASE WHEN freight_value IS NULL THEN 'freight_value' END,
    CASE WHEN log_time IS NULL THEN 'log_time' END,
    CASE WHEN order_id IS NULL OR length(order_id) > 32 THEN 'order_id' END,
    CASE WHEN order_item_id IS NULL THEN 'order_item_id' END,
    CASE WHEN order_purchase_timestamp IS NULL THEN 'order_purchase_timestamp' END,
    CASE WHEN order_status IS NULL THEN 'order_status' END,
    CASE WHEN payment_installments IS NULL THEN 'payment_installments' END,
    CASE WHEN payment_sequential IS NULL THEN 'payment_sequential' END,
    CASE WHEN payment_value IS NULL THEN 'payment_value' END,
    CASE WHEN price IS NULL THEN 'price' END
  ], lambda x: x IS NOT NULL)) AS errors
  FROM order_log
) WHERE len(errors) > 0"""

SERVE_ORDERS_AFTER_CURSOR_SQL = """SELECT log_time, order_id, customer_id, order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, payment_type, payment_sequential, payment_installments,
       CAST(payment_value AS DOUBLE) AS payment_value, order_item_id, product_id, seller_ids,
       shipping_limit_date, CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value
FROM order_log
WHERE log_time > TIMESTAMP '2000-01-01 00:00:00'
  AND log_time IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
  AND order_purchase_timestamp IS NOT NULL AND payment_sequential IS NOT NULL
  AND payment_installments IS NOT NULL AND payment_value IS NOT NULL AND order_item_id IS NOT NULL
  AND price IS NOT NULL AND freight_value IS NOT NULL
  AND length(order_id) <= 32 AND length(customer_id) <= 32"""

BUILD_ORDER_VIEW_SQL = """WITH lines AS (
  SELECT order_id, CAST(count(*) AS INTEGER) AS order_item_id,
         list_sort(list_distinct(list(product_id))) AS product_id,
         list_sort(list_distinct(list(seller_id))) AS seller_ids,
         max(shipping_limit_date) AS shipping_limit_date,
         CAST(sum(price) AS DECIMAL(10, 2)) AS price, CAST(sum(freight_value) AS DECIMAL(10, 2)) AS freight_value
  FROM order_lines GROUP BY order_id
)
SELECT h.order_id, h.customer_id, h.order_status, h.order_purchase_timestamp, h.order_approved_at,
       h.order_delivered_carrier_date, h.order_delivered_customer_date, h.order_estimated_delivery_date,
       p.payment_type, p.payment_sequential, p.payment_installments, p.payment_value,
       l.order_item_id, l.product_id, l.seller_ids, l.shipping_limit_date, l.price, l.freight_value
FROM order_headers h JOIN lines l ON h.order_id = l.order_id JOIN order_payments p ON h.order_id = p.order_id"""

_CATEGORY_KEY = "rtrim(regexp_replace({c}, '^' || chr(65279), ''), {ws})"

TRANSLATE_CATEGORIES_SQL = f"""WITH names AS (
  SELECT {_CATEGORY_KEY.format(c="product_category_name", ws=_WS)} AS k,
         any_value({_CATEGORY_KEY.format(c="product_category_name_english", ws=_WS)}) AS en
  FROM category_names GROUP BY 1
)
SELECT p.product_id, p.product_category_name, coalesce(n.en, p.product_category_name) AS category_en
FROM products p LEFT JOIN names n ON {_CATEGORY_KEY.format(c="p.product_category_name", ws=_WS)} = n.k"""

UNTRANSLATED_CATEGORIES_SQL = f"""SELECT product_category_name, CAST(count(*) AS BIGINT) AS products
FROM products p
WHERE product_category_name IS NOT NULL
  AND {_CATEGORY_KEY.format(c="product_category_name", ws=_WS)} NOT IN (
    SELECT {_CATEGORY_KEY.format(c="product_category_name", ws=_WS)} FROM category_names)
GROUP BY product_category_name"""

LOAD_CATEGORY_NAMES_SQL = f"""SELECT trim(regexp_replace(product_category_name, '^' || chr(65279), ''), {_WS}) AS product_category_name,
       trim(regexp_replace(product_category_name_english, '^' || chr(65279), ''), {_WS}) AS product_category_name_english
FROM category_names"""

FANOUT_ROW_COUNTS_SQL = f"""WITH {CURATED_FACT_CTES}
SELECT 'warehouse' AS sink, CAST(count(*) AS BIGINT) AS rows FROM fact
UNION ALL
SELECT 'parquet', CAST(count(*) AS BIGINT) FROM fact"""

SCAN_ORDER_CSV_SQL = """SELECT * FROM order_extract
WHERE NOT (coalesce(order_id, '') = '' AND coalesce(customer_id, '') = '' AND coalesce(order_status, '') = ''
           AND coalesce(order_purchase_timestamp, '') = '' AND coalesce(order_approved_at, '') = ''
           AND coalesce(order_delivered_carrier_date, '') = '' AND coalesce(order_delivered_customer_date, '') = ''
           AND coalesce(order_estimated_delivery_date, '') = '' AND coalesce(payment_type, '') = ''
           AND coalesce(payment_sequential, '') = '' AND coalesce(payment_installments, '') = ''
           AND coalesce(payment_value, '') = '' AND coalesce(order_item_id, '') = ''
           AND coalesce(product_id, '') = '' AND coalesce(seller_ids, '') = ''
           AND coalesce(shipping_limit_date, '') = '' AND coalesce(price, '') = ''
           AND coalesce(freight_value, '') = '')
  AND coalesce(order_id, '') <> 'order_id'"""

_TIME_RE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'"
_INT_RE = r"'[+-]?[0-9]+'"
_AMOUNT_RE = r"'[+-]?[0-9]{1,8}(\.[0-9]{1,2})?'"


def _time_fails(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return f"(NOT regexp_full_match({t}, {_TIME_RE}) OR TRY_CAST({t} AS TIMESTAMP) IS NULL)"


def _not_blank(c: str) -> str:
    return f"trim(coalesce({c}, ''), {_WS}) <> ''"


def _array_literal_re() -> str:
    from ordertide.functions.lists import ARRAY_LITERAL_PATTERN

    # DuckDB has no possessive repetition, and its matcher needs none.
    return "'" + ARRAY_LITERAL_PATTERN.replace("*+", "*").replace("'", "''") + "'"


EXTRACT_REJECTS_SQL = f"""WITH lines AS ({SCAN_ORDER_CSV_SQL}),
checked AS (
  SELECT line_no, CASE
    WHEN coalesce(order_id, '') = '' OR length(order_id) > 32 THEN 'order_id'
    WHEN coalesce(customer_id, '') = '' OR length(customer_id) > 32 THEN 'customer_id'
    WHEN NOT {_not_blank("order_status")} THEN 'order_status'
    WHEN NOT {_not_blank("order_purchase_timestamp")} OR {_time_fails("order_purchase_timestamp")} THEN 'order_purchase_timestamp'
    WHEN """ + "\n      OR ".join(
    f"({_not_blank(c)} AND {_time_fails(c)})"
    for c in [
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "shipping_limit_date",
    ]
) + f""" THEN 'time'
    WHEN NOT regexp_full_match(coalesce(payment_sequential, ''), {_INT_RE}) OR TRY_CAST(payment_sequential AS INTEGER) IS NULL THEN 'payment_sequential'
    WHEN NOT regexp_full_match(coalesce(payment_installments, ''), {_INT_RE}) OR TRY_CAST(payment_installments AS INTEGER) IS NULL THEN 'payment_installments'
    WHEN NOT regexp_full_match(coalesce(order_item_id, ''), {_INT_RE}) OR TRY_CAST(order_item_id AS INTEGER) IS NULL THEN 'order_item_id'
    WHEN NOT regexp_full_match(coalesce(payment_value, ''), {_AMOUNT_RE}) THEN 'payment_value'
    WHEN NOT regexp_full_match(coalesce(price, ''), {_AMOUNT_RE}) THEN 'price'
    WHEN NOT regexp_full_match(coalesce(freight_value, ''), {_AMOUNT_RE}) THEN 'freight_value'
    WHEN NOT regexp_full_match(coalesce(product_id, ''), {_array_literal_re()}) THEN 'product_id'
  END AS reason
  FROM lines
)
SELECT line_no, reason FROM checked WHERE reason IS NOT NULL"""

LATE_DELIVERY_BY_REGION_SQL = f"""WITH {REGION_BASIS_CTES},
lateness AS (
  SELECT d.order_id, d.delivered > e.estimated AS late
  FROM (SELECT order_id, max(order_delivered_customer_date) AS delivered FROM fact GROUP BY order_id) d
  LEFT JOIN (SELECT order_id, max(order_estimated_delivery_date) AS estimated FROM order_staging GROUP BY order_id) e
    ON d.order_id = e.order_id
),
rows AS (SELECT c.*, l.late FROM counted c JOIN lateness l ON c.order_id = l.order_id WHERE l.late IS NOT NULL)
SELECT region, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_orders,
       count(*) FILTER (WHERE late) / count(*) AS late_share,
       sum(score) FILTER (WHERE late) / count(score) FILTER (WHERE late) AS mean_score_late,
       sum(score) FILTER (WHERE NOT late) / count(score) FILTER (WHERE NOT late) AS mean_score_on_time
FROM rows GROUP BY region"""

DELIVERY_BY_CATEGORY_SQL = f"""WITH {CURATED_FACT_CTES}, {ORDER_SCORES_CTE},
translated AS ({TRANSLATE_CATEGORIES_SQL}),
order_hours AS (SELECT order_id, max(delivery_time) AS hours FROM fact GROUP BY order_id),
order_products AS (SELECT DISTINCT order_id, unnest(product_id) AS product_id FROM fact),
categories AS (
  SELECT DISTINCT op.order_id, t.category_en
  FROM order_products op LEFT JOIN translated t ON op.product_id = t.product_id
  WHERE op.product_id IS NOT NULL
),
rows AS (
  SELECT c.category_en, h.hours, s.score
  FROM categories c JOIN order_hours h ON c.order_id = h.order_id
  LEFT JOIN order_scores s ON c.order_id = s.order_id
  WHERE h.hours >= 0
)
SELECT category_en, CAST(count(*) AS BIGINT) AS orders, CAST(sum(hours) AS DOUBLE) / count(*) / 24 AS mean_days,
       CAST(count(score) AS BIGINT) AS reviewed_orders, sum(score) / count(score) AS mean_score
FROM rows GROUP BY category_en"""

SELLER_DELIVERY_DELAYS_SQL = f"""WITH {CURATED_FACT_CTES},
order_hours AS (SELECT order_id, max(delivery_time) AS hours FROM fact GROUP BY order_id),
order_sellers AS (
  SELECT DISTINCT order_id, unnest(from_json(seller_ids, '["VARCHAR"]')) AS seller_id FROM fact
),
lateness AS (
  SELECT d.order_id, d.delivered > e.estimated AS late
  FROM (SELECT order_id, max(order_delivered_customer_date) AS delivered FROM fact GROUP BY order_id) d
  LEFT JOIN (SELECT order_id, max(order_estimated_delivery_date) AS estimated FROM order_staging GROUP BY order_id) e
    ON d.order_id = e.order_id
),
rows AS (
  SELECT s.seller_id, h.hours, l.late
  FROM order_sellers s JOIN order_hours h ON s.order_id = h.order_id JOIN lateness l ON s.order_id = l.order_id
  WHERE s.seller_id IS NOT NULL AND h.hours >= 0 AND l.late IS NOT NULL
)
SELECT seller_id, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_orders,
       count(*) FILTER (WHERE late) / count(*) AS late_share, CAST(sum(hours) AS DOUBLE) / count(*) / 24 AS mean_days
FROM rows GROUP BY seller_id"""

WAREHOUSE_FACT_SQL = f"""WITH {CURATED_FACT_CTES}
SELECT CAST("timestamp" AS DATE) AS load_date, {FACT_COLUMN_LIST} FROM fact"""

REGION_MONTH_TREND_SQL = f"""WITH {REGION_BASIS_CTES},
months AS (
  SELECT order_id, CAST(date_trunc('month', min(order_purchase_timestamp)) AS DATE) AS month FROM fact GROUP BY order_id
)
SELECT region, month, count(*) AS orders, CAST(sum(hours) AS DOUBLE) / count(*) / 24 AS mean_days,
       count(score) AS reviewed_orders, avg(score) AS mean_score
FROM counted JOIN months USING (order_id)
GROUP BY region, month"""

FULFILMENT_BY_REGION_SQL = f"""WITH {SELLER_REGIONS_CTE},
places AS (SELECT DISTINCT order_id, region FROM order_lines JOIN seller_regions USING (seller_id) WHERE region IS NOT NULL),
steps AS (
  SELECT region, h.*,
         epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS approval,
         epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at) AS handover,
         epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date) AS transit
  FROM order_headers h JOIN places USING (order_id)
)
SELECT region, count(*) AS orders, count(order_approved_at) AS approved, count(order_delivered_carrier_date) AS handed_over,
       count(order_delivered_customer_date) AS delivered,
       avg(approval) FILTER (approval >= 0) / 86400e6 AS approval_days,
       avg(handover) FILTER (handover >= 0) / 86400e6 AS handover_days,
       avg(transit) FILTER (transit >= 0) / 86400e6 AS transit_days
FROM steps GROUP BY region"""

# Least squares for two measures, from their covariances; if one determines the other, days alone explain the score.
REGION_SCORES_GIVEN_DELIVERY_SQL = f"""WITH {REGION_BASIS_CTES},
estimates AS (
  SELECT order_id, max(s.order_delivered_customer_date) AS delivered, max(s.order_estimated_delivery_date) AS estimated
  FROM order_staging s JOIN (SELECT DISTINCT id FROM prepared WHERE {COMPLETE_ROW}) USING (id) GROUP BY order_id
),
deliveries AS (
  SELECT b.order_id, b.region, b.hours / 24 AS x, sc.score AS s,
         greatest(date_diff('microsecond', e.estimated, e.delivered) / 86400000000, 0) AS y
  FROM basis_all b JOIN order_scores sc ON b.order_id = sc.order_id JOIN estimates e ON b.order_id = e.order_id
  WHERE b.hours >= 0 AND e.estimated IS NOT NULL
),
moments AS (
  SELECT avg(x) AS mx, avg(y) AS my, avg(s) AS ms, var_pop(x) AS xx, var_pop(y) AS yy,
         covar_pop(x, y) AS xy, covar_pop(x, s) AS xs, covar_pop(y, s) AS ys
  FROM (SELECT DISTINCT order_id, x, y, s FROM deliveries)
),
weights AS (
  SELECT *, CASE WHEN d > 1e-12 * xx * yy THEN (xs * yy - ys * xy) / d WHEN xx > 0 THEN xs / xx ELSE 0 END AS b,
         CASE WHEN d > 1e-12 * xx * yy THEN (ys * xx - xs * xy) / d WHEN xx > 0 OR yy = 0 THEN 0 ELSE ys / yy END AS c
  FROM (SELECT *, xx * yy - xy * xy AS d FROM moments)
)
SELECT region, count(*) AS orders, avg(x) AS mean_days, avg(y) AS mean_overrun, avg(s) AS mean_score,
       avg(ms + b * (x - mx) + c * (y - my)) AS expected_score
FROM deliveries, weights WHERE region IS NOT NULL GROUP BY region"""

# The order view as staging holds it after one load.
MARKETPLACE_TO_DASHBOARD_SQL = (
    f"""WITH order_staging AS (
  SELECT order_id AS ack_id, TIMESTAMP '2025-03-03 00:00:00' AS "timestamp", TIMESTAMP '2025-03-03 00:00:00' AS log_time,
         nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id, nullif(order_status, '') AS order_status,
         nullif(payment_type, '') AS payment_type, coalesce(CAST(to_json(seller_ids) AS VARCHAR), 'null') AS seller_ids,
         TIMESTAMP '2025-03-03 00:00:00' AS publish_time, 0 AS id,
         * EXCLUDE (order_id, customer_id, order_status, payment_type, seller_ids)
  FROM ({BUILD_ORDER_VIEW_SQL}) WHERE length(order_id) <= 32 AND length(customer_id) <= 32
), """
    + REGIONAL_DASHBOARD_SQL.removeprefix("WITH ")
)

REVIEW_RESPONSE_TIMES_SQL = f"""WITH {REGION_BASIS_CTES},
reviews AS (
  SELECT order_id,
         CAST(floor(date_diff('second', review_creation_date, review_answer_timestamp) / 3600) AS BIGINT) AS answer_hours
  FROM (SELECT DISTINCT * FROM order_reviews)
)
SELECT c.region, CAST(count(*) AS BIGINT) AS reviews, sum(r.answer_hours) / count(r.answer_hours) AS mean_answer_hours
FROM (SELECT DISTINCT order_id, region FROM counted) c JOIN reviews r ON c.order_id = r.order_id
GROUP BY c.region"""

QUERIES: dict[str, str] = {
    "append_fact_to_warehouse": WAREHOUSE_FACT_SQL,
    "region_month_trend": REGION_MONTH_TREND_SQL,
    "region_scores_given_delivery": REGION_SCORES_GIVEN_DELIVERY_SQL,
    "marketplace_to_dashboard": MARKETPLACE_TO_DASHBOARD_SQL,
    "fulfilment_by_region": FULFILMENT_BY_REGION_SQL,
    "curation_gate": CURATION_GATE_SQL,
    "staging_high_water_mark": STAGING_HIGH_WATER_MARK_SQL,
    "staging_rows_after_cursor": STAGING_ROWS_AFTER_CURSOR_SQL,
    "curate_staging_increment": CURATED_FACT_SQL,
    "backfill_staging_range": FACT_PER_ACK_SQL,
    "curate_with_lookback": FACT_PER_ACK_SQL,
    "curation_reconciliation": CURATION_RECONCILIATION_SQL,
    "curate_in_five_minute_rounds": FIVE_MINUTE_ROUNDS_SQL,
    "incomplete_row_causes": INCOMPLETE_ROW_CAUSES_SQL,
    "fact_order_grain": FACT_ORDER_GRAIN_SQL,
    "write_fact_fanout": FANOUT_ROW_COUNTS_SQL,
    "collection_rate_per_minute": COLLECTION_RATE_PER_MINUTE_SQL,
    "peak_collection_minute": PEAK_COLLECTION_MINUTE_SQL,
    "dedupe_staging_replays": DEDUPE_STAGING_REPLAYS_SQL,
    "newest_published_first": NEWEST_PUBLISHED_FIRST_SQL,
    "seller_region_dimension": SELLER_REGION_DIMENSION_SQL,
    "order_review_scores": ORDER_REVIEW_SCORES_SQL,
    "order_regions": ORDER_REGIONS_SQL,
    "order_kpis": ORDER_KPIS_SQL,
    "delivery_by_region": DELIVERY_BY_REGION_SQL,
    "reviews_by_region": REVIEWS_BY_REGION_SQL,
    "delivery_vs_reviews": DELIVERY_VS_REVIEWS_SQL,
    "macro_region_summary": MACRO_REGION_SUMMARY_SQL,
    "classify_regions": CLASSIFY_REGIONS_SQL,
    "regional_dashboard": REGIONAL_DASHBOARD_SQL,
    "region_rankings": REGION_RANKINGS_SQL,
    "review_score_distribution_by_region": REVIEW_SCORE_DISTRIBUTION_SQL,
    "negative_delivery_orders": NEGATIVE_DELIVERY_ORDERS_SQL,
    "late_delivery_by_region": LATE_DELIVERY_BY_REGION_SQL,
    "delivery_by_category": DELIVERY_BY_CATEGORY_SQL,
    "seller_delivery_delays": SELLER_DELIVERY_DELAYS_SQL,
    "review_response_times": REVIEW_RESPONSE_TIMES_SQL,
    "translate_categories": TRANSLATE_CATEGORIES_SQL,
    "untranslated_categories": UNTRANSLATED_CATEGORIES_SQL,
    "load_category_names": LOAD_CATEGORY_NAMES_SQL,
}
