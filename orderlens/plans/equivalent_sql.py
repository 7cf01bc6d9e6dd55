"""DuckDB SQL stating what each job returns, over the raw tables registered as views under
their own names (``order_headers``, ``order_items``, ...).

Tests run these statements with DuckDB and compare them with the Spark jobs. Money is summed as
``DECIMAL(18,2)`` on both sides and turned into ``DOUBLE`` at the end, so totals agree exactly.
Shared pieces are built from common table expressions; each ``*_SQL`` constant is a full
statement.
"""

from __future__ import annotations

from orderlens.sources.schemas import RAW_SCHEMAS


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# Cleaned orders, deduplicated items and payments, cleaned products and the wide fact table.
BASE_CTES = f"""
orders_clean AS (
  SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp,
         COALESCE(order_approved_at, order_purchase_timestamp) AS order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM order_headers
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
),
items AS (
  SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
         CAST({_nan('price')} AS DECIMAL(18,2)) AS price,
         CAST({_nan('freight_value')} AS DECIMAL(18,2)) AS freight_value
  FROM order_items
),
payments AS (
  SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments,
         CAST({_nan('payment_value')} AS DECIMAL(18,2)) AS payment_value
  FROM order_payments
),
products_clean AS (
  SELECT p.product_id, p.product_category_name, p.product_name_lenght, p.product_description_lenght,
         p.product_photos_qty, {_nan('p.product_weight_g')} AS product_weight_g,
         {_nan('p.product_length_cm')} AS product_length_cm, {_nan('p.product_height_cm')} AS product_height_cm,
         {_nan('p.product_width_cm')} AS product_width_cm,
         COALESCE(t.product_category_name_english, 'unknown') AS product_category_name_english
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE {_nan('p.product_weight_g')} IS NOT NULL
),
fact AS (
  SELECT o.*, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
         p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
         p.product_category_name_english,
         c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
         pay.payment_sequential, pay.payment_type, pay.payment_installments, pay.payment_value,
         r.review_score,
         CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
         strftime(o.order_purchase_timestamp, '%Y-%m') AS month_year,
         CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS purchase_hour,
         CAST(floor(CAST(date_diff('microsecond', o.order_delivered_customer_date,
                                   o.order_estimated_delivery_date) AS DOUBLE) / 86400000000.0) AS BIGINT)
           AS delivery_accuracy,
         CAST(date_diff('microsecond', o.order_purchase_timestamp, o.order_approved_at) AS DOUBLE) / 60000000.0
           AS approval_duration_min,
         CASE WHEN CAST(i.price AS DOUBLE) = 0 THEN NULL
              ELSE CAST(i.freight_value AS DOUBLE) / CAST(i.price AS DOUBLE) * 100.0 END AS shipping_ratio
  FROM orders_clean o
  LEFT JOIN items i ON o.order_id = i.order_id
  LEFT JOIN products_clean p ON i.product_id = p.product_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN payments pay ON o.order_id = pay.order_id
  LEFT JOIN order_reviews r ON o.order_id = r.order_id
),
sel AS (SELECT * FROM fact WHERE year IN (2017, 2018)),
totals AS (SELECT order_id, SUM(payment_value) AS order_total, COUNT(*) AS payment_count
           FROM payments GROUP BY order_id)
"""


def _with(body: str) -> str:
    """A full statement: the shared CTEs, then ``body``. Extra CTEs in ``body`` are named
    ``x_*`` and come first."""
    joiner = "," if body.lstrip().startswith("x_") else ""
    return f"WITH {BASE_CTES}{joiner}\n{body}"


def _money(expr: str) -> str:
    return f"CAST(COALESCE(SUM({expr}), 0) AS DOUBLE)"


REVENUE_BY_CATEGORY_SQL = _with(f"""
SELECT product_category_name_english, {_money('payment_value')} AS revenue
FROM sel WHERE product_category_name_english IS NOT NULL GROUP BY 1
""")

TOP_CATEGORIES_SQL = _with(f"""
x_rev AS (SELECT product_category_name_english, {_money('payment_value')} AS revenue
        FROM sel WHERE product_category_name_english IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_category_name_english) AS INTEGER) AS rank,
       product_category_name_english, revenue
FROM x_rev ORDER BY rank LIMIT 10
""")

MONTHLY_REVENUE_SQL = _with(f"""
x_mon AS (SELECT month_year, {_money('payment_value')} AS revenue FROM sel GROUP BY 1)
SELECT month_year, revenue, CAST(row_number() OVER (ORDER BY month_year) AS INTEGER) AS position FROM x_mon
""")

MONTHLY_REVENUE_STATS_SQL = _with(f"""
x_mon AS (SELECT month_year, {_money('payment_value')} AS revenue FROM sel GROUP BY 1),
x_q AS (SELECT revenue, row_number() OVER (ORDER BY revenue) AS r, COUNT(*) OVER () AS n FROM x_mon)
SELECT COUNT(*) AS months,
       CAST(SUM(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*) AS mean_revenue,
       MIN(revenue) AS min_revenue, MAX(revenue) AS max_revenue,
       (MAX(CASE WHEN r = (n - 1) // 2 + 1 THEN revenue END) + MAX(CASE WHEN r = n // 2 + 1 THEN revenue END))
         / 2.0 AS median_revenue
FROM x_q HAVING COUNT(*) > 0
""")

PEAK_MONTH_SQL = _with(f"""
x_mon AS (SELECT month_year, {_money('payment_value')} AS revenue FROM sel GROUP BY 1)
SELECT month_year, revenue FROM x_mon ORDER BY revenue DESC, month_year LIMIT 1
""")

CATEGORY_MONTHLY_REVENUE_SQL = _with(f"""
SELECT product_category_name_english, month_year, {_money('payment_value')} AS revenue
FROM sel WHERE product_category_name_english IS NOT NULL GROUP BY 1, 2
""")

ORDER_TOTALS_SQL = _with("""
SELECT order_id, CAST(order_total AS DOUBLE) AS order_total, CAST(payment_count AS BIGINT) AS payment_count
FROM totals
""")

ORDER_GRAIN_REVENUE_SQL = _with("""
x_oc AS (SELECT DISTINCT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month_year
         FROM orders_clean WHERE year(order_purchase_timestamp) IN (2017, 2018))
SELECT month_year, CAST(SUM(order_total) AS DOUBLE) AS revenue, COUNT(DISTINCT order_id) AS orders
FROM x_oc JOIN totals USING (order_id) GROUP BY month_year
""")

DASHBOARD_KPIS_SQL = _with(f"""
SELECT {_money('payment_value')} AS total_revenue,
       COUNT(DISTINCT order_id) AS total_orders,
       {_money('payment_value')} / COUNT(DISTINCT order_id) AS avg_order_value,
       COUNT(DISTINCT customer_unique_id) AS total_customers,
       strftime(MIN(order_purchase_timestamp), '%b %Y') AS first_month,
       strftime(MAX(order_purchase_timestamp), '%b %Y') AS last_month
FROM sel HAVING COUNT(*) > 0
""")

FILTER_DOMAINS_SQL = _with("""
SELECT 'year' AS kind, CAST(year AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position
FROM (SELECT DISTINCT year FROM fact WHERE year IS NOT NULL)
UNION ALL
SELECT 'category', product_category_name_english,
       CAST(row_number() OVER (ORDER BY product_category_name_english) AS INTEGER)
FROM (SELECT DISTINCT product_category_name_english FROM fact WHERE product_category_name_english IS NOT NULL)
""")


def _label(x: str, decimals: int) -> str:
    sign = f"CASE WHEN {x} < 0 THEN '-' ELSE '' END"
    if decimals == 0:
        body = f"format('{{:,}}', CAST(round_even(abs({x}), 0) AS BIGINT))"
    else:
        body = f"format('{{:,.{decimals}f}}', abs({x}))"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE 'R$ ' || {sign} || {body} END"


REVENUE_LABELS_SQL = _with(f"""
x_rev AS (SELECT product_category_name_english AS label, {_money('payment_value')} AS revenue
          FROM sel WHERE product_category_name_english IS NOT NULL GROUP BY 1
          ORDER BY revenue DESC, label LIMIT 10),
x_mon AS (SELECT month_year AS label, {_money('payment_value')} AS revenue FROM sel GROUP BY 1),
x_rows AS (SELECT 'category' AS kind, label, revenue FROM x_rev UNION ALL SELECT 'month', label, revenue FROM x_mon)
SELECT kind, label, revenue, {_label('revenue', 0)} AS amount_text,
       'R$' || CASE WHEN revenue < 0 THEN '-' ELSE '' END || format('{{:,.2f}}', abs(revenue) / 1000000.0) || 'M'
         AS millions_text
FROM x_rows
""")

_REPORT_COLS = (
    "order_id, order_purchase_timestamp, CAST(payment_value AS DOUBLE) AS payment_value, payment_type, "
    "CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value, product_weight_g, "
    "review_score, product_category_name_english, customer_unique_id, customer_city, year, month_year, purchase_hour"
)
_REPORT_ORDER = (
    "order_purchase_timestamp NULLS FIRST, order_id NULLS FIRST, payment_value NULLS FIRST, "
    "payment_type NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST, product_weight_g NULLS FIRST, "
    "review_score NULLS FIRST, product_category_name_english NULLS FIRST, customer_unique_id NULLS FIRST, "
    "customer_city NULLS FIRST, year NULLS FIRST, month_year NULLS FIRST, purchase_hour NULLS FIRST"
)

FACT_SELECTION_SQL = _with(f"SELECT {_REPORT_COLS} FROM sel")

PREVIEW_ROWS_SQL = _with(f"""
x_view AS (SELECT {_REPORT_COLS} FROM sel)
SELECT CAST(row_number() OVER (ORDER BY {_REPORT_ORDER}) AS INTEGER) AS position, *
FROM x_view ORDER BY {_REPORT_ORDER} LIMIT 10
""")

PAYMENT_TYPE_COUNTS_SQL = _with("""
x_c AS (SELECT payment_type, COUNT(*) AS row_count FROM fact WHERE payment_type IS NOT NULL GROUP BY 1)
SELECT payment_type, row_count,
       CAST(row_number() OVER (ORDER BY row_count DESC, payment_type) AS INTEGER) AS position FROM x_c
""")

HOURLY_ACTIVITY_SQL = _with("""
SELECT purchase_hour, COUNT(*) AS row_count FROM fact WHERE purchase_hour IS NOT NULL GROUP BY 1
""")

REVIEW_SCORE_COUNTS_SQL = _with("""
SELECT CAST(review_score AS INTEGER) AS review_score, COUNT(*) AS row_count
FROM fact WHERE review_score IS NOT NULL GROUP BY 1
""")

FREIGHT_BY_STATE_SQL = _with("""
x_m AS (SELECT customer_state, CAST(SUM(freight_value) AS DOUBLE) / COUNT(freight_value) AS mean_freight
        FROM fact WHERE customer_state IS NOT NULL GROUP BY 1)
SELECT customer_state, mean_freight,
       CAST(row_number() OVER (ORDER BY mean_freight DESC NULLS LAST, customer_state) AS INTEGER) AS position
FROM x_m
""")

FREIGHT_SUBSIDY_CATEGORIES_SQL = _with("""
SELECT product_category_name_english, AVG(shipping_ratio) AS mean_shipping_ratio, COUNT(*) AS row_count
FROM fact WHERE shipping_ratio < 100 AND product_category_name_english IS NOT NULL
GROUP BY 1 HAVING AVG(shipping_ratio) > 30
""")

TOP_CITIES_SQL = _with("""
x_c AS (SELECT customer_city, COUNT(*) AS row_count FROM fact WHERE customer_city IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, customer_city) AS INTEGER) AS position,
       customer_city, row_count
FROM x_c ORDER BY position LIMIT 10
""")

_ACCURACY = (
    "CAST(floor(CAST(date_diff('microsecond', order_delivered_customer_date, order_estimated_delivery_date) "
    "AS DOUBLE) / 86400000000.0) AS BIGINT)"
)

DELIVERY_PERFORMANCE_BY_STATE_SQL = _with(f"""
x_d AS (SELECT c.customer_state, {_ACCURACY} AS acc FROM orders_clean o JOIN customers c USING (customer_id))
SELECT customer_state, COUNT(*) AS orders, CAST(SUM(acc) AS DOUBLE) / COUNT(acc) AS mean_accuracy,
       COUNT(*) FILTER (WHERE acc < 0) AS late_orders,
       CAST(COUNT(*) FILTER (WHERE acc < 0) AS DOUBLE) / COUNT(*) * 100.0 AS late_pct
FROM x_d WHERE customer_state IS NOT NULL GROUP BY 1
""")

LATE_DELIVERY_BY_MONTH_SQL = _with(f"""
x_d AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month_year, {_ACCURACY} AS acc FROM orders_clean)
SELECT month_year, COUNT(*) AS orders, COUNT(*) FILTER (WHERE acc < 0) AS late_orders,
       CAST(COUNT(*) FILTER (WHERE acc < 0) AS DOUBLE) / COUNT(*) * 100.0 AS late_pct
FROM x_d GROUP BY 1
""")

MEAN_FREIGHT_SQL = _with(
    "SELECT CAST(SUM(freight_value) AS DOUBLE) / COUNT(freight_value) AS mean_freight FROM fact"
)
MEAN_APPROVAL_MINUTES_SQL = _with("""
SELECT CAST(SUM(date_diff('microsecond', order_purchase_timestamp, order_approved_at))
            FILTER (WHERE approval_duration_min < 120) AS DOUBLE)
       / COUNT(*) FILTER (WHERE approval_duration_min < 120) / 60000000.0 AS mean_approval_minutes
FROM fact
""")
MEAN_SHIPPING_RATIO_SQL = _with(
    "SELECT AVG(shipping_ratio) FILTER (WHERE shipping_ratio < 100) AS mean_shipping_ratio FROM fact"
)

MEDIAN_PAYMENT_SQL = _with("""
x_v AS (SELECT CAST(payment_value AS DOUBLE) AS v, row_number() OVER (ORDER BY payment_value) AS r,
               COUNT(*) OVER () AS n FROM fact WHERE payment_value IS NOT NULL)
SELECT (MAX(CASE WHEN r = (n - 1) // 2 + 1 THEN v END) + MAX(CASE WHEN r = n // 2 + 1 THEN v END)) / 2.0
         AS median_payment
FROM x_v
""")

_CORR_COLS = ["price", "freight_value", "product_weight_g", "review_score"]


def _corr_rows() -> str:
    parts = []
    for a in _CORR_COLS:
        for b in _CORR_COLS:
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            r = f"corr({y}, {x})"
            guard = (
                f"COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
                f"AND var_pop({x}) FILTER (WHERE {b} IS NOT NULL) > 0 "
                f"AND var_pop({y}) FILTER (WHERE {a} IS NOT NULL) > 0"
            )
            value = "1.0" if a == b else r
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN {guard} THEN {value} END AS r FROM fact"
            )
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _with(_corr_rows())


def _hist(column: str, bins: int, below: float | None) -> str:
    cap = f" AND CAST({column} AS DOUBLE) < {float(below)}" if below is not None else ""
    return _with(f"""
x_v AS (SELECT CAST({column} AS DOUBLE) AS x FROM fact WHERE {column} IS NOT NULL{cap}),
x_s AS (SELECT MIN(x) AS mn, MAX(x) AS mx FROM x_v HAVING COUNT(*) > 0),
x_r AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
        FROM x_s),
x_w AS (SELECT lo, hi, (hi - lo) / {float(bins)} AS w FROM x_r),
x_g AS (SELECT x, lo, w, LEAST(CAST(floor((x - lo) / (hi - lo) * {float(bins)}) AS INTEGER), {bins - 1}) AS g
        FROM x_v, x_w),
x_d AS (SELECT x, lo, w, CASE WHEN x < lo + g * w THEN g - 1 ELSE g END AS g FROM x_g),
x_u AS (SELECT CASE WHEN g < {bins - 1} AND x >= lo + (g + 1) * w THEN g + 1 ELSE g END AS bin FROM x_d),
x_c AS (SELECT bin, COUNT(*) AS row_count FROM x_u GROUP BY bin)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + b.bin * w AS lower,
       CASE WHEN b.bin = {bins - 1} THEN hi ELSE lo + (b.bin + 1) * w END AS upper,
       CAST(COALESCE(c.row_count, 0) AS BIGINT) AS row_count
FROM (SELECT range AS bin FROM range({bins})) b CROSS JOIN x_w LEFT JOIN x_c c ON b.bin = c.bin
""")


HIST_DELIVERY_ACCURACY_SQL = _hist("delivery_accuracy", 50, None)
HIST_FREIGHT_SQL = _hist("freight_value", 40, 100)
HIST_APPROVAL_MINUTES_SQL = _hist("approval_duration_min", 40, 120)
HIST_PRICE_SQL = _hist("price", 40, 500)
HIST_PAYMENT_SQL = _hist("payment_value", 50, 1000)
HIST_SHIPPING_RATIO_SQL = _hist("shipping_ratio", 40, 100)

STATUS_COUNTS_SQL = """
WITH x_c AS (SELECT order_status, COUNT(*) AS order_count FROM order_headers
             WHERE order_status IS NOT NULL GROUP BY 1)
SELECT order_status, order_count,
       CAST(row_number() OVER (ORDER BY order_count DESC, order_status) AS INTEGER) AS position FROM x_c
"""

NULL_PROFILE_BY_STATUS_SQL = """
SELECT order_status,
       COUNT(*) FILTER (WHERE order_approved_at IS NULL) AS approved_nulls,
       COUNT(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS carrier_nulls,
       COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS delivered_nulls
FROM order_headers WHERE order_status IS NOT NULL GROUP BY 1
"""

NEGATIVE_COUNTS_SQL = """
SELECT 'payment_value' AS measure, COUNT(*) FILTER (WHERE payment_value < 0) AS negative_count FROM order_payments
UNION ALL SELECT 'price', COUNT(*) FILTER (WHERE price < 0) FROM order_items
UNION ALL SELECT 'freight_value', COUNT(*) FILTER (WHERE freight_value < 0) FROM order_items
"""

REVIEW_SCORE_RANGE_SQL = """
SELECT CAST(MIN(review_score) AS INTEGER) AS min_score, CAST(MAX(review_score) AS INTEGER) AS max_score
FROM order_reviews
"""

RAW_TABLE_NAMES = [
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "products",
    "sellers",
    "category_translation",
]

DUPLICATE_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}))"
    f" AS BIGINT) AS duplicate_rows"
    for t in RAW_TABLE_NAMES
)

DEDUP_COUNTS_SQL = """
WITH x_o AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp,
         COALESCE(order_approved_at, order_purchase_timestamp) AS order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM order_headers WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT 'orders_clean' AS table_name, (SELECT COUNT(*) FROM x_o) AS rows_before,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM x_o)) AS rows_after,
       (SELECT COUNT(*) FROM x_o) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM x_o)) AS removed
UNION ALL
SELECT 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)),
       (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL
SELECT 'order_payments', (SELECT COUNT(*) FROM order_payments),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments)),
       (SELECT COUNT(*) FROM order_payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments))
"""

# --- RFM ----------------------------------------------------------------------------------

_SEGMENT_CASE = """CASE WHEN R_Score >= 4 AND F_Score >= 4 AND M_Score >= 4 THEN 'Champions'
            WHEN R_Score >= 3 AND F_Score >= 3 THEN 'Loyal Customers'
            WHEN R_Score >= 4 AND F_Score <= 2 THEN 'New Customers'
            WHEN R_Score <= 2 AND F_Score >= 3 THEN 'At Risk'
            WHEN R_Score <= 2 AND F_Score <= 2 THEN 'Lost'
            ELSE 'Potential Loyalists' END"""


def _bin(rank: str) -> str:
    return f"CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, (5 * ({rank} - 1) + n - 2) // (n - 1)) END"


def _scored(rows_cte: str) -> str:
    """CTEs turning (customer_unique_id, order_id, order_purchase_timestamp, amount) rows into
    ``rfm`` with measures, scores and segment."""
    return f"""
x_rows AS ({rows_cte}),
x_ref AS (SELECT MAX(order_purchase_timestamp) + INTERVAL 1 DAY AS ref FROM x_rows),
x_m AS (
  SELECT customer_unique_id,
         CAST(floor(CAST(date_diff('microsecond', MAX(order_purchase_timestamp), (SELECT ref FROM x_ref)) AS DOUBLE)
                    / 86400000000.0) AS BIGINT) AS Recency,
         COUNT(DISTINCT order_id) AS Frequency,
         COALESCE(SUM(amount), 0) AS Monetary_dec
  FROM x_rows GROUP BY customer_unique_id),
x_r AS (
  SELECT *, COUNT(*) OVER () AS n,
         rank() OVER (ORDER BY Recency) AS rr,
         row_number() OVER (ORDER BY Frequency, customer_unique_id) AS fr,
         rank() OVER (ORDER BY Monetary_dec) AS mr
  FROM x_m),
x_s AS (
  SELECT customer_unique_id, Recency, Frequency, CAST(Monetary_dec AS DOUBLE) AS Monetary,
         CAST(6 - {_bin('rr')} AS INTEGER) AS R_Score,
         CAST({_bin('fr')} AS INTEGER) AS F_Score,
         CAST({_bin('mr')} AS INTEGER) AS M_Score
  FROM x_r),
rfm AS (
  SELECT *, CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Score,
         CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Total,
         {_SEGMENT_CASE} AS Segment
  FROM x_s)"""


_ORDER_GRAIN_ROWS = """SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp, t.order_total AS amount
  FROM orders_clean o JOIN customers c ON o.customer_id = c.customer_id JOIN totals t ON o.order_id = t.order_id"""
_FACT_GRAIN_ROWS = """SELECT customer_unique_id, order_id, order_purchase_timestamp, payment_value AS amount
  FROM sel WHERE customer_unique_id IS NOT NULL"""


def _rfm(body: str, fact_grain: bool = False) -> str:
    rows = _FACT_GRAIN_ROWS if fact_grain else _ORDER_GRAIN_ROWS
    return f"WITH {BASE_CTES},{_scored(rows)}\n{body}"


RFM_SEGMENTS_SQL = _rfm("""SELECT customer_unique_id, Recency, Frequency, Monetary, R_Score, F_Score, M_Score,
       RFM_Score, RFM_Total, Segment FROM rfm""")

DASHBOARD_RFM_SQL = _rfm(
    "SELECT customer_unique_id, Recency, Frequency, Monetary, R_Score, F_Score, M_Score, Segment FROM rfm",
    fact_grain=True,
)

_SEGMENTS = """x_seg AS (SELECT * FROM (VALUES (1, 'Champions'), (2, 'Loyal Customers'), (3, 'Potential Loyalists'),
                               (4, 'New Customers'), (5, 'At Risk'), (6, 'Lost')) v(display_order, Segment))"""


def _r1(x: str) -> str:
    return f"round_even(({x}) * 10.0, 0) / 10.0"


_SUMMARY = f"""x_sum AS (
  SELECT Segment, COUNT(*) AS customers,
         {_r1('CAST(SUM(Recency) AS DOUBLE) / COUNT(*)')} AS avg_recency,
         {_r1('CAST(SUM(Frequency) AS DOUBLE) / COUNT(*)')} AS avg_frequency,
         {_r1('CAST(SUM(CAST(Monetary AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*)')} AS avg_monetary,
         {_r1('CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM rfm) * 100.0')} AS pct
  FROM rfm GROUP BY Segment)"""

SEGMENT_SUMMARY_SQL = _rfm(f""",{_SUMMARY}
SELECT *, CAST(row_number() OVER (ORDER BY customers DESC, Segment) AS INTEGER) AS position FROM x_sum""")

SEGMENT_SUMMARY_REPORT_SQL = _rfm(
    f""",{_SUMMARY},{_SEGMENTS}
SELECT display_order, s.Segment, customers, avg_recency, avg_frequency, avg_monetary, pct,
       {_label('avg_monetary', 0)} AS monetary_text
FROM x_seg s LEFT JOIN x_sum USING (Segment)""",
    fact_grain=True,
)

SEGMENT_COUNTS_SQL = _rfm(f""",{_SEGMENTS}
SELECT display_order, s.Segment, CAST(COUNT(r.customer_unique_id) AS BIGINT) AS customers
FROM x_seg s LEFT JOIN rfm r USING (Segment) GROUP BY display_order, s.Segment""")

SEGMENT_AVG_MONETARY_SQL = _rfm(f""",{_SEGMENTS}
SELECT display_order, s.Segment,
       COALESCE(CAST(SUM(CAST(r.Monetary AS DECIMAL(18,2))) AS DOUBLE) / COUNT(r.Monetary), 0.0) AS avg_monetary
FROM x_seg s LEFT JOIN rfm r USING (Segment) GROUP BY display_order, s.Segment""")

CHAMPIONS_KPI_SQL = _rfm(
    """SELECT CAST(COUNT(*) FILTER (WHERE Segment = 'Champions') AS BIGINT) AS champions,
       CAST(COUNT(*) FILTER (WHERE Segment = 'Champions') AS DOUBLE) / COUNT(*) * 100.0 AS champions_pct,
       COALESCE(CAST(SUM(CAST(Monetary AS DECIMAL(18,2))) FILTER (WHERE Segment = 'Champions') AS DOUBLE)
                / COUNT(*) FILTER (WHERE Segment = 'Champions'), 0.0) AS champions_avg_monetary
FROM rfm HAVING COUNT(*) > 0""",
    fact_grain=True,
)

LARGEST_SEGMENT_SQL = _rfm(
    f""",{_SEGMENTS},
x_c AS (SELECT display_order, s.Segment, COUNT(r.customer_unique_id) AS customers
        FROM x_seg s LEFT JOIN rfm r USING (Segment) GROUP BY display_order, s.Segment)
SELECT Segment, CAST(customers AS BIGINT) AS customers,
       CAST(customers AS DOUBLE) / (SELECT COUNT(*) FROM rfm) * 100.0 AS pct
FROM x_c WHERE (SELECT COUNT(*) FROM rfm) > 0 ORDER BY customers DESC, display_order LIMIT 1""",
    fact_grain=True,
)


def _cell(k: int) -> str:
    return (
        f"CAST(SUM(CAST(Monetary AS DECIMAL(18,2))) FILTER (WHERE F_Score = {k}) AS DOUBLE)"
        f" / COUNT(*) FILTER (WHERE F_Score = {k}) AS f{k}"
    )


RFM_PIVOT_SQL = _rfm(
    f""",x_g AS (SELECT R_Score, {', '.join(_cell(k) for k in range(1, 6))} FROM rfm GROUP BY R_Score)
SELECT CAST(v.r AS INTEGER) AS R_Score, f1, f2, f3, f4, f5
FROM (SELECT range AS r FROM range(1, 6)) v LEFT JOIN x_g ON v.r = x_g.R_Score"""
)

RFM_PIVOT_CELL_SQL = _rfm(
    """SELECT CAST(SUM(CAST(Monetary AS DECIMAL(18,2))) FILTER (WHERE R_Score = 5 AND F_Score = 5) AS DOUBLE)
       / COUNT(*) FILTER (WHERE R_Score = 5 AND F_Score = 5) AS avg_monetary FROM rfm"""
)

TOP_CUSTOMERS_IN_SEGMENT_SQL = _rfm(
    f""",x_t AS (SELECT * FROM rfm WHERE Segment = 'Champions' ORDER BY Monetary DESC, customer_unique_id LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY Monetary DESC, customer_unique_id) AS INTEGER) AS position,
       customer_unique_id, Recency, Frequency, Monetary, {_label('Monetary', 2)} AS monetary_text
FROM x_t""",
    fact_grain=True,
)

def _is_null(table: str, column: str) -> str:
    floating = dict(RAW_SCHEMAS[table])[column] in ("double", "decimal(18,2)")
    return f"({column} IS NULL OR isnan({column}))" if floating else f"{column} IS NULL"


def _null_counts() -> str:
    parts = []
    for t in RAW_TABLE_NAMES:
        n = f"(SELECT COUNT(*) FROM {t})"
        for c, _ in RAW_SCHEMAS[t]:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                f"(SELECT COUNT(*) FROM {t} WHERE {_is_null(t, c)}) AS null_count, {n} AS row_count"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = f"""
WITH x_n AS ({_null_counts()})
SELECT table_name, column_name, null_count, CAST(null_count AS DOUBLE) / row_count * 100.0 AS null_pct
FROM x_n WHERE null_count > 0
"""

DATA_QUALITY_AUDIT_SQL = f"""
WITH x_n AS ({_null_counts()})
{" UNION ALL ".join(f"SELECT '{t}' AS table_name, 'rows' AS check, CAST(NULL AS VARCHAR) AS column_name, (SELECT COUNT(*) FROM {t}) AS value" for t in RAW_TABLE_NAMES)}
UNION ALL
{" UNION ALL ".join(f"SELECT '{t}', 'columns', NULL, CAST({len(RAW_SCHEMAS[t])} AS BIGINT)" for t in RAW_TABLE_NAMES)}
UNION ALL
SELECT table_name, 'nulls', column_name, null_count FROM x_n WHERE null_count > 0
UNION ALL
SELECT table_name, 'duplicates', NULL, duplicate_rows FROM ({DUPLICATE_COUNT_SQL})
UNION ALL
SELECT CASE WHEN measure = 'payment_value' THEN 'order_payments' ELSE 'order_items' END, 'negative', measure,
       negative_count FROM ({NEGATIVE_COUNTS_SQL})
UNION ALL
SELECT 'order_reviews', 'min', 'review_score', CAST(MIN(review_score) AS BIGINT) FROM order_reviews
  HAVING MIN(review_score) IS NOT NULL
UNION ALL
SELECT 'order_reviews', 'max', 'review_score', CAST(MAX(review_score) AS BIGINT) FROM order_reviews
  HAVING MAX(review_score) IS NOT NULL
"""

TABLE_SHAPES_SQL = _with(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count, "
        f"CAST({len(RAW_SCHEMAS[t])} AS INTEGER) AS column_count"
        for t in RAW_TABLE_NAMES
    )
    + " UNION ALL SELECT 'orders_clean', (SELECT COUNT(*) FROM orders_clean), 8"
    + " UNION ALL SELECT 'products_clean', (SELECT COUNT(*) FROM products_clean), 10"
    + " UNION ALL SELECT 'order_fact', (SELECT COUNT(*) FROM fact), 38"
)

def _schema_rows() -> str:
    type_names = (
        "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
        "WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END"
    )
    parts = []
    for t in RAW_TABLE_NAMES:
        for c, _ in RAW_SCHEMAS[t]:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                f"(SELECT CAST(ordinal_position AS INTEGER) FROM information_schema.columns "
                f"WHERE table_name = '{t}' AND column_name = '{c}') AS position, "
                f"(SELECT {type_names} FROM information_schema.columns "
                f"WHERE table_name = '{t}' AND column_name = '{c}') AS data_type, "
                f"(SELECT COUNT(*) FROM {t} WHERE NOT {_is_null(t, c)}) AS non_null, "
                f"(SELECT COUNT(*) FROM {t}) AS row_count"
            )
    return "\nUNION ALL\n".join(parts)


SCHEMA_PROFILE_SQL = _schema_rows()

CLEAN_ORDERS_SQL = _with("SELECT * FROM orders_clean")
CLEAN_PRODUCTS_SQL = _with("SELECT * FROM products_clean")
BUILD_ORDER_FACT_SQL = _with("SELECT * FROM fact")
REPORT_VIEW_SQL = _with(f"SELECT {_REPORT_COLS} FROM fact")

INGEST_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count, "
    f"CAST({len(RAW_SCHEMAS[t])} AS INTEGER) AS column_count"
    for t in RAW_TABLE_NAMES
)


def _first_rows_with_nulls(t: str) -> str:
    cols = [c for c, _ in RAW_SCHEMAS[t]]

    def val(c):
        return _nan(c) if dict(RAW_SCHEMAS[t])[c] in ("double", "decimal(18,2)") else c

    any_null = " OR ".join(_is_null(t, c) for c in cols)
    order = ", ".join(f"{val(c)} NULLS FIRST" for c in cols)
    names = ", ".join(f"CASE WHEN {_is_null(t, c)} THEN '{c}' END" for c in cols)
    return f"""(SELECT '{t}' AS table_name, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position,
        CAST({cols[0]} AS VARCHAR) AS row_key, list_filter([{names}], lambda x: x IS NOT NULL) AS null_columns
 FROM {t} WHERE {any_null} ORDER BY {order} LIMIT 5)"""


ROWS_WITH_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM {_first_rows_with_nulls(t)}" for t in ("order_headers", "order_reviews", "products")
)


def _describe(m: str) -> str:
    x = f"CAST({m} AS DOUBLE)"
    total = f"CAST(SUM(CAST({m} AS DECIMAL(18,2))) AS DOUBLE)" if m == "Monetary" else f"CAST(SUM({m}) AS DOUBLE)"
    stats = [
        ("count", f"CAST(COUNT({m}) AS DOUBLE)"),
        ("mean", f"{total} / COUNT({m})"),
        ("std", f"stddev_samp({x})"),
        ("min", f"MIN({x})"),
        ("25%", f"quantile_cont({x}, 0.25)"),
        ("50%", f"quantile_cont({x}, 0.5)"),
        ("75%", f"quantile_cont({x}, 0.75)"),
        ("max", f"MAX({x})"),
    ]
    return " UNION ALL ".join(
        f"SELECT '{m}' AS measure, '{name}' AS statistic, round_even(({expr}) * 100.0, 0) / 100.0 AS value "
        f"FROM rfm HAVING COUNT(*) > 0"
        for name, expr in stats
    )


RFM_DESCRIBE_SQL = _rfm(" UNION ALL ".join(_describe(m) for m in ("Recency", "Frequency", "Monetary")))

# --- investigations -----------------------------------------------------------------------


def _reference(table: str, column: str, parent: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table,
       COUNT(*) AS row_count, COUNT(*) - COUNT({column}) AS null_rows,
       COUNT(*) FILTER ({column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL))
         AS orphan_rows,
       (SELECT COUNT(*) FROM (SELECT {column} FROM (SELECT DISTINCT * FROM {parent}) WHERE {column} IS NOT NULL
                              GROUP BY 1 HAVING COUNT(*) > 1)) AS ambiguous_keys
FROM {table}"""


KEY_INTEGRITY_AUDIT_SQL = "\nUNION ALL".join(
    [
        _reference("order_headers", "customer_id", "customers"),
        _reference("order_items", "order_id", "order_headers"),
        _reference("order_payments", "order_id", "order_headers"),
        _reference("order_reviews", "order_id", "order_headers"),
        _reference("order_items", "product_id", "products"),
        _reference("order_items", "seller_id", "sellers"),
        _reference("products", "product_category_name", "category_translation"),
    ]
)

PAYMENT_RECONCILIATION_SQL = _with("""
x_i AS (SELECT order_id, SUM(price + freight_value) AS t FROM items GROUP BY 1),
x_t AS (SELECT DISTINCT o.order_id, COALESCE(i.t, 0) AS item_total, COALESCE(p.order_total, 0) AS paid_total
        FROM orders_clean o LEFT JOIN x_i i USING (order_id) LEFT JOIN totals p USING (order_id))
SELECT order_id, CAST(item_total AS DOUBLE) AS item_total, CAST(paid_total AS DOUBLE) AS paid_total,
       CAST(paid_total - item_total AS DOUBLE) AS difference
FROM x_t WHERE paid_total <> item_total
""")

BUNDLE_CANDIDATES_SQL = _with("""
x_b AS (SELECT DISTINCT order_id, product_id FROM order_items
        WHERE order_id IN (SELECT order_id FROM orders_clean) AND product_id IS NOT NULL),
x_n AS (SELECT product_id, COUNT(*) AS n FROM x_b GROUP BY 1),
x_p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
        FROM x_b a JOIN x_b b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM x_b) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM x_p JOIN x_n a ON product_a = a.product_id JOIN x_n b ON product_b = b.product_id
""")

ONE_STAR_CAUSES_SQL = _with(f"""
x_late AS (SELECT order_id, MAX({_ACCURACY} < 0) AS late FROM orders_clean GROUP BY 1),
x_r AS (SELECT row_number() OVER () AS review, r.*, late FROM order_reviews r JOIN x_late USING (order_id)
        WHERE review_score IS NOT NULL),
x_found AS (
  SELECT review, review_score, 'delivery' AS factor, CASE WHEN late THEN 'late' ELSE 'on_time' END AS item FROM x_r
  UNION
  SELECT review, review_score, 'category', product_category_name_english
  FROM x_r JOIN order_items USING (order_id) JOIN products_clean USING (product_id)
  UNION
  SELECT review, review_score, 'word', lower(unnest(regexp_extract_all(
           concat_ws(chr(10), review_comment_title, review_comment_message), '\\p{{L}}[\\p{{L}}\\p{{M}}]*')))
  FROM x_r)
SELECT factor, item, COUNT(*) AS reviews, COUNT(*) FILTER (review_score = 1) AS one_star,
       CAST(COUNT(*) FILTER (review_score = 1) AS DOUBLE) / COUNT(*) * 100.0 AS one_star_pct
FROM x_found GROUP BY 1, 2
""")

REVENUE_SLOWDOWN_SQL = _with(f"""
x_o AS (SELECT *, year(order_purchase_timestamp) * 4 + quarter(order_purchase_timestamp) - 1 AS q FROM orders_clean),
x_d AS (SELECT DISTINCT q, order_id FROM x_o),
x_rev AS (SELECT q, COUNT(*) AS orders, CAST(COALESCE(SUM(order_total), 0) AS DOUBLE) AS revenue
          FROM x_d LEFT JOIN totals USING (order_id) GROUP BY q),
x_late AS (SELECT q, AVG(CASE WHEN {_ACCURACY} < 0 THEN 100.0 ELSE 0.0 END) AS late_pct FROM x_o GROUP BY q),
x_score AS (SELECT q, AVG(review_score) AS mean_review_score FROM x_d JOIN order_reviews USING (order_id) GROUP BY q),
x_new AS (SELECT q, COUNT(*) AS new_people
          FROM (SELECT customer_unique_id, MIN(q) AS q FROM x_o JOIN customers USING (customer_id) GROUP BY 1) GROUP BY q)
SELECT format('{{:04d}}-Q{{}}', a.q // 4, a.q % 4 + 1) AS quarter, a.orders, a.revenue,
       CASE WHEN b.revenue > 0 THEN (a.revenue - b.revenue) / b.revenue * 100.0 END AS change_pct,
       CASE WHEN c.revenue > 0 THEN (a.revenue - c.revenue) / c.revenue * 100.0 END AS year_change_pct,
       COALESCE(new_people, 0) AS new_people, late_pct, mean_review_score
FROM x_rev a LEFT JOIN x_rev b ON b.q = a.q - 1 LEFT JOIN x_rev c ON c.q = a.q - 4
LEFT JOIN x_late ON x_late.q = a.q LEFT JOIN x_score ON x_score.q = a.q LEFT JOIN x_new ON x_new.q = a.q
""")

SELLER_SCORECARD_SQL = _with("""
x_s AS (SELECT i.*, o.order_delivered_carrier_date AS handed FROM orders_clean o JOIN items i USING (order_id)),
x_sum AS (SELECT seller_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS units, SUM(price) AS revenue,
                 AVG(CASE WHEN handed > shipping_limit_date THEN 100.0 WHEN handed IS NOT NULL THEN 0.0 END) AS late
          FROM x_s GROUP BY 1),
x_score AS (SELECT seller_id, AVG(review_score) AS score
            FROM (SELECT DISTINCT seller_id, order_id FROM x_s) JOIN order_reviews USING (order_id) GROUP BY 1)
SELECT seller_id, seller_state, COALESCE(orders, 0) AS orders, COALESCE(units, 0) AS units,
       CAST(COALESCE(revenue, 0) AS DOUBLE) AS item_revenue, late AS late_handover_pct, score AS mean_review_score
FROM sellers FULL JOIN x_sum USING (seller_id) LEFT JOIN x_score USING (seller_id)
""")

REPEAT_PURCHASE_COHORTS_SQL = _with("""
x_p AS (SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp) AS month
        FROM orders_clean JOIN customers USING (customer_id)),
x_c AS (SELECT person, MIN(month) AS cohort FROM x_p GROUP BY 1),
x_n AS (SELECT cohort, COUNT(*) AS cohort_people FROM x_c GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       COUNT(*) AS active_people, cohort_people, CAST(COUNT(*) AS DOUBLE) / cohort_people * 100.0 AS retention_pct
FROM x_p JOIN x_c USING (person) JOIN x_n USING (cohort) GROUP BY cohort, month, cohort_people
""")


def _segments_of(condition: str) -> str:
    rows = f"{_ORDER_GRAIN_ROWS} WHERE {condition}"
    return f"(WITH {_scored(rows).lstrip()} SELECT customer_unique_id, Segment FROM rfm)"


SEGMENT_MOVEMENT_SQL = _with(f"""
SELECT b.Segment AS segment_before, a.Segment AS segment_after, COUNT(*) AS people
FROM {_segments_of('TRUE')} a
LEFT JOIN {_segments_of("order_purchase_timestamp < TIMESTAMP '2018-01-01'")} b USING (customer_unique_id)
GROUP BY 1, 2
""")

REPORT_FROM_STORED_FACT_SQL = _rfm(
    f""",{_SEGMENTS},
x_kpi AS ({DASHBOARD_KPIS_SQL[DASHBOARD_KPIS_SQL.rindex('SELECT'):]}),
x_corr AS ({_corr_rows().replace('fact', 'sel')})
SELECT 'kpi' AS section, item, CAST(value AS DOUBLE) AS value FROM (
  SELECT unnest(['total_revenue', 'total_orders', 'avg_order_value', 'total_customers']) AS item,
         unnest([total_revenue, total_orders, avg_order_value, total_customers]) AS value FROM x_kpi)
UNION ALL
SELECT 'category', product_category_name_english, {_money('payment_value')} FROM sel WHERE product_category_name_english IS NOT NULL
GROUP BY 2
UNION ALL
SELECT 'month', month_year, {_money('payment_value')} FROM sel GROUP BY 2
UNION ALL
SELECT 'payment_type', payment_type, COUNT(*) FROM sel WHERE payment_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'hour', CAST(purchase_hour AS VARCHAR), COUNT(*) FROM sel GROUP BY 2
UNION ALL
(SELECT 'city', customer_city, COUNT(*) FROM sel WHERE customer_city IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
SELECT 'correlation', column_a || ',' || column_b, r FROM x_corr WHERE EXISTS (SELECT 1 FROM sel)
UNION ALL
SELECT 'segment', Segment, COUNT(customer_unique_id) FROM x_seg LEFT JOIN rfm USING (Segment) GROUP BY 2
""",
    fact_grain=True,
)


def _micros(start: str, end: str) -> str:
    return f"date_diff('microsecond', {start}, {end})"


_TAKEN = _micros("order_purchase_timestamp", "order_delivered_customer_date")

# The shortest whole number of days is searched among all candidates up to the slowest order.
DELIVERY_PROMISES_SQL = _with(f"""
x_route AS (
  SELECT DISTINCT o.*, seller_state, customer_state
  FROM orders_clean o JOIN customers USING (customer_id) JOIN items USING (order_id) JOIN sellers USING (seller_id)),
x_sum AS (
  SELECT seller_state, customer_state, COUNT(*) AS orders,
         COUNT(*) FILTER (order_delivered_customer_date <= order_estimated_delivery_date) AS on_time_orders,
         CAST(SUM({_micros('order_purchase_timestamp', 'order_estimated_delivery_date')}) AS DOUBLE)
           / COUNT(*) / 86400000000.0 AS promised_days
  FROM x_route GROUP BY ALL)
SELECT *, (SELECT CAST(MIN(d) AS INTEGER) FROM range(0, 1000) c(d)
           WHERE s.on_time_orders > 0 AND s.on_time_orders <= (
             SELECT COUNT(*) FROM x_route r WHERE r.seller_state = s.seller_state
               AND r.customer_state = s.customer_state AND {_TAKEN} <= d * 86400000000)) AS possible_days
FROM x_sum s
""")

FREE_SHIPPING_OFFER_SQL = _with("""
x_order AS (SELECT order_id, SUM(price) AS goods, SUM(freight_value) AS freight FROM items
            WHERE order_id IN (SELECT order_id FROM orders_clean) GROUP BY order_id)
SELECT min_spend, COUNT(*) FILTER (goods >= min_spend) AS orders_reaching,
       CAST(COALESCE(SUM(freight) FILTER (goods >= min_spend), 0) AS DOUBLE) AS freight_waived,
       COUNT(*) FILTER (goods < min_spend) AS orders_below,
       COUNT(*) FILTER (goods < min_spend AND goods + freight >= min_spend) AS orders_tempted
FROM (VALUES (120), (150)) v(min_spend) CROSS JOIN x_order GROUP BY min_spend
""")

WAREHOUSE_SITES_SQL = _with(f"""
x_unit AS (
  SELECT customer_state, seller_state = customer_state AS is_local, CAST(freight_value AS DOUBLE) AS freight,
         {_TAKEN} / 86400000000.0 AS days
  FROM orders_clean JOIN items USING (order_id) JOIN customers USING (customer_id) JOIN sellers USING (seller_id)),
x_usual AS (SELECT AVG(freight) AS f, AVG(days) AS d FROM x_unit WHERE is_local)
SELECT customer_state, COUNT(*) FILTER (is_local) AS local_units, COUNT(*) FILTER (NOT is_local) AS remote_units,
       AVG(freight) FILTER (NOT is_local) AS remote_freight,
       COALESCE(SUM(freight - f) FILTER (NOT is_local), CASE WHEN any_value(f) IS NOT NULL THEN 0 END) AS freight_saving,
       AVG(days) FILTER (NOT is_local) - any_value(d) AS days_saving
FROM x_unit CROSS JOIN x_usual GROUP BY customer_state
""")

UNREALISED_REVENUE_SQL = _with("""
x_input AS (
  SELECT order_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered FROM orders_clean
  UNION ALL SELECT order_id, order_purchase_timestamp, NULL FROM order_headers
  WHERE order_status IN ('shipped', 'processing', 'invoiced', 'created')),
x_order AS (SELECT order_id, MIN(bought)::DATE AS opened, COALESCE(MIN(delivered)::DATE, DATE '9999-01-01') AS closed
            FROM x_input GROUP BY order_id),
x_day AS (SELECT unnest(generate_series(MIN(bought)::DATE, MAX(bought)::DATE, INTERVAL 1 DAY))::DATE AS day FROM x_input)
SELECT day, COUNT(o.order_id) AS open_orders, CAST(COALESCE(SUM(order_total), 0) AS DOUBLE) AS open_revenue
FROM x_day LEFT JOIN x_order o ON opened <= day AND day < closed LEFT JOIN totals USING (order_id) GROUP BY day
""")

STOCK_FORECAST_SQL = _with("""
x_unit AS (
  SELECT product_category_name_english AS category, placed
  FROM items JOIN products_clean USING (product_id)
  JOIN (SELECT order_id, MIN(order_purchase_timestamp) AS placed FROM order_headers GROUP BY order_id) USING (order_id)
  WHERE placed < TIMESTAMP '2018-07-01')
SELECT category AS product_category_name_english,
       COALESCE((SELECT COUNT(*) FROM x_unit WHERE placed >= TIMESTAMP '2018-06-01')
         * CAST(COUNT(*) FILTER (placed >= TIMESTAMP '2017-07-01') AS DOUBLE)
         / NULLIF((SELECT COUNT(*) FROM x_unit WHERE placed >= TIMESTAMP '2017-07-01'), 0), 0) AS expected_units
FROM x_unit GROUP BY category
""")

REACTIVATION_LIST_SQL = _rfm(""",x_unit AS (
  SELECT customer_unique_id, product_category_name_english, order_id, order_item_id, i.product_id, seller_id,
         shipping_limit_date, price, freight_value, MAX(order_purchase_timestamp) AS bought
  FROM orders_clean JOIN customers USING (customer_id) JOIN items i USING (order_id) JOIN products_clean USING (product_id)
  GROUP BY ALL)
SELECT customer_unique_id, Segment, Monetary, product_category_name_english, COUNT(u.order_id) AS units,
       MAX(bought) AS last_bought
FROM rfm LEFT JOIN x_unit u USING (customer_unique_id)
WHERE Segment IN ('At Risk', 'Lost') GROUP BY ALL
""")


# Statement per job name, for the jobs whose result SQL can state exactly.
EQUIVALENT_SQL: dict[str, str] = {
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "monthly_revenue_stats": MONTHLY_REVENUE_STATS_SQL,
    "peak_month": PEAK_MONTH_SQL,
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "order_grain_revenue": ORDER_GRAIN_REVENUE_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "filter_domains": FILTER_DOMAINS_SQL,
    "revenue_labels": REVENUE_LABELS_SQL,
    "fact_selection": FACT_SELECTION_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "payment_type_counts": PAYMENT_TYPE_COUNTS_SQL,
    "hourly_activity": HOURLY_ACTIVITY_SQL,
    "review_score_counts": REVIEW_SCORE_COUNTS_SQL,
    "freight_by_state": FREIGHT_BY_STATE_SQL,
    "top_cities": TOP_CITIES_SQL,
    "freight_subsidy_categories": FREIGHT_SUBSIDY_CATEGORIES_SQL,
    "delivery_performance_by_state": DELIVERY_PERFORMANCE_BY_STATE_SQL,
    "late_delivery_by_month": LATE_DELIVERY_BY_MONTH_SQL,
    "mean_freight": MEAN_FREIGHT_SQL,
    "mean_approval_minutes": MEAN_APPROVAL_MINUTES_SQL,
    "mean_shipping_ratio": MEAN_SHIPPING_RATIO_SQL,
    "median_payment": MEDIAN_PAYMENT_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "hist_delivery_accuracy": HIST_DELIVERY_ACCURACY_SQL,
    "hist_freight": HIST_FREIGHT_SQL,
    "hist_approval_minutes": HIST_APPROVAL_MINUTES_SQL,
    "hist_price": HIST_PRICE_SQL,
    "hist_payment": HIST_PAYMENT_SQL,
    "hist_shipping_ratio": HIST_SHIPPING_RATIO_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "null_profile_by_status": NULL_PROFILE_BY_STATUS_SQL,
    "negative_counts": NEGATIVE_COUNTS_SQL,
    "review_score_range": REVIEW_SCORE_RANGE_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "dedup_counts": DEDUP_COUNTS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "data_quality_audit": DATA_QUALITY_AUDIT_SQL,
    "table_shapes": TABLE_SHAPES_SQL,
    "schema_profile": SCHEMA_PROFILE_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "build_order_fact": BUILD_ORDER_FACT_SQL,
    "report_view": REPORT_VIEW_SQL,
    "ingest_raw_tables": INGEST_RAW_TABLES_SQL,
    "rows_with_nulls": ROWS_WITH_NULLS_SQL,
    "rfm_describe": RFM_DESCRIBE_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "dashboard_rfm": DASHBOARD_RFM_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "segment_summary_report": SEGMENT_SUMMARY_REPORT_SQL,
    "segment_counts": SEGMENT_COUNTS_SQL,
    "segment_avg_monetary": SEGMENT_AVG_MONETARY_SQL,
    "champions_kpi": CHAMPIONS_KPI_SQL,
    "largest_segment": LARGEST_SEGMENT_SQL,
    "rfm_pivot": RFM_PIVOT_SQL,
    "rfm_pivot_cell": RFM_PIVOT_CELL_SQL,
    "top_customers_in_segment": TOP_CUSTOMERS_IN_SEGMENT_SQL,
    "report_from_stored_fact": REPORT_FROM_STORED_FACT_SQL,
    "key_integrity_audit": KEY_INTEGRITY_AUDIT_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "bundle_candidates": BUNDLE_CANDIDATES_SQL,
    "one_star_causes": ONE_STAR_CAUSES_SQL,
    "revenue_slowdown": REVENUE_SLOWDOWN_SQL,
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "repeat_purchase_cohorts": REPEAT_PURCHASE_COHORTS_SQL,
    "segment_movement": SEGMENT_MOVEMENT_SQL,
    "delivery_promises": DELIVERY_PROMISES_SQL,
    "free_shipping_offer": FREE_SHIPPING_OFFER_SQL,
    "warehouse_sites": WAREHOUSE_SITES_SQL,
    "unrealised_revenue": UNREALISED_REVENUE_SQL,
    "stock_forecast": STOCK_FORECAST_SQL,
    "reactivation_list": REACTIVATION_LIST_SQL,
}
