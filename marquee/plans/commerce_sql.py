"""Reference SQL for the shop analyses, in DuckDB's dialect.

Each constant states, over views named after the tables, what the analysis of
the same name returns. Money is summed as DECIMAL and returned as DOUBLE.
"""

_REV = "(CAST(l.price AS DECIMAL(18,4)) + CAST(l.freight_value AS DECIMAL(18,4)))"
_VALID = "regexp_full_match(review_score, '[1-5](\\.0+)?')"

ENTITY_TOTALS = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT order_id FROM purchases))::BIGINT AS total_orders,
       (SELECT count(*) FROM (SELECT DISTINCT subscriber_id FROM buyers))::BIGINT AS total_customers,
       (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM order_lines))::BIGINT AS total_sellers
"""

ORDERS_BY_COUNTRY = """
SELECT b.customer_country, count(p.order_id)::BIGINT AS order_count
FROM purchases p JOIN buyers b ON p.customer_trx_id = b.customer_trx_id
GROUP BY b.customer_country ORDER BY order_count DESC, customer_country ASC NULLS FIRST
"""

TOP_COUNTRIES = f"""
SELECT * FROM ({ORDERS_BY_COUNTRY}) ORDER BY order_count DESC, customer_country ASC NULLS FIRST
LIMIT 20
"""

ORDERS_BY_YEAR_MONTH = """
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       count(order_id)::BIGINT AS order_count
FROM purchases GROUP BY 1, 2 ORDER BY 1 ASC NULLS FIRST, 2 DESC
"""

ORDER_STATUS_BY_YEAR = """
SELECT order_status, CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       count(order_id)::BIGINT AS orders
FROM purchases GROUP BY 1, 2
"""

ITEMS_PER_ORDER_HISTOGRAM = """
SELECT item_rows, count(*)::BIGINT AS orders FROM (
  SELECT order_id, count(*)::BIGINT AS item_rows FROM order_lines
  WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY item_rows
"""

DAILY_ORDERS_MOVING_AVERAGE = """
WITH counts AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(order_id) AS orders
  FROM purchases WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
grid AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counts),
filled AS (SELECT g.day, coalesce(c.orders, 0)::BIGINT AS orders FROM grid g LEFT JOIN counts c USING (day))
SELECT day, orders, avg(orders) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
"""

DUPLICATE_ORDER_ROWS = """
SELECT order_id, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases p2 WHERE p2.order_id = p.order_id)) = 1
         AS identical
FROM purchases p WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

ORDERS_WITHOUT_LINES = """
SELECT order_id, max(order_status) AS order_status,
       max(order_purchase_timestamp) AS order_purchase_timestamp
FROM purchases p WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = p.order_id)
GROUP BY order_id
"""

ORPHAN_ORDER_LINES = """
SELECT l.*,
  NOT EXISTS (SELECT 1 FROM purchases p WHERE p.order_id = l.order_id) AS missing_order,
  NOT EXISTS (SELECT 1 FROM products d WHERE d.product_id = l.product_id) AS missing_product
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.order_id = l.order_id)
   OR NOT EXISTS (SELECT 1 FROM products d WHERE d.product_id = l.product_id)
"""

ORDER_TOTALS = f"""
SELECT l.order_id, count(*)::BIGINT AS item_rows,
       CAST(sum(CAST(l.price AS DECIMAL(18,4))) AS DOUBLE) AS items_price,
       CAST(sum(CAST(l.freight_value AS DECIMAL(18,4))) AS DOUBLE) AS freight,
       CAST(sum({_REV}) AS DOUBLE) AS total
FROM order_lines l GROUP BY l.order_id
"""

CATEGORY_REVENUE = f"""
SELECT d.product_category_name, CAST(sum({_REV}) AS DOUBLE) AS total_revenue
FROM order_lines l JOIN purchases p ON l.order_id = p.order_id
JOIN products d ON l.product_id = d.product_id
WHERE year(p.order_purchase_timestamp) = 2024
GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, 1 ASC NULLS FIRST
"""

TOP_CATEGORIES = f"""
SELECT * FROM ({CATEGORY_REVENUE}) ORDER BY total_revenue DESC NULLS LAST,
  product_category_name ASC NULLS FIRST LIMIT 20
"""

CATEGORY_REVENUE_BY_MONTH = f"""
SELECT d.product_category_name, CAST(year(p.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(p.order_purchase_timestamp) AS INTEGER) AS month,
       CAST(sum({_REV}) AS DOUBLE) AS total_revenue
FROM order_lines l JOIN purchases p ON l.order_id = p.order_id
JOIN products d ON l.product_id = d.product_id
WHERE p.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""

FREIGHT_SHARE_BY_CATEGORY = """
SELECT product_category_name, CAST(p AS DOUBLE) AS price_total, CAST(f AS DOUBLE) AS freight_total,
       CASE WHEN p + f <> 0 THEN CAST(f AS DOUBLE) / CAST(p + f AS DOUBLE) END AS freight_share
FROM (SELECT d.product_category_name, sum(CAST(l.price AS DECIMAL(18,4))) AS p,
             sum(CAST(l.freight_value AS DECIMAL(18,4))) AS f
      FROM order_lines l JOIN products d ON l.product_id = d.product_id
      WHERE l.price IS NOT NULL AND l.freight_value IS NOT NULL GROUP BY 1)
"""

SELLER_REVENUE_BY_YEAR = f"""
SELECT l.seller_id, CAST(year(p.order_purchase_timestamp) AS INTEGER) AS year,
       count(*)::BIGINT AS item_rows, CAST(sum({_REV}) AS DOUBLE) AS revenue
FROM order_lines l JOIN purchases p ON l.order_id = p.order_id
WHERE p.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
"""

SELLER_RANK_BY_YEAR = f"""
SELECT year, rank::INTEGER AS rank, seller_id, revenue, item_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST,
                                seller_id ASC NULLS FIRST) AS rank
  FROM ({SELLER_REVENUE_BY_YEAR})) WHERE rank <= 10
"""

_COUNTRY_PAIRS = """
FROM order_lines l JOIN purchases p ON l.order_id = p.order_id
JOIN buyers b ON p.customer_trx_id = b.customer_trx_id
WHERE p.order_purchase_timestamp IS NOT NULL
"""

REVENUE_BY_COUNTRY_YEAR = f"""
SELECT b.customer_country, CAST(year(p.order_purchase_timestamp) AS INTEGER) AS year,
       count(DISTINCT l.order_id)::BIGINT AS orders, CAST(sum({_REV}) AS DOUBLE) AS revenue
{_COUNTRY_PAIRS} GROUP BY 1, 2
"""

REVENUE_ROLLUP = f"""
SELECT CAST(CASE grouping(b.customer_country, year(p.order_purchase_timestamp),
                          month(p.order_purchase_timestamp))
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       b.customer_country, CAST(year(p.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(p.order_purchase_timestamp) AS INTEGER) AS month,
       CAST(sum({_REV}) AS DOUBLE) AS total_revenue
{_COUNTRY_PAIRS}
GROUP BY ROLLUP (b.customer_country, year(p.order_purchase_timestamp), month(p.order_purchase_timestamp))
"""

MONTHLY_REVENUE_TREND = f"""
WITH m AS (
  SELECT CAST(year(p.order_purchase_timestamp) AS INTEGER) AS year,
         CAST(month(p.order_purchase_timestamp) AS INTEGER) AS month,
         coalesce(sum({_REV}), 0) AS r
  FROM order_lines l JOIN purchases p ON l.order_id = p.order_id
  WHERE p.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
t AS (
  SELECT m.year, m.month, CAST(m.r AS DOUBLE) AS revenue,
         CAST(sum(m.r) OVER (ORDER BY m.year, m.month) AS DOUBLE) AS running_total,
         CAST(prev.r AS DOUBLE) AS prev_revenue
  FROM m LEFT JOIN m prev ON prev.year * 12 + prev.month = m.year * 12 + m.month - 1)
SELECT *, CASE WHEN prev_revenue <> 0 THEN revenue / prev_revenue - 1 END AS growth FROM t
"""

TOP_CATEGORIES_PER_COUNTRY = f"""
SELECT customer_country, rank::INTEGER AS rank, product_category_name, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_country ORDER BY revenue DESC NULLS LAST,
                               product_category_name ASC NULLS FIRST) AS rank
  FROM (SELECT b.customer_country, d.product_category_name, CAST(sum({_REV}) AS DOUBLE) AS revenue
        FROM order_lines l JOIN purchases p ON l.order_id = p.order_id
        JOIN buyers b ON p.customer_trx_id = b.customer_trx_id
        JOIN products d ON l.product_id = d.product_id GROUP BY 1, 2))
WHERE rank <= 3
"""

SUBSCRIBER_SPEND = f"""
WITH pairs AS (
  SELECT b.subscriber_id, p.order_id, p.order_purchase_timestamp AS ts
  FROM purchases p JOIN buyers b ON p.customer_trx_id = b.customer_trx_id),
rev AS (
  SELECT pr.subscriber_id, sum({_REV}) AS r
  FROM pairs pr JOIN order_lines l ON l.order_id = pr.order_id GROUP BY 1)
SELECT pairs.subscriber_id, count(DISTINCT order_id)::BIGINT AS orders,
       CAST(any_value(rev.r) AS DOUBLE) AS revenue, min(ts) AS first_order_at, max(ts) AS last_order_at
FROM pairs LEFT JOIN rev ON pairs.subscriber_id IS NOT DISTINCT FROM rev.subscriber_id
GROUP BY pairs.subscriber_id
"""

REPEAT_PURCHASE_RATE = """
WITH c AS (
  SELECT b.subscriber_id, count(DISTINCT p.order_id) AS n
  FROM purchases p JOIN buyers b ON p.customer_trx_id = b.customer_trx_id
  WHERE b.subscriber_id IS NOT NULL AND p.order_id IS NOT NULL GROUP BY 1)
SELECT count(*)::BIGINT AS customers, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_customers,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE n >= 2)) / count(*) END AS repeat_rate
FROM c
"""

COHORT_RETENTION = """
WITH a AS (
  SELECT DISTINCT b.subscriber_id,
         year(p.order_purchase_timestamp) * 12 + month(p.order_purchase_timestamp) - 1 AS m
  FROM purchases p JOIN buyers b ON p.customer_trx_id = b.customer_trx_id
  WHERE b.subscriber_id IS NOT NULL AND p.order_id IS NOT NULL
    AND p.order_purchase_timestamp IS NOT NULL),
c AS (SELECT subscriber_id, min(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(c.c // 12 AS INTEGER) AS cohort_year, CAST(c.c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.m - c.c AS INTEGER) AS months_since, count(*)::BIGINT AS active_customers,
       any_value(s.cohort_size)::BIGINT AS cohort_size
FROM a JOIN c USING (subscriber_id) JOIN s ON s.c = c.c
GROUP BY c.c, a.m - c.c
"""

CLEAN_REVIEWS = f"""
SELECT review_id, order_id, score FROM (
  SELECT review_id, order_id,
         CASE WHEN {_VALID} THEN CAST(substr(review_score, 1, 1) AS INTEGER) END AS score
  FROM reviews) WHERE score IS NOT NULL
"""

REVIEW_SCORE_AVERAGE = f"""
SELECT avg(CASE WHEN {_VALID} THEN CAST(substr(review_score, 1, 1) AS INTEGER) END)
         AS overall_average_score
FROM reviews
"""

REVIEW_SCORE_HISTOGRAM = f"""
SELECT CAST(s.score AS INTEGER) AS score, count(c.score)::BIGINT AS review_count
FROM range(1, 6) s(score) LEFT JOIN ({CLEAN_REVIEWS}) c ON c.score = s.score
GROUP BY s.score ORDER BY s.score
"""

REVIEW_SCORE_BY_CATEGORY = f"""
SELECT d.product_category_name, count(*)::BIGINT AS reviews, avg(r.score) AS avg_score
FROM ({CLEAN_REVIEWS}) r JOIN order_lines l ON l.order_id = r.order_id
JOIN products d ON d.product_id = l.product_id
GROUP BY 1
"""

CATEGORY_PAIR_COUNTS = """
WITH oc AS (
  SELECT DISTINCT l.order_id, d.product_category_name AS c
  FROM order_lines l JOIN products d ON l.product_id = d.product_id
  WHERE l.order_id IS NOT NULL AND d.product_category_name IS NOT NULL)
SELECT a.c AS category_a, b.c AS category_b, count(*)::BIGINT AS orders
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.c < b.c
GROUP BY 1, 2
"""

PURCHASES_TABLE_PROFILE = """
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_order_ids,
       count(DISTINCT order_id)::BIGINT AS distinct_order_ids,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE order_purchase_timestamp IS NULL)::BIGINT AS null_timestamps,
       min(order_purchase_timestamp) AS min_purchase_at,
       max(order_purchase_timestamp) AS max_purchase_at,
       (SELECT count(*) FROM purchases p WHERE customer_trx_id IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM buyers b WHERE b.customer_trx_id = p.customer_trx_id))::BIGINT
         AS unmatched_customer_rows
FROM purchases
"""

SELLER_REVIEW_SCORES = f"""
SELECT l.seller_id, count(*)::BIGINT AS reviews, avg(r.score) AS avg_score
FROM ({CLEAN_REVIEWS}) r JOIN order_lines l ON l.order_id = r.order_id
GROUP BY 1
"""

CATEGORY_REVENUE_SHARE_BY_COUNTRY = f"""
WITH r AS (
  SELECT b.customer_country, CAST(year(p.order_purchase_timestamp) AS INTEGER) AS year,
         d.product_category_name, sum({_REV}) AS r
  FROM order_lines l JOIN purchases p ON l.order_id = p.order_id
  JOIN buyers b ON p.customer_trx_id = b.customer_trx_id
  JOIN products d ON l.product_id = d.product_id
  WHERE p.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT customer_country, year, product_category_name, CAST(r AS DOUBLE) AS revenue,
       CASE WHEN sum(r) OVER (PARTITION BY customer_country, year) <> 0
            THEN CAST(r AS DOUBLE) / CAST(sum(r) OVER (PARTITION BY customer_country, year) AS DOUBLE) END AS share
FROM r
"""

SELLER_DELIVERY_MIX = """
WITH p AS (
  SELECT DISTINCT l.order_id, l.seller_id, CAST(year(p.order_purchase_timestamp) AS INTEGER) AS year,
         p.order_status
  FROM (SELECT DISTINCT order_id, seller_id FROM order_lines) l JOIN purchases p ON l.order_id = p.order_id
  WHERE p.order_purchase_timestamp IS NOT NULL),
s AS (SELECT seller_id, year, order_status, count(DISTINCT order_id)::BIGINT AS orders FROM p GROUP BY 1, 2, 3),
y AS (SELECT seller_id, year, count(DISTINCT order_id) AS all_orders FROM p GROUP BY 1, 2)
SELECT s.seller_id, s.year, s.order_status, s.orders, s.orders / y.all_orders AS share
FROM s JOIN y ON s.seller_id IS NOT DISTINCT FROM y.seller_id AND s.year = y.year
"""

REVIEW_RESPONSE_BY_STATUS = f"""
SELECT p.order_status, count(*)::BIGINT AS reviews, avg(r.score) AS avg_score
FROM ({CLEAN_REVIEWS}) r JOIN purchases p ON p.order_id = r.order_id
GROUP BY 1
"""

CATEGORY_SEASONALITY = f"""
WITH r AS (
  SELECT d.product_category_name, CAST(month(p.order_purchase_timestamp) AS INTEGER) AS month,
         sum({_REV}) AS r
  FROM order_lines l JOIN purchases p ON l.order_id = p.order_id
  JOIN products d ON l.product_id = d.product_id
  WHERE p.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT product_category_name, month, CAST(r AS DOUBLE) AS revenue,
       CASE WHEN sum(r) OVER (PARTITION BY product_category_name) <> 0
            THEN CAST(r AS DOUBLE) / CAST(sum(r) OVER (PARTITION BY product_category_name) AS DOUBLE) END AS share
FROM r
"""

SALES_FACT_TABLE = """
WITH orders_once AS (
  SELECT * FROM purchases WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_purchase_timestamp DESC NULLS LAST, order_status DESC NULLS LAST,
                             customer_trx_id DESC NULLS LAST) = 1),
buyers_once AS (
  SELECT * FROM buyers
  QUALIFY row_number() OVER (PARTITION BY customer_trx_id ORDER BY customer_country DESC NULLS LAST, subscriber_id DESC NULLS LAST) = 1)
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value, l.price + l.freight_value AS line_revenue,
  o.order_purchase_timestamp, year(o.order_purchase_timestamp) AS year, o.order_status, o.customer_trx_id, b.subscriber_id,
  b.customer_country, p.product_category_name
FROM order_lines l LEFT JOIN orders_once o USING (order_id) LEFT JOIN buyers_once b ON b.customer_trx_id = o.customer_trx_id
LEFT JOIN products p ON p.product_id = l.product_id
"""
