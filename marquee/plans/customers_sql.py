"""Reference SQL for customer values, over views named after the tables."""

from marquee.plans.commerce_sql import SUBSCRIBER_SPEND

CUSTOMER_VALUE_SCORES = f"""
WITH known AS (
  SELECT subscriber_id, CAST(last_order_at AS DATE) AS last_day, orders, coalesce(revenue, 0) AS revenue
  FROM ({SUBSCRIBER_SPEND})
  WHERE subscriber_id IS NOT NULL AND orders > 0 AND last_order_at IS NOT NULL)
SELECT subscriber_id, CAST(max(last_day) OVER () - last_day AS INTEGER) AS recency_days, orders, revenue,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM known
"""
