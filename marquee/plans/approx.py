"""Approximate answers with bounded memory per group, for very large inputs.

* distinct raters use a HyperLogLog sketch that lists small sets as they are, so
  rarely rated movies cost little and are counted almost exactly; large ones have
  a relative standard deviation under 1%;
* distinct customers use HyperLogLog++ (``approx_count_distinct``) at 1%;
* quantiles use Spark's ``percentile_approx`` sketch at accuracy 10,000, a
  rank error of at most 0.01% of a group's rows;
* the most-rated movies come from mergeable Misra-Gries summaries, whose
  counts fall short of the truth by at most N / (capacity + 1).

All are partial aggregates (or per-partition summaries) merged after the
shuffle, so a movie holding a large share of the rows is never gathered in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.sketches import frequent_items

DISTINCT_RSD = 0.01
SKETCH_BITS = 14  # 2^14 registers
QUANTILE_ACCURACY = 10000
HEAVY_HITTER_CAPACITY = 2000


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Estimated distinct raters and exact rows per movie."""
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).cast("double").alias("approx_raters"),
        F.count(F.lit(1)).alias("total_ratings")).orderBy("movie_id")


def approx_movie_rating_quantiles(ratings: DataFrame) -> DataFrame:
    """Approximate quartiles of each movie's ratings; each is a rating that occurs."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (ratings.groupBy("movie_id").agg(q.alias("_q"), F.count(F.lit(1)).alias("total_ratings"))
            .select("movie_id", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "total_ratings")
            .orderBy("movie_id"))


def approx_distinct_customers_by_month(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact distinct orders per purchase month."""
    ts = "order_purchase_timestamp"
    pairs = (purchases.filter(F.col(ts).isNotNull()).select("order_id", "customer_trx_id", ts)
             .join(buyers.select("customer_trx_id", "subscriber_id"), "customer_trx_id"))
    months = pairs.select(F.year(ts).alias("year"), F.month(ts).alias("month"), "subscriber_id", "order_id")
    # Two aggregations joined on the month, rather than one that mixes a sketch with an
    # exact distinct: Spark would expand the rows and keep a sketch per (month, order).
    customers = months.groupBy("year", "month").agg(
        F.approx_count_distinct("subscriber_id", DISTINCT_RSD).cast("double").alias("approx_customers"))
    orders = (months.filter(F.col("order_id").isNotNull()).select("year", "month", "order_id").distinct()
              .groupBy("year", "month").agg(F.count(F.lit(1)).alias("orders")))
    return (customers.join(orders, ["year", "month"], "left")
            .select("year", "month", "approx_customers",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
            .orderBy("year", "month"))


def approx_top_movies(ratings: DataFrame, k: int = 20,
                      capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """The ``k`` movies with the largest estimated rating counts."""
    counts = frequent_items(ratings, "movie_id", capacity, "approx_count")
    return counts.orderBy(F.col("approx_count").desc(), F.col("movie_id").asc()).limit(k)
