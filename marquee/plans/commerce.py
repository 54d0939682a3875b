"""Shop analyses: orders, customers, sellers, categories, revenue and reviews.

Conventions shared by all of them:

* joins are inner equi-joins, so null ids never match, unmatched rows drop
  out and a repeated row on either side multiplies the pairs;
* text keys (countries, categories, statuses) are compared exactly and null is
  a group of its own;
* timestamps are used as stored (``timestamp_ntz``), with no zone shift;
* money is summed exactly as decimals and returned as the nearest double; a
  line's revenue is price + freight and is null when either part is;
* order lines are reduced to per-order (or per order and category) partial
  sums before they meet purchases and buyers, so the wide joins carry one row
  per order rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.expressions import exact_sum, line_revenue, money, valid_score
from marquee.operators.aggregate import count_by, dense_histogram, distinct_count, global_mean, one_row_per_key, sum_by
from marquee.operators.combine import combine_rows
from marquee.operators.cooccurrence import pair_counts
from marquee.operators.filters import drop_invalid, filter_year
from marquee.operators.joins import join_chain, join_dimension, join_hot_key
from marquee.operators.ordering import top_k, top_k_per_group

TS = "order_purchase_timestamp"


# ---------------------------------------------------------------- building blocks

def _orders_with_buyers(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Each purchases row paired with every buyers row of its customer_trx_id."""
    return join_dimension(purchases, buyers, "customer_trx_id")


def _order_revenue(order_lines: DataFrame) -> DataFrame:
    """Per order: exact revenue of its lines (null when no line has both parts) and its lines."""
    return order_lines.groupBy("order_id").agg(
        F.sum(line_revenue()).alias("revenue_sum"),
        F.count(F.lit(1)).alias("line_rows"))


def _lines_with_categories(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    return join_dimension(order_lines, products.select("product_id", "product_category_name"),
                          "product_id")


def _category_revenue_per_order(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per (order, category): exact partial revenue of the order's lines in it."""
    return (_lines_with_categories(order_lines, products)
            .groupBy("order_id", "product_category_name")
            .agg(F.sum(line_revenue()).alias("revenue_sum")))


def _ts_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year(TS)).withColumn("month", F.month(TS))


# ---------------------------------------------------------------- counts of orders

def entity_totals(purchases: DataFrame, buyers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct orders, customers (subscribers) and sellers, each counted in its own
    table, with null counted as one value of its own."""
    return combine_rows(distinct_count(purchases, "order_id", "total_orders"),
                        distinct_count(buyers, "subscriber_id", "total_customers"),
                        distinct_count(order_lines, "seller_id", "total_sellers"))


def orders_by_country(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Non-null order ids per customer country, most orders first."""
    pairs = _orders_with_buyers(purchases.select("order_id", "customer_trx_id"),
                                buyers.select("customer_trx_id", "customer_country"))
    return (count_by(pairs, "customer_country", "order_id", "order_count")
            .orderBy(F.col("order_count").desc(), F.col("customer_country").asc_nulls_first()))


def top_countries(purchases: DataFrame, buyers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` countries with the most orders."""
    return top_k(orders_by_country(purchases, buyers),
                 [F.col("order_count").desc(), F.col("customer_country").asc_nulls_first()], k)


def orders_by_year_month(purchases: DataFrame) -> DataFrame:
    """Non-null order ids per purchase (year, month); null timestamps form one group.
    Year ascending, month descending."""
    return (count_by(_ts_parts(purchases), ["year", "month"], "order_id", "order_count")
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "order_count")
            .orderBy(F.col("year").asc_nulls_first(), F.col("month").desc_nulls_last()))


def order_status_by_year(purchases: DataFrame) -> DataFrame:
    """Non-null order ids per (status, purchase year)."""
    return (count_by(purchases.withColumn("year", F.year(TS)), ["order_status", "year"],
                     "order_id", "orders")
            .select("order_status", "year", "orders")
            .orderBy(F.col("order_status").asc_nulls_first(), F.col("year").asc_nulls_first()))


def items_per_order_histogram(order_lines: DataFrame) -> DataFrame:
    """How many orders have n item rows, for each n that occurs."""
    per_order = (order_lines.filter(F.col("order_id").isNotNull())
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("item_rows")))
    return (per_order.groupBy("item_rows").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy("item_rows"))


def daily_orders_moving_average(purchases: DataFrame, days: int = 7) -> DataFrame:
    """Non-null order ids per purchase day, every day from the first to the last
    filled in, with the mean over that day and the ``days - 1`` before it.

    The calendar grid and the window hold one row per day, so they are bounded
    by the time span, not by the number of orders.
    """
    dated = purchases.filter(F.col(TS).isNotNull()).withColumn("day", F.to_date(TS))
    counts = dated.groupBy("day").agg(F.count("order_id").alias("orders"))
    grid = counts.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(
        F.explode("days").alias("day"))
    filled = grid.join(counts, "day", "left").select(
        "day", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
    w = Window.orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.withColumn("avg_7d", F.avg("orders").over(w)).orderBy("day")


def duplicate_order_rows(purchases: DataFrame) -> DataFrame:
    """Non-null order ids carried by two or more purchases rows, and whether those
    rows are identical in every column (nulls equal)."""
    whole = purchases.filter(F.col("order_id").isNotNull()).groupBy(*purchases.columns).agg(
        F.count(F.lit(1)).alias("copies"))
    return (whole.groupBy("order_id").agg(
        F.sum("copies").cast("long").alias("rows"),
        (F.count(F.lit(1)) == 1).alias("identical"))
        .filter(F.col("rows") >= 2).orderBy("order_id"))


def orders_without_lines(purchases: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct order ids of purchases that no order line carries, with their
    greatest status and timestamp."""
    line_orders = order_lines.select("order_id").distinct()
    return (purchases.filter(F.col("order_id").isNotNull())
            .join(line_orders, "order_id", "left_anti")
            .groupBy("order_id").agg(F.max("order_status").alias("order_status"),
                                     F.max(TS).alias(TS)))


def orphan_order_lines(order_lines: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose order or product is unknown, with flags saying which.

    A product with very many lines is spread over several tasks.
    """
    known_orders = purchases.select("order_id").distinct().withColumn("_order_known", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_product_known", F.lit(True))
    flagged = order_lines.join(known_orders, "order_id", "left")
    flagged = (join_hot_key(flagged, known_products, "product_id", ["order_id", "order_item_id"], "left")
               .withColumn("missing_order", F.col("_order_known").isNull())
               .withColumn("missing_product", F.col("_product_known").isNull()))
    return (flagged.filter(F.col("missing_order") | F.col("missing_product"))
            .select(*order_lines.columns, "missing_order", "missing_product"))


# ---------------------------------------------------------------- revenue

def order_totals(order_lines: DataFrame) -> DataFrame:
    """Per order id of the lines (null one group): rows, goods value, freight, total."""
    return order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        exact_sum(money("price")).alias("items_price"),
        exact_sum(money("freight_value")).alias("freight"),
        exact_sum(line_revenue()).alias("total"))


def category_revenue(order_lines: DataFrame, purchases: DataFrame, products: DataFrame,
                     year: int = 2024) -> DataFrame:
    """Revenue per product category of lines whose order was placed in ``year``.

    The year is a range on the stored timestamp, so both bounds are pushed into
    the purchases scan; the selective purchases side is joined first.
    """
    orders = filter_year(purchases.select("order_id", TS), TS, year).select("order_id")
    paired = join_chain(order_lines.select("order_id", "product_id", "price", "freight_value"),
                        [(orders, "order_id"),
                         (products.select("product_id", "product_category_name"), "product_id")])
    return (sum_by(paired, "product_category_name", line_revenue(), "total_revenue")
            .withColumn("total_revenue", F.col("total_revenue").cast("double"))
            .orderBy(F.col("total_revenue").desc_nulls_last(),
                     F.col("product_category_name").asc_nulls_first()))


def top_categories(order_lines: DataFrame, purchases: DataFrame, products: DataFrame,
                   year: int = 2024, k: int = 20) -> DataFrame:
    """The ``k`` categories with the largest revenue in ``year``."""
    return top_k(category_revenue(order_lines, purchases, products, year),
                 [F.col("total_revenue").desc_nulls_last(),
                  F.col("product_category_name").asc_nulls_first()], k)


def category_revenue_by_month(order_lines: DataFrame, purchases: DataFrame,
                              products: DataFrame) -> DataFrame:
    """Revenue per (category, purchase year, month) over all years."""
    per_order_cat = _category_revenue_per_order(order_lines, products)
    dated = _ts_parts(purchases.filter(F.col(TS).isNotNull()).select("order_id", TS))
    paired = join_dimension(per_order_cat, dated, "order_id")
    return (paired.groupBy("product_category_name", "year", "month")
            .agg(exact_sum("revenue_sum").alias("total_revenue"))
            .orderBy(F.col("product_category_name").asc_nulls_first(), "year", "month"))


def freight_share_by_category(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price and freight totals per category over lines with both parts, and the
    share of freight in their sum."""
    lines = order_lines.filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    totals = _lines_with_categories(lines, products).groupBy("product_category_name").agg(
        F.sum(money("price")).alias("_p"), F.sum(money("freight_value")).alias("_f"))
    whole = (F.col("_p") + F.col("_f")).cast("double")
    return (totals.select(
        "product_category_name",
        F.col("_p").cast("double").alias("price_total"),
        F.col("_f").cast("double").alias("freight_total"),
        F.when(whole != 0, F.col("_f").cast("double") / whole).alias("freight_share"))
        .orderBy(F.col("product_category_name").asc_nulls_first()))


def seller_revenue_by_year(order_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Item rows and revenue per (seller, purchase year)."""
    dated = purchases.filter(F.col(TS).isNotNull()).select("order_id", F.year(TS).alias("year"))
    paired = join_dimension(order_lines.select("order_id", "seller_id", "price", "freight_value"),
                            dated, "order_id")
    return (paired.groupBy("seller_id", "year").agg(
        F.count(F.lit(1)).alias("item_rows"),
        exact_sum(line_revenue()).alias("revenue"))
        .orderBy(F.col("seller_id").asc_nulls_first(), "year"))


def seller_rank_by_year(order_lines: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the largest revenue in each purchase year."""
    ranked = top_k_per_group(seller_revenue_by_year(order_lines, purchases), ["year"],
                             [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_first()], k)
    return ranked.select("year", "rank", "seller_id", "revenue", "item_rows").orderBy("year", "rank")


def _country_order_revenue(order_lines: DataFrame, purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per purchase-buyer pair with a timestamp: country, order id, time parts and
    the exact revenue of the order's lines."""
    pairs = _orders_with_buyers(
        purchases.filter(F.col(TS).isNotNull()).select("order_id", "customer_trx_id", TS),
        buyers.select("customer_trx_id", "customer_country"))
    return join_dimension(_ts_parts(pairs), _order_revenue(order_lines), "order_id")


def revenue_by_country_year(order_lines: DataFrame, purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct orders and revenue per (customer country, purchase year)."""
    paired = _country_order_revenue(order_lines, purchases, buyers)
    return (paired.groupBy("customer_country", "year").agg(
        F.count_distinct("order_id").alias("orders"),
        exact_sum("revenue_sum").alias("revenue"))
        .orderBy(F.col("customer_country").asc_nulls_first(), "year"))


def revenue_rollup(order_lines: DataFrame, purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Revenue by (country, year, month) with subtotals per (country, year), per
    country and a grand total; ``level`` 0..3 tells them apart.

    The rollup runs over the finest aggregate, so its fourfold expansion sees one
    row per (country, year, month) rather than one per line.
    """
    paired = _country_order_revenue(order_lines, purchases, buyers)
    base = paired.groupBy("customer_country", "year", "month").agg(F.sum("revenue_sum").alias("_r"))
    rolled = base.rollup("customer_country", "year", "month").agg(
        F.grouping_id().alias("_gid"), exact_sum("_r").alias("total_revenue"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return (rolled.select(level.cast("int").alias("level"), "customer_country",
                          F.col("year").cast("int"), F.col("month").cast("int"), "total_revenue")
            .orderBy("level", F.col("customer_country").asc_nulls_first(), "year", "month"))


def monthly_revenue_trend(order_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Revenue per purchase month with a running total and the change from the
    immediately preceding calendar month (when that month is listed).

    The windows run over one row per calendar month, bounded by the time span.
    """
    dated = _ts_parts(purchases.filter(F.col(TS).isNotNull()).select("order_id", TS))
    paired = join_dimension(dated, _order_revenue(order_lines), "order_id")
    months = paired.groupBy("year", "month").agg(
        F.coalesce(F.sum("revenue_sum"), F.lit(0).cast("decimal(18,4)")).alias("_r"))
    w = Window.orderBy("year", "month")
    idx = F.col("year") * 12 + F.col("month")
    prev_ok = F.lag(idx).over(w) == idx - 1
    out = (months
           .withColumn("running_total", F.sum("_r").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("prev_revenue", F.when(prev_ok, F.lag("_r").over(w)))
           .select("year", "month", F.col("_r").cast("double").alias("revenue"),
                   F.col("running_total").cast("double").alias("running_total"),
                   F.col("prev_revenue").cast("double").alias("prev_revenue")))
    return (out.withColumn("growth", F.when(F.col("prev_revenue") != 0,
                                            F.col("revenue") / F.col("prev_revenue") - 1))
            .orderBy("year", "month"))


def top_categories_per_country(order_lines: DataFrame, purchases: DataFrame, buyers: DataFrame,
                               products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` categories with the largest revenue in each customer country, all years."""
    per_order_cat = _category_revenue_per_order(order_lines, products)
    pairs = _orders_with_buyers(purchases.select("order_id", "customer_trx_id"),
                                buyers.select("customer_trx_id", "customer_country"))
    paired = join_dimension(per_order_cat, pairs, "order_id")
    revenue = paired.groupBy("customer_country", "product_category_name").agg(
        exact_sum("revenue_sum").alias("revenue"))
    ranked = top_k_per_group(revenue, ["customer_country"],
                             [F.col("revenue").desc_nulls_last(),
                              F.col("product_category_name").asc_nulls_first()], k)
    return (ranked.select("customer_country", F.col("rank").cast("int"), "product_category_name", "revenue")
            .orderBy(F.col("customer_country").asc_nulls_first(), "rank"))


def category_revenue_share_by_country(order_lines: DataFrame, purchases: DataFrame, buyers: DataFrame,
                                      products: DataFrame) -> DataFrame:
    """Per (customer country, purchase year, category): exact revenue and its share of
    the country's revenue that year (null when that total is null or 0). The share
    is a window over the aggregated rows of one country-year, so it is bounded by
    the number of categories."""
    per_order_cat = _category_revenue_per_order(order_lines, products)
    pairs = _ts_parts(_orders_with_buyers(
        purchases.filter(F.col(TS).isNotNull()).select("order_id", "customer_trx_id", TS),
        buyers.select("customer_trx_id", "customer_country")))
    paired = join_dimension(per_order_cat, pairs, "order_id")
    revenue = paired.groupBy("customer_country", "year", "product_category_name").agg(
        F.sum("revenue_sum").alias("_r"))
    total = F.sum("_r").over(Window.partitionBy("customer_country", "year"))
    return (revenue.withColumn("_t", total)
            .select("customer_country", "year", "product_category_name",
                    F.col("_r").cast("double").alias("revenue"),
                    F.when(F.col("_t") != 0, F.col("_r").cast("double") / F.col("_t").cast("double"))
                    .alias("share"))
            .orderBy(F.col("customer_country").asc_nulls_first(), "year",
                     F.col("product_category_name").asc_nulls_first()))


def seller_delivery_mix(order_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per (seller, purchase year, order status): the seller's distinct orders in that
    status and their share of the seller's distinct orders that year, to flag sellers
    with many failed orders. Seller and status are exact text, null a group of its own."""
    pairs = join_dimension(
        order_lines.select("order_id", "seller_id").distinct(),
        purchases.filter(F.col(TS).isNotNull()).select("order_id", F.year(TS).alias("year"), "order_status"),
        "order_id")
    by_status = pairs.groupBy("seller_id", "year", "order_status").agg(
        F.count_distinct("order_id").alias("orders")).alias("s")
    per_year = pairs.groupBy("seller_id", "year").agg(F.count_distinct("order_id").alias("all_orders")).alias("y")
    same = F.col("s.seller_id").eqNullSafe(F.col("y.seller_id")) & (F.col("s.year") == F.col("y.year"))
    return (by_status.join(per_year, same)
            .select("s.seller_id", "s.year", "s.order_status", "s.orders",
                    (F.col("s.orders") / F.col("y.all_orders")).alias("share"))
            .orderBy(F.col("seller_id").asc_nulls_first(), "year", F.col("order_status").asc_nulls_first()))


def category_seasonality(order_lines: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category and calendar month (1-12, all years together): exact
    revenue and its share of the category's revenue, to plan stock. Pairs and line
    revenue as in the category revenue; null timestamps drop out; the share is null
    when the category's total is null or 0."""
    per_order_cat = _category_revenue_per_order(order_lines, products)
    months = purchases.filter(F.col(TS).isNotNull()).select("order_id", F.month(TS).alias("month"))
    revenue = (join_dimension(per_order_cat, months, "order_id")
               .groupBy("product_category_name", "month").agg(F.sum("revenue_sum").alias("_r")))
    total = F.sum("_r").over(Window.partitionBy("product_category_name"))
    return (revenue.withColumn("_t", total)
            .select("product_category_name", "month", F.col("_r").cast("double").alias("revenue"),
                    F.when(F.col("_t") != 0, F.col("_r").cast("double") / F.col("_t").cast("double"))
                    .alias("share"))
            .orderBy(F.col("product_category_name").asc_nulls_first(), "month"))


# ---------------------------------------------------------------- customers

def subscriber_spend(buyers: DataFrame, purchases: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per subscriber: distinct orders, revenue over all years, first and last purchase time."""
    pairs = _orders_with_buyers(purchases.select("order_id", "customer_trx_id", TS),
                                buyers.select("customer_trx_id", "subscriber_id"))
    with_rev = pairs.join(_order_revenue(order_lines), "order_id", "left")
    return with_rev.groupBy("subscriber_id").agg(
        F.count_distinct("order_id").alias("orders"),
        exact_sum("revenue_sum").alias("revenue"),
        F.min(TS).alias("first_order_at"),
        F.max(TS).alias("last_order_at"))


def repeat_purchase_rate(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Customers with an order, those with two or more distinct orders, and their share."""
    pairs = _orders_with_buyers(purchases.select("order_id", "customer_trx_id"),
                                buyers.select("customer_trx_id", "subscriber_id"))
    per_customer = (pairs.filter(F.col("subscriber_id").isNotNull() & F.col("order_id").isNotNull())
                    .groupBy("subscriber_id").agg(F.count_distinct("order_id").alias("n")))
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.when(F.col("customers") > 0,
                                       F.col("repeat_customers") / F.col("customers")))


def cohort_retention(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per first-order cohort month: customers active n months later, and cohort size."""
    pairs = _orders_with_buyers(
        purchases.filter(F.col("order_id").isNotNull() & F.col(TS).isNotNull())
        .select("customer_trx_id", TS),
        buyers.filter(F.col("subscriber_id").isNotNull()).select("customer_trx_id", "subscriber_id"))
    active = pairs.select("subscriber_id",
                          (F.year(TS) * 12 + F.month(TS) - 1).alias("m")).distinct()
    cohorts = active.groupBy("subscriber_id").agg(F.min("m").alias("c"))
    sizes = cohorts.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = (join_dimension(active, cohorts, "subscriber_id")
                .groupBy("c", (F.col("m") - F.col("c")).alias("months_since"))
                .agg(F.count(F.lit(1)).alias("active_customers")))
    return (join_dimension(retained, sizes, "c")
            .select((F.floor(F.col("c") / 12)).cast("int").alias("cohort_year"),
                    (F.pmod(F.col("c"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int"), "active_customers", "cohort_size")
            .orderBy("cohort_year", "cohort_month", "months_since"))


# ---------------------------------------------------------------- reviews

def scored_reviews(reviews: DataFrame) -> DataFrame:
    """Every reviews row with its validated score (null when invalid)."""
    return reviews.withColumn("score", valid_score("review_score"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a valid score, as an integer; repeated rows and ids kept."""
    return drop_invalid(scored_reviews(reviews), "score").select("review_id", "order_id", "score")


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews set aside by :func:`clean_reviews`, with their original score text."""
    return scored_reviews(reviews).filter(F.col("score").isNull()).select(
        "review_id", "order_id", "review_score")


def review_score_average(reviews: DataFrame) -> DataFrame:
    """Mean of all valid review scores; null when there is none."""
    return global_mean(clean_reviews(reviews), "score", "overall_average_score")


def review_score_histogram(reviews: DataFrame) -> DataFrame:
    """Valid reviews per score 1..5, always five rows, zeros included."""
    return dense_histogram(clean_reviews(reviews), "score", 1, 5, "score", "review_count").orderBy("score")


def review_score_by_category(reviews: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Mean valid score per product category of the reviewed orders; a review counts
    once per item row of its order.

    Reviews are summed per order and lines counted per (order, category) before
    the join, so neither side fans out row by row.
    """
    per_order = clean_reviews(reviews).groupBy("order_id").agg(
        F.sum("score").alias("_s"), F.count(F.lit(1)).alias("_n"))
    lines = (_lines_with_categories(order_lines.select("order_id", "product_id"), products)
             .groupBy("order_id", "product_category_name").agg(F.count(F.lit(1)).alias("_l")))
    paired = join_dimension(per_order, lines, "order_id")
    return (paired.groupBy("product_category_name").agg(
        F.sum(F.col("_n") * F.col("_l")).alias("reviews"),
        (F.sum(F.col("_s") * F.col("_l")) / F.sum(F.col("_n") * F.col("_l"))).alias("avg_score"))
        .select("product_category_name", F.col("reviews").cast("long"), "avg_score")
        .orderBy(F.col("product_category_name").asc_nulls_first()))


def seller_review_scores(reviews: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Valid review scores per seller: each valid review counts once per item row the
    seller has in the reviewed order; ``reviews`` is that count, ``avg_score`` the mean."""
    per_order = clean_reviews(reviews).groupBy("order_id").agg(
        F.sum("score").alias("_s"), F.count(F.lit(1)).alias("_n"))
    lines = order_lines.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("_l"))
    paired = join_dimension(per_order, lines, "order_id")
    return (paired.groupBy("seller_id").agg(
        F.sum(F.col("_n") * F.col("_l")).cast("long").alias("reviews"),
        (F.sum(F.col("_s") * F.col("_l")) / F.sum(F.col("_n") * F.col("_l"))).alias("avg_score"))
        .orderBy(F.col("seller_id").asc_nulls_first()))


def review_response_by_status(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per order status: valid reviews of orders in that status and their mean score,
    each review paired with every purchases row of its order (nulls never match;
    status is exact text, null its own group). Reviews are summed per order first."""
    per_order = clean_reviews(reviews).groupBy("order_id").agg(
        F.sum("score").alias("_s"), F.count(F.lit(1)).alias("_n"))
    paired = join_dimension(per_order, purchases.select("order_id", "order_status"), "order_id")
    return (paired.groupBy("order_status").agg(
        F.sum("_n").cast("long").alias("reviews"),
        (F.sum("_s") / F.sum("_n")).alias("avg_score"))
        .orderBy(F.col("order_status").asc_nulls_first()))


# ---------------------------------------------------------------- baskets

def order_baskets(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per non-null order id: the set of distinct non-null categories of its lines
    (empty baskets left out). A basket is bounded by the number of categories."""
    lines = _lines_with_categories(order_lines.filter(F.col("order_id").isNotNull()), products)
    return (lines.filter(F.col("product_category_name").isNotNull())
            .groupBy("order_id")
            .agg(F.array_sort(F.collect_set("product_category_name")).alias("categories")))


def category_pair_counts(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders holding items of both categories, per unordered pair (a < b)."""
    counts = pair_counts(order_baskets(order_lines, products), "categories", "orders")
    return (counts.select(F.col("item_a").alias("category_a"), F.col("item_b").alias("category_b"),
                          "orders")
            .orderBy("category_a", "category_b"))


def frequent_category_sets(order_lines: DataFrame, products: DataFrame,
                           min_support: float = 0.005) -> DataFrame:
    """Category sets contained in at least ``min_support`` of the non-empty baskets,
    mined with Spark's parallel FP-growth."""
    from pyspark.ml.fpm import FPGrowth

    baskets = order_baskets(order_lines, products)
    model = FPGrowth(itemsCol="categories", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return (model.freqItemsets
            .select(F.array_sort("items").alias("categories"),
                    F.size("items").cast("int").alias("size"),
                    F.col("freq").cast("long").alias("orders"))
            .orderBy(F.col("orders").desc(), "categories"))


# ---------------------------------------------------------------- denormalised facts

def sales_fact_table(order_lines: DataFrame, purchases: DataFrame, buyers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order item with the attributes of its order, customer and product.

    Each attribute comes from one row per key, so no item multiplies: the latest purchases
    row of an order, and of a customer the row with the greatest country and subscriber.
    Unknown keys leave their attributes null. Write it partitioned by year.
    """
    order = one_row_per_key(purchases.filter("order_id is not null"), "order_id", [TS, "order_status", "customer_trx_id"])
    buyer = one_row_per_key(buyers, "customer_trx_id", ["customer_country", "subscriber_id"])
    return (order_lines.join(order, "order_id", "left").join(buyer, "customer_trx_id", "left")
            .join(products.select("product_id", "product_category_name"), "product_id", "left")
            .withColumn("line_revenue", F.col("price") + F.col("freight_value")).withColumn("year", F.year(TS))
            .select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "line_revenue", TS, "year",
                    "order_status", "customer_trx_id", "subscriber_id", "customer_country", "product_category_name"))


# ---------------------------------------------------------------- load checks

def purchases_table_profile(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Rows, null ids, distinct ids, repeated whole rows, null timestamps, time range,
    and rows whose customer id matches no buyer."""
    whole = purchases.groupBy(*purchases.columns).agg(F.count(F.lit(1)).alias("_copies"))
    row_figures = whole.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("_copies"))), F.lit(0)).cast("long").alias("null_order_ids"),
        F.coalesce(F.sum("_copies") - F.count(F.lit(1)), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col(TS).isNull(), F.col("_copies"))), F.lit(0)).cast("long").alias("null_timestamps"),
        F.min(TS).alias("min_purchase_at"),
        F.max(TS).alias("max_purchase_at"))
    distinct_ids = (purchases.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
                    .agg(F.count(F.lit(1)).alias("distinct_order_ids")))
    unmatched = (purchases.filter(F.col("customer_trx_id").isNotNull()).select("customer_trx_id")
                 .join(buyers.select("customer_trx_id").distinct(), "customer_trx_id", "left_anti")
                 .agg(F.count(F.lit(1)).alias("unmatched_customer_rows")))
    return (combine_rows(row_figures, distinct_ids, unmatched)
            .select("total_rows", "null_order_ids", "distinct_order_ids", "repeated_rows",
                    "null_timestamps", "min_purchase_at", "max_purchase_at",
                    "unmatched_customer_rows"))
