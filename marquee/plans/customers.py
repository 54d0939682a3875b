"""Customers: how valuable they are, what they buy next, and which country their records name."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_chain
from marquee.operators.ranks import rows_below
from marquee.sources.storage import materialize, new_run_dir


def customer_value_scores(spend: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought.

    ``spend`` has subscriber_id, orders, revenue and last_order_at. Customers without an id,
    an order or a time of one are left out; null revenue counts as 0. A score is 1 plus 5
    times the share of customers who are strictly worse, rounded down, so equal figures get
    equal scores. Recency is the number of days from the last order to the latest of all.
    """
    spark = spend.sparkSession
    known = materialize(spend.filter("subscriber_id is not null and orders > 0 and last_order_at is not null")
                        .select("subscriber_id", F.to_date("last_order_at").alias("last_day"), "orders",
                                F.coalesce("revenue", F.lit(0.0)).alias("revenue")), new_run_dir(spark, "customers"))
    customers, latest = known.agg(F.count(F.lit(1)), F.max("last_day")).first()
    scored = known
    for figure, score in (("last_day", "recency_score"), ("orders", "frequency_score"), ("revenue", "monetary_score")):
        worse = F.expr(f"cast(1 + 5 * below div {max(customers, 1)} as int)")
        scored = scored.join(rows_below(known, figure).select(figure, worse.alias(score)), figure)
    return scored.select("subscriber_id", F.datediff(F.lit(latest), "last_day").alias("recency_days"), "orders", "revenue",
                         "recency_score", "frequency_score", F.col("monetary_score").alias("revenue_score"))


def category_purchase_sequences(buyers: DataFrame, purchases: DataFrame, order_lines: DataFrame, products: DataFrame,
                                share: float = 0.005) -> DataFrame:
    """Categories that customers buy one after another, followed by at least ``share`` of the customers and by two.

    ``categories`` are bought in this order, each strictly later than the one before, with
    anything in between. ``next_share`` is the share of those who got as far as the last but
    one and went on to the last. Rows without a customer, time or category do not count, and
    repeated rows change nothing. One customer's purchases must fit into one row.
    """
    bought = join_chain(buyers.select("customer_trx_id", "subscriber_id").filter("subscriber_id is not null"), [
        (purchases.select("customer_trx_id", "order_id", F.col("order_purchase_timestamp").alias("at")).filter("at is not null"), "customer_trx_id"),
        (order_lines.select("order_id", "product_id"), "order_id"),
        (products.filter("product_category_name is not null"), "product_id")])
    baskets = bought.groupBy("subscriber_id", "at").agg(F.collect_set("product_category_name").alias("basket"))
    histories = materialize(baskets.groupBy("subscriber_id").agg(F.array_sort(F.collect_list(F.struct("at", "basket"))).alias("history"))
                            .select(F.col("history.basket").alias("sequence")), new_run_dir(buyers.sparkSession, "histories"))
    customers = histories.count()
    least = max(2, math.ceil(round(share * customers, 6)))
    # Half a customer less, so that rounding in the miner cannot raise the bar.
    miner = PrefixSpan(minSupport=(least - 0.5) / max(customers, least), maxPatternLength=2**31 - 1)
    found = (miner.findFrequentSequentialPatterns(histories).filter(F.forall("sequence", lambda basket: F.size(basket) == 1))
             .select(F.flatten("sequence").alias("categories"), F.col("freq").alias("customers")))
    found = materialize(found, new_run_dir(buyers.sparkSession, "sequences"))
    started = found.select(F.col("categories").alias("start"), F.col("customers").alias("started"))
    return (found.withColumn("length", F.size("categories")).filter("length > 1")
            .withColumn("start", F.slice("categories", F.lit(1), F.col("length") - 1)).join(started, "start")
            .select("categories", "length", "customers", (F.col("customers") / F.col("started")).alias("next_share")))


def plain_name(name: str) -> str:
    """A name without white space at its ends, accents and capitals."""
    return "".join(c for c in unicodedata.normalize("NFD", name.strip()) if unicodedata.category(c) != "Mn").lower()


def buyer_country_cleanup(buyers: DataFrame) -> DataFrame:
    """One row for each spelling of customer_country, with the country's most frequent spelling.

    Two spellings name one country if they differ only in white space at their ends, accents
    and capitals. Spellings are counted without white space at their ends, and of equally
    frequent ones the first in binary order stands for the country. A null, empty or blank
    spelling has no country. Only distinct spellings reach Python, never single buyers.
    """
    @F.pandas_udf("trimmed string, plain string")
    def names(spellings: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"trimmed": [s and s.strip() for s in spellings], "plain": [s and plain_name(s) for s in spellings]})

    spellings = buyers.groupBy("customer_country").agg(F.count(F.lit(1)).alias("spelling_rows"))
    named = spellings.withColumn("names", names("customer_country")).select(
        "customer_country", "spelling_rows", F.col("names.trimmed").alias("trimmed"),
        F.when(F.col("names.trimmed") != "", F.col("names.plain")).alias("country"))
    country = Window.partitionBy("country")
    return (named.withColumn("often", F.sum("spelling_rows").over(Window.partitionBy("country", "trimmed")))
            .select("customer_country",
                    F.when(F.col("country").isNotNull(), F.min(F.struct(-F.col("often"), "trimmed")).over(country)["trimmed"]).alias("canonical_country"),
                    "spelling_rows", F.sum("spelling_rows").over(country).alias("country_rows")))
