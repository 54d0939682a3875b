"""Typed tables of a ratings drop and a shop export, read from Parquet.

Every table lives at ``<base_dir>/<name>.parquet``. Reads are lazy; Catalyst
prunes the scan to the columns an analysis uses and pushes its filters into
the Parquet reader, so nothing here selects columns by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
    T.StructField("shard", T.IntegerType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation_id", T.LongType()),
    T.StructField("zip_code", T.StringType()),
])

OCCUPATIONS = T.StructType([
    T.StructField("occupation_id", T.LongType()),
    T.StructField("occupation", T.StringType()),
])

RAW_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

BUYERS = T.StructType([
    T.StructField("customer_trx_id", T.StringType()),
    T.StructField("subscriber_id", T.StringType()),
    T.StructField("customer_country", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_trx_id", T.StringType()),
    T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
    T.StructField("order_status", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("freight_value", T.DoubleType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("review_score", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "users": USERS,
    "occupations": OCCUPATIONS,
    "raw_lines": RAW_LINES,
    "later_lines": RAW_LINES,
    "buyers": BUYERS,
    "purchases": PURCHASES,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "reviews": REVIEWS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so no file footer decides the types."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables under one folder: ``Tables(spark, d).ratings``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
