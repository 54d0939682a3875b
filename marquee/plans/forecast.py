"""Forecast each product category's monthly revenue a year ahead.

Most categories sell too little for a season of their own to show, while the shop as a
whole has a clear one. So a category's season is mostly the shop's, and the more its own
past months weigh in only as far as ``shared`` lets them. Levels come from all complete
past years, recent ones counting more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_revenue_forecast(monthly: DataFrame, start: dt.date = dt.date(2024, 9, 1), half_life: float = 2.0,
                              shared: float = 8.0) -> DataFrame:
    """The twelve months from ``start`` on for every category sold before, next to what was really sold.

    ``monthly`` has total_revenue by product_category_name, year and month, and is read
    several times. Only its months before ``start`` inform the forecast. A year back counts
    half as much after ``half_life`` years, and the shop's season counts ``shared`` times as
    much as the category's own. The shop grows on at half the pace of the last two years.
    Months without a row, or with null revenue, had none. Without a complete year before
    ``start``, the months there are stand for a year.
    """
    first = start.year * 12 + start.month - 1
    month = F.col("year") * 12 + F.col("month") - 1
    rows = monthly.select("product_category_name", (month - first).alias("ahead"),
                          F.greatest(F.coalesce("total_revenue", F.lit(0.0)), F.lit(0.0)).alias("past"),
                          F.coalesce("total_revenue", F.lit(0.0)).alias("actual"))
    sold = rows.filter("ahead < 0")
    oldest = sold.agg(F.min("ahead")).first()[0]
    years = max(1, -(oldest or 0) // 12)
    age = F.floor((-1 - F.col("ahead")) / 12)
    sold = (sold.withColumn("age", age).withColumn("past", F.when(F.col("age") < years, F.col("past")).otherwise(0.0))
            .withColumn("weighted", F.col("past") * F.pow(F.lit(0.5), F.col("age") / half_life)))
    total, last, before = sold.agg(F.sum("weighted"), F.sum(F.when(F.col("age") == 0, F.col("past"))),
                                   F.sum(F.when(F.col("age") == 2, F.col("past")))).first()
    growth = min(2.0, max(0.5, (last / before) ** 0.25)) if last and before else 1.0
    scale = (last or 0.0) * growth / total if total else 0.0

    # One row for each category and calendar month, whether it sold anything then or not.
    grid = sold.select("product_category_name").distinct().withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(11))))
    known = (sold.select("product_category_name", F.pmod("ahead", F.lit(12)).alias("ahead"), "weighted", F.lit(0.0).alias("actual"), F.lit(True).alias("before"))
             .union(rows.filter("ahead between 0 and 11").select("product_category_name", "ahead", F.lit(0.0), "actual", F.lit(False)))
             .union(grid.select("product_category_name", "ahead", F.lit(0.0), F.lit(0.0), F.lit(True)))
             .groupBy("product_category_name", "ahead")
             .agg(F.sum("weighted").alias("own"), F.sum("actual").alias("actual"), F.bool_or("before").alias("before"))
             .filter("before"))
    of_category = F.sum("own").over(Window.partitionBy("product_category_name"))
    of_month = F.sum("own").over(Window.partitionBy("ahead"))
    season = (F.col("own") + shared * of_category * of_month / (total or 1.0)) / (1 + shared)
    at = F.col("ahead") + first
    return known.select("product_category_name", F.floor(at / 12).cast("int").alias("year"), (at % 12 + 1).cast("int").alias("month"),
                        "actual", (scale * season).alias("forecast"))
