"""Laws that tie the analyses together, checked on the tables with odd rows; and the
writers that persist results."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.plans import commerce, quality, ratings, reports
from marquee.sources import raw_text
from marquee.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables(spark, os.path.join(data_root, "odd"))


def test_yearly_and_monthly_counts_cover_every_rating(t):
    n = t.ratings.count()
    assert ratings.yearly_rating_stats(t.ratings).agg(F.sum("total_ratings")).first()[0] == n
    monthly = ratings.monthly_rating_stats(t.ratings).groupBy("year").agg(F.sum("total_ratings").alias("n"))
    yearly = ratings.yearly_rating_stats(t.ratings).select("year", F.col("total_ratings").alias("n"))
    assert monthly.exceptAll(yearly).count() == 0 and yearly.exceptAll(monthly).count() == 0


def test_genre_years_add_up_to_genres(t):
    by_year = ratings.genre_year_stats(t.ratings, t.movies).groupBy("genre").agg(
        F.sum("total_ratings").alias("n"))
    whole = ratings.genre_rating_stats(t.ratings, t.movies).select("genre", F.col("total_ratings").alias("n"))
    assert by_year.exceptAll(whole).count() == 0 and whole.exceptAll(by_year).count() == 0


def test_histogram_weighted_mean_is_the_average(t):
    hist = commerce.review_score_histogram(t.reviews).collect()
    avg = commerce.review_score_average(t.reviews).first()[0]
    total = sum(r.review_count for r in hist)
    assert len(hist) == 5
    assert abs(sum(r.score * r.review_count for r in hist) / total - avg) < 1e-12


def test_clean_and_rejected_reviews_partition_the_rows(t):
    assert (commerce.clean_reviews(t.reviews).count() + commerce.rejected_reviews(t.reviews).count()
            == t.reviews.count())


def test_rollup_levels_sum_to_the_grand_total(t):
    rows = commerce.revenue_rollup(t.order_lines, t.purchases, t.buyers).collect()
    grand = [r.total_revenue for r in rows if r.level == 3]
    assert len(grand) == 1
    for level in (0, 1, 2):
        s = sum(r.total_revenue or 0 for r in rows if r.level == level)
        assert abs(s - grand[0]) < 1e-6


def test_monthly_category_revenue_of_a_year_equals_the_year(t):
    monthly = (commerce.category_revenue_by_month(t.order_lines, t.purchases, t.products)
               .filter("year = 2024").groupBy("product_category_name")
               .agg(F.round(F.sum("total_revenue"), 6).alias("r")))
    yearly = commerce.category_revenue(t.order_lines, t.purchases, t.products, 2024).select(
        "product_category_name", F.round("total_revenue", 6).alias("r"))
    assert monthly.exceptAll(yearly).count() == 0 and yearly.exceptAll(monthly).count() == 0


def test_rejects_and_parsed_rows_are_all_lines(t):
    raw = t.raw_lines
    parsed = (raw_text.load_rating_lines(raw).count() + raw_text.load_movie_lines(raw).count()
              + raw_text.load_user_lines(raw).count() + raw_text.load_occupation_lines(raw).count())
    assert parsed + raw_text.raw_line_rejects(raw).count() == raw.count()


def test_distinct_ratings_keep_every_line_once(t):
    d = quality.distinct_ratings(t.ratings)
    assert d.count() == t.ratings.select(*quality.LINE).distinct().count()
    assert d.groupBy(*quality.LINE).count().filter("count > 1").count() == 0


def test_sessions_cover_every_rating(t):
    assert quality.user_rating_sessions(t.ratings).agg(F.sum("ratings")).first()[0] == t.ratings.count()


def test_fact_table_written_by_year_keeps_every_rating(spark, t):
    folder = os.path.join(tempfile.mkdtemp(prefix="facts-"), "facts")
    quality.write_rating_fact_table(
        quality.rating_fact_table(t.ratings, t.users, t.occupations, t.movies), folder)
    assert glob.glob(os.path.join(folder, "year=*"))
    assert spark.read.parquet(folder).count() == t.ratings.count()


def test_quarantine_and_report_files(spark, t):
    base = tempfile.mkdtemp(prefix="out-")
    rejects = raw_text.raw_line_rejects(t.raw_lines)
    raw_text.write_parsed(rejects, os.path.join(base, "quarantine"))
    assert spark.read.parquet(os.path.join(base, "quarantine")).exceptAll(rejects).count() == 0
    report = reports.movie_rating_report(ratings.movie_rating_stats(t.ratings, t.movies))
    reports.write_text_report(report, os.path.join(base, "report"))
    written = []
    for part in sorted(glob.glob(os.path.join(base, "report", "part-*"))):
        with open(part, encoding="utf-8") as f:
            written.extend(f.read().splitlines())
    assert written == [r.line for r in report.orderBy("position").collect()]
