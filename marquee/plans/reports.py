"""Text reports: one line per result row in a fixed layout, numbered by position.

Means are printed with exactly two decimals, rounding the exact binary value
half to even (4.125 prints as 4.12), with ``NA`` for an empty mean. Lines are
built with column expressions and numbered by :func:`number_rows`, so a report
of any size is formatted in parallel; :func:`write_text_report` writes it as
text part files whose concatenation is in position order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.expressions import two_decimals, two_decimals_or_na
from marquee.operators.numbering import number_rows


def _n(c: str) -> Column:
    return F.col(c).cast("string")


# Line layouts, by the analysis whose rows they print.
LAYOUTS: dict[str, Callable[[], Column]] = {
    "movie_rating_stats": lambda: F.concat(
        F.col("title"), F.lit(" AverageRating: "), two_decimals("avg_rating"),
        F.lit(" (TotalRatings: "), _n("total_ratings"), F.lit(")")),
    "top_rated_movie": lambda: F.concat(
        F.col("title"), F.lit(" is the highest rated movie with an average rating of "),
        two_decimals("avg_rating"), F.lit(" among movies with at least 5 ratings.")),
    "genre_rating_stats": lambda: F.concat(
        F.col("genre"), F.lit(" - AverageRating "), two_decimals("avg_rating"),
        F.lit(" (TotalRatings "), _n("total_ratings"), F.lit(")")),
    "movie_rating_by_gender": lambda: F.concat(
        F.col("title"), F.lit(" - Male_Avg: "), two_decimals("male_avg"),
        F.lit(", Female_Avg: "), two_decimals("female_avg")),
    "movie_rating_by_age_group": lambda: F.concat(
        F.col("title"), F.lit(" - [0-18: "), two_decimals_or_na("avg_0_18"),
        F.lit(", 18-35: "), two_decimals_or_na("avg_18_35"),
        F.lit(", 35-50: "), two_decimals_or_na("avg_35_50"),
        F.lit(", 50+: "), two_decimals_or_na("avg_50_plus"), F.lit("]")),
    "occupation_rating_stats": lambda: F.concat(
        F.col("occupation"), F.lit(" - TotalRatings: "), _n("total_ratings"),
        F.lit(", AverageRating: "), two_decimals("avg_rating")),
    "yearly_rating_stats": lambda: F.concat(
        _n("year"), F.lit(" - TotalRatings: "), _n("total_ratings"),
        F.lit(", AverageRating: "), two_decimals("avg_rating")),
    "review_score_average": lambda: F.concat(
        F.lit("Overall Average Score: "), two_decimals_or_na("overall_average_score")),
    "review_score_histogram": lambda: F.concat(
        F.lit("Score "), _n("score"), F.lit(": "), _n("review_count"), F.lit(" reviews")),
}


def report_lines(df: DataFrame, layout: str, order: Sequence[Column]) -> DataFrame:
    """(position, line) for each row of ``df`` in ``order`` (a total order)."""
    lines = df.select(*[F.col(c) for c in df.columns], LAYOUTS[layout]().alias("line"))
    return number_rows(lines, order).select("position", "line")


def movie_rating_report(stats: DataFrame) -> DataFrame:
    """Lines of per-movie mean and count, by movie id."""
    return report_lines(stats, "movie_rating_stats", [F.col("movie_id").asc()])


def age_group_report(by_age: DataFrame) -> DataFrame:
    """Lines of per-movie means by age group, NA for empty groups, by movie id."""
    return report_lines(by_age, "movie_rating_by_age_group", [F.col("movie_id").asc()])


def top_rated_movie_report(best: DataFrame) -> DataFrame:
    """One line naming the highest rated movie; none when no movie qualifies."""
    return report_lines(best, "top_rated_movie", [F.col("movie_id").asc()])


def genre_rating_report(stats: DataFrame) -> DataFrame:
    """Lines of per-genre mean and count, by genre."""
    return report_lines(stats, "genre_rating_stats", [F.col("genre").asc()])


def gender_rating_report(by_gender: DataFrame) -> DataFrame:
    """Lines of per-movie means of male and female raters, by movie id."""
    return report_lines(by_gender, "movie_rating_by_gender", [F.col("movie_id").asc()])


def occupation_rating_report(stats: DataFrame) -> DataFrame:
    """Lines of per-occupation count and mean, by occupation."""
    return report_lines(stats, "occupation_rating_stats", [F.col("occupation").asc()])


def yearly_rating_report(stats: DataFrame) -> DataFrame:
    """Lines of per-year count and mean, by year."""
    return report_lines(stats, "yearly_rating_stats", [F.col("year").asc()])


def review_summary_report(average: DataFrame, histogram: DataFrame) -> DataFrame:
    """Six lines: the overall mean, then the count of each score 1..5."""
    first = average.select(F.lit(1).cast("long").alias("position"),
                           LAYOUTS["review_score_average"]().alias("line"))
    rest = histogram.select((F.col("score") + 1).cast("long").alias("position"),
                            LAYOUTS["review_score_histogram"]().alias("line"))
    return first.unionByName(rest).orderBy("position")


def entity_totals_report(totals: DataFrame) -> DataFrame:
    """Three lines: distinct orders, customers and sellers."""
    lines = F.array(
        F.struct(F.lit(1).cast("long").alias("position"),
                 F.concat(F.lit("Total Orders: "), _n("total_orders")).alias("line")),
        F.struct(F.lit(2).cast("long").alias("position"),
                 F.concat(F.lit("Total Customers: "), _n("total_customers")).alias("line")),
        F.struct(F.lit(3).cast("long").alias("position"),
                 F.concat(F.lit("Total Sellers: "), _n("total_sellers")).alias("line")))
    return totals.select(F.inline(lines)).orderBy("position")


def write_text_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the lines as text, in position order across the part files."""
    report.orderBy("position").select("line").write.mode(mode).text(path)
