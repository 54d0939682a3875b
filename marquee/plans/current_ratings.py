"""Each user's current rating of each movie, kept up to date drop by drop.

A drop is one folder of text files. Taking it in reads its rating files only: earlier
drops are known by the table of current ratings. Drops may arrive in any order and more
than once, because a pair's state keeps what decides between two lines, not which came last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import raw_text
from marquee.sources.merged import MergedTable

PAIR = ["user_id", "movie_id"]


def drop_name(path: str | Column = "path") -> Column:
    """The folder of a file: everything before the last slash; empty without one."""
    path = F.col(path) if isinstance(path, str) else path
    name = F.length(F.substring_index(path, "/", -1))
    return F.substring(path, F.lit(1), F.greatest(F.length(path) - name - 1, F.lit(0)))


def fold_ratings(states: DataFrame) -> DataFrame:
    """One row per user and movie: the latest rating, of equally late ones the greatest, the
    smallest name of a drop that holds it, and the smallest name of any drop with the pair."""
    # The smallest of the reversed values is the greatest, with ties to the smallest name.
    best = F.min(F.struct(F.bitwise_not("rated_at").alias("rated_at"), (-F.col("rating")).alias("rating"), "set_by_drop"))
    return (states.groupBy(*PAIR).agg(best.alias("best"), F.min("first_drop").alias("first_drop"))
            .select(*PAIR, (-F.col("best.rating")).alias("rating"), F.bitwise_not("best.rated_at").alias("rated_at"),
                    "best.set_by_drop", "first_drop"))


class CurrentRatings:
    """The written table of current ratings under ``path``, and the lines that could not be read."""

    def __init__(self, spark: SparkSession, path: str):
        self.ratings = MergedTable(spark, f"{path.rstrip('/')}/ratings", fold_ratings)
        self.rejects = MergedTable(spark, f"{path.rstrip('/')}/rejects", DataFrame.distinct)

    def merge_drop(self, lines: DataFrame) -> None:
        """Take in the rating files of one or more drops, given as raw lines (path, line_no, line)."""
        self.rejects.merge(raw_text.rating_line_rejects(lines))
        drop = drop_name()
        self.ratings.merge(raw_text.load_rating_lines(lines).select(
            *PAIR, "rating", "rated_at", drop.alias("set_by_drop"), drop.alias("first_drop")))


def merge_all_drops(spark: SparkSession, lines: DataFrame, path: str) -> CurrentRatings:
    """Take in every drop of a table of raw lines, one after another, in a table under ``path``.

    The names of the drops are listed in the driver: one for each delivery, however large.
    """
    table = CurrentRatings(spark, path)
    for row in lines.select(drop_name().alias("drop")).distinct().orderBy("drop").collect():
        # The prefix is what the scan can skip files by.
        table.merge_drop(lines.filter(F.col("path").startswith(row["drop"]) & (drop_name() == row["drop"])))
    return table
