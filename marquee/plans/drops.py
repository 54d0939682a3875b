"""What changes from one drop of text files to the next, and reports over all drops so far."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.aggregate import one_row_per_key
from marquee.plans import commerce, ratings, reports
from marquee.sources import raw_text
from marquee.sources.merged import MergedTable
from marquee.sources.tables import SCHEMAS

_LISTS = {"movies": (raw_text.load_movie_lines, "movie_id", ["title", "genres"]),
          "users": (raw_text.load_user_lines, "user_id", ["age", "gender", "occupation_id", "zip_code"])}


def list_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every value that differs between the movie and user lists of two drops of raw lines.

    An id listed more than once counts with its greatest entry. ``change`` tells whether the
    id is new, gone or just changed; the values of a missing entry are null, and columns that
    are null on both sides do not differ.
    """
    found = []
    for name, (load, key, columns) in _LISTS.items():
        def entries(lines: DataFrame, side: str) -> DataFrame:
            return one_row_per_key(load(lines), key, columns).select(key, F.struct(*(F.col(c).cast("string").alias(c) for c in columns)).alias(side))

        both = entries(before, "old").join(entries(after, "new"), key, "full")
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in columns))
        found.append(both.select(F.lit(name).alias("list_name"), F.col(key).alias("item_id"), change.alias("change"), F.inline(values))
                     .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
                     .select("list_name", "item_id", "column_name", "change", "old_value", "new_value"))
    return reduce(DataFrame.union, found)


def change_history(spark: SparkSession, path: str) -> MergedTable:
    """The written history of list changes, with the name of the drop that brought each; a drop recorded again adds nothing."""
    return MergedTable(spark, path, DataFrame.distinct)


def _latest_entries(rows: DataFrame, key: str) -> DataFrame:
    """The lines of each id's latest drop, each once."""
    latest = F.max("drop_number").over(Window.partitionBy(key))
    return rows.distinct().withColumn("latest", latest).filter("drop_number = latest").drop("latest")


class LoadedDrops:
    """Written tables of all ratings so far and of the latest lists of movies, users and occupations.

    Each drop has a number; entries of a later one replace those with the same id. A drop taken
    in again changes nothing, and none is parsed twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        rules = {"ratings": (raw_text.load_rating_lines, DataFrame.distinct),
                 "movies": (raw_text.load_movie_lines, partial(_latest_entries, key="movie_id")),
                 "users": (raw_text.load_user_lines, partial(_latest_entries, key="user_id")),
                 "occupations": (raw_text.load_occupation_lines, partial(_latest_entries, key="occupation_id"))}
        self.tables = {name: (load, MergedTable(spark, f"{path}/{name}", fold)) for name, (load, fold) in rules.items()}
        self.rejects = MergedTable(spark, f"{path}/rejects", DataFrame.distinct)

    def merge_drop(self, lines: DataFrame, number: int) -> None:
        """Take in one drop's raw lines; those that no table takes are set aside with path and line number."""
        for load, table in self.tables.values():
            table.merge(load(lines).withColumn("drop_number", F.lit(number)))
        self.rejects.merge(raw_text.raw_line_rejects(lines))

    def read(self) -> dict[str, DataFrame]:
        return {name: table.read().select(*SCHEMAS[name].names) for name, (_, table) in self.tables.items()}


def all_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every text report over the rating tables and the shop's purchases, buyers, order_lines and reviews, by name."""
    rated, movies, users, occupations = (tables[name] for name in ("ratings", "movies", "users", "occupations"))
    reviews = tables["reviews"]
    return {
        "movie_rating_report": reports.movie_rating_report(ratings.movie_rating_stats(rated, movies)),
        "top_rated_movie_report": reports.top_rated_movie_report(ratings.top_rated_movie(rated, movies)),
        "genre_rating_report": reports.genre_rating_report(ratings.genre_rating_stats(rated, movies)),
        "gender_rating_report": reports.gender_rating_report(ratings.movie_rating_by_gender(rated, users, movies)),
        "age_group_report": reports.age_group_report(ratings.movie_rating_by_age_group(rated, users, movies)),
        "occupation_rating_report": reports.occupation_rating_report(ratings.occupation_rating_stats(rated, users, occupations)),
        "yearly_rating_report": reports.yearly_rating_report(ratings.yearly_rating_stats(rated)),
        "entity_totals_report": reports.entity_totals_report(commerce.entity_totals(tables["purchases"], tables["buyers"], tables["order_lines"])),
        "review_summary_report": reports.review_summary_report(commerce.review_score_average(reviews), commerce.review_score_histogram(reviews)),
    }


def write_reports(found: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each report as a text file of its own under ``folder``; returns all lines (report, position, line)."""
    for name, lines in found.items():
        reports.write_text_report(lines, f"{folder}/{name}")
    return reduce(DataFrame.union, [lines.select(F.lit(name).alias("report"), "position", "line") for name, lines in found.items()])
