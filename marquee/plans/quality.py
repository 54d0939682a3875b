"""Load checks and cleaned views of the ratings drop.

These jobs find repeated lines, unknown ids, out-of-scale values and titles
shared between movies, resolve each user's current rating per movie, cut
rating sessions, and build the denormalised fact table later analyses read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.expressions import epoch_year, is_half_star
from marquee.operators.combine import combine_rows
from marquee.operators.joins import join_hot_key
from marquee.operators.running import totals_before
from marquee.operators.sessions import merge_sessions
from marquee.plans.ratings import movie_dimension, user_dimension

LINE = ["user_id", "movie_id", "rating", "rated_at"]


def rating_duplicates(ratings: DataFrame) -> DataFrame:
    """Rating lines (shard ignored) present in two or more rows, with their count and
    whether copies sit in both shards."""
    return (ratings.groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("occurrences"),
        (F.bool_or(F.col("shard") == 1) & F.bool_or(F.col("shard") == 2)).alias("in_both_shards"))
        .filter(F.col("occurrences") >= 2)
        .withColumn("in_both_shards", F.coalesce("in_both_shards", F.lit(False))))


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """One row per distinct rating line, with the smallest shard that holds it."""
    return ratings.groupBy(*LINE).agg(F.min("shard").alias("shard"))


def orphan_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings rows whose movie or user is unknown, flagged by which.

    The known ids are deduplicated first, so the left joins cannot multiply a
    rating; a movie or user with very many ratings is spread over several tasks.
    """
    known_movies = movies.select("movie_id").distinct().withColumn("_movie_known", F.lit(True))
    known_users = users.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    flagged = join_hot_key(ratings, known_movies, "movie_id", ["user_id", "rated_at"], "left")
    flagged = (join_hot_key(flagged, known_users, "user_id", ["movie_id", "rated_at"], "left")
               .withColumn("missing_movie", F.col("_movie_known").isNull())
               .withColumn("missing_user", F.col("_user_known").isNull()))
    return (flagged.filter(F.col("missing_movie") | F.col("missing_user"))
            .select("user_id", "movie_id", "rating", "rated_at", "shard", "missing_movie", "missing_user"))


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie ids of movies that no rating refers to, with their greatest title."""
    rated = ratings.select("movie_id").distinct()
    return (movies.groupBy("movie_id").agg(F.max("title").alias("title"))
            .join(rated, "movie_id", "left_anti").orderBy("movie_id"))


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings rows whose value is not a half star from 0.5 to 5.0."""
    return ratings.filter(~is_half_star("rating")).select(*LINE, "shard")


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: the latest one (greatest rating on a
    tie of times), with how many rows the pair has.

    Two hash aggregations instead of a maximum over a (time, rating) struct, which
    Spark can only plan as a sort: first the greatest rating per (pair, time), then
    per pair the rating at the greatest time, which is now unique. Both combine on
    the map side, so a line repeated many times, or a pair rated over and over,
    never reaches one task as raw rows.
    """
    per_time = (ratings.groupBy("user_id", "movie_id", "rated_at")
                .agg(F.max("rating").alias("rating"), F.count(F.lit(1)).alias("_n")))
    return per_time.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "rated_at").alias("rating"),
        F.max("rated_at").alias("rated_at"),
        F.sum("_n").cast("long").alias("times_rated"))


def user_rating_sessions(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Each user's rating sessions: maximal runs with steps of at most ``gap`` seconds.

    Copies of a line are folded first, into one row per (user, movie, time) with
    its count (combined on the map side), so a line repeated many times never
    reaches one task as raw rows; sessions depend only on the times.
    """
    folded = (ratings.groupBy("user_id", "movie_id", "rated_at").agg(F.count(F.lit(1)).alias("ratings"))
              .withColumn("movies", F.array_compact(F.array("movie_id"))))
    return (merge_sessions(folded, "user_id", "rated_at", "rated_at", gap, sums=["ratings"], sets=["movies"])
            .select("user_id", "session_start", "session_end", "ratings",
                    F.size("movies").cast("long").alias("distinct_movies")))


def movie_average_before_rating(ratings: DataFrame) -> DataFrame:
    """Each ratings row with the number and mean of its movie's ratings before that second.

    A training feature that knows nothing of the future: ratings of the same second do not
    count for each other. The mean is null for a movie's first ratings.
    """
    return totals_before(ratings, "movie_id", "rated_at", "rating").select(
        "user_id", "movie_id", "rating", "rated_at", "shard", F.col("rows_before").alias("earlier_ratings"),
        F.when(F.col("rows_before") > 0, F.col("sum_before") / F.col("rows_before")).alias("earlier_avg"))


def shared_titles(movies: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct movie ids."""
    return (movies.groupBy("title").agg(
        F.count_distinct("movie_id").alias("movie_count"),
        F.min("movie_id").alias("smallest_movie_id"))
        .filter(F.col("movie_count") >= 2).orderBy("title"))


def rating_table_profile(ratings: DataFrame) -> DataFrame:
    """One row of load-check figures for the ratings table."""
    lines = ratings.groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("shard") == 1, 1)).alias("_s1"),
        F.count(F.when(F.col("shard") == 2, 1)).alias("_s2"))
    line_figures = lines.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("_n") - F.count(F.lit(1)), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(~is_half_star("rating"), F.col("_n"))), F.lit(0)).cast("long").alias("invalid_ratings"),
        F.min("rated_at").alias("min_rated_at"),
        F.max("rated_at").alias("max_rated_at"),
        F.coalesce(F.sum("_s1"), F.lit(0)).cast("long").alias("shard_1_rows"),
        F.coalesce(F.sum("_s2"), F.lit(0)).cast("long").alias("shard_2_rows"))
    users = ratings.select("user_id").distinct().agg(F.count(F.lit(1)).alias("distinct_users"))
    movies = ratings.select("movie_id").distinct().agg(F.count(F.lit(1)).alias("distinct_movies"))
    return combine_rows(line_figures, users, movies).select(
        "total_rows", "distinct_users", "distinct_movies", "repeated_rows", "invalid_ratings",
        "min_rated_at", "max_rated_at", "shard_1_rows", "shard_2_rows")


def rating_fact_table(ratings: DataFrame, users: DataFrame, occupations: DataFrame,
                      movies: DataFrame) -> DataFrame:
    """One row per ratings row with its UTC year and the attributes of its user,
    occupation and movie, each taken from one row per key so no rating
    multiplies; unknown keys leave their attributes null."""
    movie = movie_dimension(movies).select("movie_id", "title", "genres")
    user = user_dimension(users).select("user_id", "gender", "age", "occupation_id")
    occupation = occupations.groupBy("occupation_id").agg(F.max("occupation").alias("occupation"))
    user = user.join(occupation, "occupation_id", "left")
    facts = join_hot_key(ratings.withColumn("year", epoch_year("rated_at")), user, "user_id",
                         ["movie_id", "rated_at"], "left")
    return (join_hot_key(facts, movie, "movie_id", ["user_id", "rated_at"], "left")
            .select("user_id", "movie_id", "rating", "rated_at", "shard", "year", "gender", "age",
                    "occupation_id", "occupation", "title", "genres"))


def write_rating_fact_table(facts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the fact table as Parquet partitioned by year, so readers of a year
    prune every other year's files."""
    facts.write.mode(mode).partitionBy("year").parquet(path)
