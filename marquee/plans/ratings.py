"""Rating analyses: statistics per movie, genre, rater group, occupation and time.

Conventions shared by all of them:

* every ratings row counts, repeated lines included (the table is the union of
  both shard files);
* joins are inner: ratings of unknown movies or users drop out, and a key
  listed twice in a dimension multiplies its facts;
* a movie's display title is the greatest of its titles in binary order, taken
  after aggregation so that movies sharing a title stay apart;
* facts are aggregated to per-movie or per-user partial sums before they are
  fanned out by a genre or dimension join.

Means of partial sums equal the plain mean exactly on half-star data, whose
sums are exact in double precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.expressions import AGE_LABELS, age_group, epoch_month, epoch_year, genre_tokens
from marquee.operators.aggregate import (mean_count_by, mean_from_sums, one_row_per_key, pivot_mean,
                                         pivot_mean_from_sums, sum_count_by)
from marquee.operators.components import smallest_reachable
from marquee.operators.filters import min_support
from marquee.operators.joins import attach_labels, join_chain, join_dimension
from marquee.operators.ordering import arg_max, top_k_per_group
from marquee.sources.storage import materialize, new_run_dir

AGE_COLUMNS = ("avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus")
GENDERS = {"male": "M", "female": "F"}


# ---------------------------------------------------------------- dimensions

def movie_titles(movies: DataFrame) -> DataFrame:
    """One row per movie id with its greatest title."""
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def movie_dimension(movies: DataFrame) -> DataFrame:
    """One row per movie id: greatest title, the genres of a row with that title
    (greatest when several, nulls lowest) and how many rows list the id."""
    return one_row_per_key(movies, "movie_id", order=["title", "genres"], count_name="listings")


def user_dimension(users: DataFrame) -> DataFrame:
    """One row per user id: the row with the greatest (age, gender, occupation_id,
    zip_code), and how many rows list the id."""
    return (one_row_per_key(users, "user_id", order=["age", "gender", "occupation_id", "zip_code"],
                            count_name="listings")
            .select("user_id", "gender", "age", "occupation_id", "zip_code", "listings"))


def movie_genre_bridge(movies: DataFrame, sep: str = "|") -> DataFrame:
    """One row per genre token of each movies row, numbered from 1 by position."""
    return movies.select(
        "movie_id",
        F.posexplode(genre_tokens("genres", sep)).alias("position", "genre"),
    ).select("movie_id", (F.col("position") + 1).cast("int").alias("position"), "genre")


def _genre_tokens(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) per token, multiplicity kept."""
    return movies.select("movie_id", F.explode(genre_tokens("genres")).alias("genre"))


def user_age_groups(users: DataFrame) -> DataFrame:
    """Each users row with its age group label; bounds 18, 35, 50 fall in the lower group."""
    return users.select("user_id", "gender", "age", "occupation_id",
                        age_group("age").alias("age_group"))


# ---------------------------------------------------------------- per movie

def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and count per movie that has ratings and a movies row, by movie id."""
    stats = mean_count_by(ratings, "movie_id")
    return (attach_labels(stats, movie_titles(movies), "movie_id")
            .select("movie_id", "title", "avg_rating", "total_ratings")
            .orderBy("movie_id"))


def top_rated_movie(ratings: DataFrame, movies: DataFrame, min_ratings: int = 5) -> DataFrame:
    """The movie with the highest mean among those with at least ``min_ratings``
    ratings; ties go to the smallest id, no row when none qualifies."""
    stats = attach_labels(mean_count_by(ratings, "movie_id"), movie_titles(movies), "movie_id")
    best = arg_max(min_support(stats, "total_ratings", min_ratings), "avg_rating",
                   [F.col("movie_id").asc()])
    return best.select("movie_id", "title", "avg_rating", "total_ratings")


def _rated_by_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    return join_dimension(ratings.select("user_id", "movie_id", "rating"),
                          users.select("user_id", "gender", "age"), "user_id")


def movie_rating_by_gender(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie, mean rating from raters of gender exactly 'M' and 'F'; 0.0 for a side
    with none. Other genders still make the movie appear."""
    paired = _rated_by_users(ratings, users)
    cells = {f"{side}_avg": F.col("gender") == g for side, g in GENDERS.items()}
    stats = pivot_mean(paired, "movie_id", cells, fill=0.0)
    return (attach_labels(stats, movie_titles(movies), "movie_id")
            .select("movie_id", "title", "male_avg", "female_avg").orderBy("movie_id"))


def movie_rating_by_age_group(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie, mean rating in the four rater age groups; null where a group is empty."""
    paired = _rated_by_users(ratings, users).withColumn("age_group", age_group("age"))
    cells = {c: F.col("age_group") == lbl for c, lbl in zip(AGE_COLUMNS, AGE_LABELS)}
    stats = pivot_mean(paired, "movie_id", cells)
    return (attach_labels(stats, movie_titles(movies), "movie_id")
            .select("movie_id", "title", *AGE_COLUMNS).orderBy("movie_id"))


def movie_rating_by_gender_and_age(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie, mean rating for each of the eight (gender M/F, age group) cells."""
    paired = _rated_by_users(ratings, users).withColumn("age_group", age_group("age"))
    cells = {}
    for g in ("M", "F"):
        for col, lbl in zip(AGE_COLUMNS, AGE_LABELS):
            name = g.lower() + col[len("avg"):]
            cells[name] = (F.col("gender") == g) & (F.col("age_group") == lbl)
    stats = pivot_mean(paired, "movie_id", cells)
    return (attach_labels(stats, movie_titles(movies), "movie_id")
            .select("movie_id", "title", *cells).orderBy("movie_id"))


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per movie, the number of ratings at each half-star value and of any other value."""
    values = [x / 2 for x in range(1, 11)]
    names = [f"count_{int(v)}_{int(round(v * 10)) % 10}" for v in values]
    aggs = [F.count(F.when(F.col("rating") == v, 1)).alias(n) for v, n in zip(values, names)]
    aggs.append(F.count(F.when(~F.col("rating").isin(*values) | F.col("rating").isNull(), 1))
                .alias("count_other"))
    return ratings.groupBy("movie_id").agg(*aggs).orderBy("movie_id")


def movie_rating_median(ratings: DataFrame) -> DataFrame:
    """Lower median rating per movie: the smallest r with at least half the rows <= r.

    ``percentile_disc`` keeps one counter per distinct rating value, so even a
    movie holding a large share of all rows needs only a handful of counters,
    and it aggregates partially before the shuffle.
    """
    return (ratings.groupBy("movie_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rating)").alias("median_rating"),
        F.count(F.lit(1)).alias("total_ratings"))
        .orderBy("movie_id"))


def movie_rank_by_year(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies of each UTC calendar year, ties by movie id."""
    per_year = ratings.groupBy(epoch_year("rated_at").alias("year"), "movie_id").agg(
        F.count(F.lit(1)).alias("total_ratings"))
    ranked = top_k_per_group(per_year, ["year"],
                             [F.col("total_ratings").desc(), F.col("movie_id").asc()], k)
    return ranked.select("year", "rank", "movie_id", "total_ratings").orderBy("year", "rank")


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC year: ratings, mean, and the change of the mean from the
    previous year in which the movie was rated. The window runs over one row per
    (movie, year), so a movie holding many ratings is still a handful of rows."""
    yearly = mean_count_by(ratings.withColumn("year", epoch_year("rated_at")), ["movie_id", "year"])
    w = Window.partitionBy("movie_id").orderBy("year")
    return (yearly.withColumn("prev_year", F.lag("year").over(w))
            .withColumn("prev_avg_rating", F.lag("avg_rating").over(w))
            .withColumn("change", F.col("avg_rating") - F.col("prev_avg_rating"))
            .select("movie_id", "year", "total_ratings", "avg_rating", "prev_year", "prev_avg_rating", "change")
            .orderBy("movie_id", "year"))


def merged_film_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each movie id with the ratings of its whole film: of all ids that share a title with it,
    directly or through others. Each ratings row of a listed movie counts once."""
    films = materialize(smallest_reachable(movies, "movie_id", "title").withColumnRenamed("smallest", "film_id"),
                        new_run_dir(movies.sparkSession, "films"))
    rated = films.join(sum_count_by(ratings, "movie_id"), "movie_id", "left").groupBy("film_id").agg(
        F.count(F.lit(1)).alias("film_ids"), F.coalesce(F.sum("value_count"), F.lit(0)).alias("total_ratings"),
        (F.sum("value_sum") / F.sum("value_count")).alias("avg_rating"))
    return films.join(rated, "film_id").select("movie_id", "film_id", "film_ids", "total_ratings", "avg_rating")


# ---------------------------------------------------------------- per genre

def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and count per genre token; each rating counts once per token
    of every movies row of its movie."""
    per_movie = sum_count_by(ratings, "movie_id")
    fanned = join_dimension(per_movie, _genre_tokens(movies), "movie_id")
    return mean_from_sums(fanned, "genre").orderBy("genre")


def genre_year_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count and mean rating per genre token and UTC calendar year."""
    per_movie_year = sum_count_by(ratings.withColumn("year", epoch_year("rated_at")),
                                  ["movie_id", "year"])
    fanned = join_dimension(per_movie_year, _genre_tokens(movies), "movie_id")
    return (mean_from_sums(fanned, ["genre", "year"])
            .select("genre", "year", "total_ratings", "avg_rating").orderBy("genre", "year"))


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10,
                         min_ratings: int = 5) -> DataFrame:
    """The ``k`` best-rated movies of each genre among movies with at least
    ``min_ratings`` ratings; a movie belongs to a genre once however often the
    token appears."""
    stats = min_support(
        attach_labels(mean_count_by(ratings, "movie_id"), movie_titles(movies), "movie_id"),
        "total_ratings", min_ratings)
    membership = _genre_tokens(movies).distinct()
    ranked = top_k_per_group(join_dimension(stats, membership, "movie_id"), ["genre"],
                             [F.col("avg_rating").desc(), F.col("movie_id").asc()], k)
    return (ranked.select("genre", "rank", "movie_id", "title", "avg_rating", "total_ratings")
            .orderBy("genre", "rank"))


def _per_movie_user_attr(ratings: DataFrame, users: DataFrame, attr) -> DataFrame:
    """Partial sums per (movie, rater attribute) after pairing ratings with users."""
    paired = _rated_by_users(ratings, users).withColumn("attr", attr)
    return sum_count_by(paired, ["movie_id", "attr"])


def genre_rating_by_gender(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre, mean rating from 'M' and from 'F' raters (null for a side with
    none) and the count of all contributions."""
    partial = _per_movie_user_attr(ratings, users, F.col("gender"))
    fanned = join_dimension(partial, _genre_tokens(movies), "movie_id")
    cells = {f"{side}_avg": F.col("attr") == g for side, g in GENDERS.items()}
    return (pivot_mean_from_sums(fanned, "genre", cells, total_name="total_ratings")
            .select("genre", "male_avg", "female_avg",
                    F.col("total_ratings").cast("long").alias("total_ratings"))
            .orderBy("genre"))


def genre_rating_by_age_group(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre, mean rating in each rater age group; null for an empty group."""
    partial = _per_movie_user_attr(ratings, users, age_group("age"))
    fanned = join_dimension(partial, _genre_tokens(movies), "movie_id")
    cells = {c: F.col("attr") == lbl for c, lbl in zip(AGE_COLUMNS, AGE_LABELS)}
    return pivot_mean_from_sums(fanned, "genre", cells).select("genre", *AGE_COLUMNS).orderBy("genre")


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rater and genre token: contributions, their mean rating, the rater's mean
    over all of their ratings rows, and the difference (positive: likes the genre
    more than usual). Genre contributions follow the genre statistics."""
    per_user_movie = sum_count_by(ratings, ["user_id", "movie_id"])
    fanned = join_dimension(per_user_movie, _genre_tokens(movies), "movie_id")
    by_genre = mean_from_sums(fanned, ["user_id", "genre"])
    overall = mean_count_by(ratings, "user_id", mean_name="user_avg", count_name="_n").drop("_n")
    return (join_dimension(by_genre, overall, "user_id")
            .select("user_id", "genre", "total_ratings", "avg_rating", "user_avg",
                    (F.col("avg_rating") - F.col("user_avg")).alias("affinity")))


# ---------------------------------------------------------------- per occupation

def _per_user(ratings: DataFrame, keys=("user_id",)) -> DataFrame:
    return sum_count_by(ratings, list(keys))


def occupation_rating_stats(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Count and mean rating per occupation name; ids sharing a name merge.

    Ratings are summed per user before the joins, so the joins see one row per
    user rather than one per rating.
    """
    paired = join_chain(_per_user(ratings),
                        [(users.select("user_id", "occupation_id"), "user_id"),
                         (occupations.select("occupation_id", "occupation"), "occupation_id")])
    return (mean_from_sums(paired, "occupation")
            .select("occupation", "total_ratings", "avg_rating").orderBy("occupation"))


def occupation_genre_stats(ratings: DataFrame, users: DataFrame, occupations: DataFrame,
                           movies: DataFrame) -> DataFrame:
    """Count and mean rating per (occupation name, genre token)."""
    per_user_movie = _per_user(ratings, ("user_id", "movie_id"))
    with_occ = join_chain(per_user_movie,
                          [(users.select("user_id", "occupation_id"), "user_id"),
                           (occupations.select("occupation_id", "occupation"), "occupation_id")])
    per_movie_occ = with_occ.groupBy("movie_id", "occupation").agg(
        F.sum("value_sum").alias("value_sum"), F.sum("value_count").alias("value_count"))
    fanned = join_dimension(per_movie_occ, _genre_tokens(movies), "movie_id")
    return (mean_from_sums(fanned, ["occupation", "genre"])
            .select("occupation", "genre", "total_ratings", "avg_rating")
            .orderBy("occupation", "genre"))


# ---------------------------------------------------------------- over time and raters

def yearly_rating_stats(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Count and mean rating per calendar year (in ``tz``) in which ratings were given."""
    return (mean_count_by(ratings.withColumn("year", epoch_year("rated_at", tz)), "year")
            .select("year", "total_ratings", "avg_rating").orderBy("year"))


def monthly_rating_stats(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Count and mean rating per calendar (year, month)."""
    dated = ratings.withColumn("year", epoch_year("rated_at", tz)).withColumn(
        "month", epoch_month("rated_at", tz))
    return (mean_count_by(dated, ["year", "month"])
            .select("year", "month", "total_ratings", "avg_rating").orderBy("year", "month"))


def user_rating_profile(ratings: DataFrame) -> DataFrame:
    """Per rater: ratings, mean, distinct movies, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("movie_id").alias("distinct_movies"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
