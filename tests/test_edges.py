"""Edge cases on small made-up tables."""

from __future__ import annotations

from marquee.plans import commerce, ratings

RATINGS = "user_id long, movie_id long, rating double, rated_at long, shard int"
MOVIES = "movie_id long, title string, genres string"
USERS = "user_id long, gender string, age int, occupation_id long, zip_code string"
REVIEWS = "review_id string, order_id string, review_score string"


def test_no_movie_with_enough_ratings_gives_no_top_movie(spark):
    r = spark.createDataFrame([(1, 1, 5.0, 0, 1), (2, 1, 4.0, 0, 2)], RATINGS)
    m = spark.createDataFrame([(1, "Only", "Drama")], MOVIES)
    assert ratings.top_rated_movie(r, m).count() == 0


def test_movie_rated_only_by_other_genders_shows_zero_for_both(spark):
    r = spark.createDataFrame([(1, 1, 5.0, 0, 1), (2, 1, 3.0, 0, 1)], RATINGS)
    m = spark.createDataFrame([(1, "Quiet", "Drama")], MOVIES)
    u = spark.createDataFrame([(1, "X", 30, 1, None), (2, "m", 40, 1, None)], USERS)
    assert [tuple(x) for x in ratings.movie_rating_by_gender(r, u, m).collect()] == [(1, "Quiet", 0.0, 0.0)]


def test_movie_listed_twice_counts_once_per_movie_and_twice_per_genre(spark):
    r = spark.createDataFrame([(1, 1, 4.0, 0, 1), (2, 1, 2.0, 0, 1)], RATINGS)
    m = spark.createDataFrame([(1, "A", "Drama"), (1, "B", "Drama|Comedy")], MOVIES)
    assert [tuple(x) for x in ratings.movie_rating_stats(r, m).collect()] == [(1, "B", 3.0, 2)]
    genres = {x.genre: x.total_ratings for x in ratings.genre_rating_stats(r, m).collect()}
    assert genres == {"Drama": 4, "Comedy": 2}


def test_no_valid_review_gives_null_mean_and_five_zeros(spark):
    rv = spark.createDataFrame([("r1", "o1", "great"), ("r2", "o1", None), ("r3", "o2", "6")], REVIEWS)
    assert commerce.review_score_average(rv).first()[0] is None
    assert [tuple(x) for x in commerce.review_score_histogram(rv).collect()] == [
        (1, 0), (2, 0), (3, 0), (4, 0), (5, 0)]


def test_empty_inputs_give_empty_results(spark):
    r = spark.createDataFrame([], RATINGS)
    m = spark.createDataFrame([], MOVIES)
    assert ratings.movie_rating_stats(r, m).count() == 0
    assert ratings.yearly_rating_stats(r).count() == 0
    assert ratings.movie_rank_by_year(r).count() == 0
