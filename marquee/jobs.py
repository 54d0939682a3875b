"""Jobs: each analysis bound to a folder of tables, as ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds one ``<table>.parquet`` per table. A job reads the tables it
needs, lazily, and returns the analysis as an unevaluated DataFrame; the caller
chooses the action (show, write, collect a small result).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import approx as a
from marquee.plans import commerce as c
from marquee.plans import customers as cus
from marquee.plans import drops
from marquee.plans import models as m
from marquee.plans import quality as q
from marquee.plans import ratings as r
from marquee.plans import reports as rep
from marquee.plans import similarity as sim
from marquee.plans.current_ratings import drop_name, merge_all_drops
from marquee.plans.forecast import category_revenue_forecast as forecast
from marquee.plans.segments import genre_profiles, segments
from marquee.sources import raw_text as raw
from marquee.sources.storage import materialize, new_run_dir
from marquee.sources.tables import Tables


# ---------------------------------------------------------------- ratings

def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.movie_rating_stats(t.ratings, t.movies)


def top_rated_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.top_rated_movie(t.ratings, t.movies)


def merged_film_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.merged_film_stats(t.ratings, t.movies)


def genre_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.genre_rating_stats(t.ratings, t.movies)


def movie_rating_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.movie_rating_by_gender(t.ratings, t.users, t.movies)


def movie_rating_by_age_group(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.movie_rating_by_age_group(t.ratings, t.users, t.movies)


def movie_rating_by_gender_and_age(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.movie_rating_by_gender_and_age(t.ratings, t.users, t.movies)


def occupation_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.occupation_rating_stats(t.ratings, t.users, t.occupations)


def occupation_genre_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.occupation_genre_stats(t.ratings, t.users, t.occupations, t.movies)


def yearly_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.yearly_rating_stats(Tables(spark, base_dir).ratings)


def monthly_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.monthly_rating_stats(Tables(spark, base_dir).ratings)


def genre_year_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.genre_year_stats(t.ratings, t.movies)


def top_movies_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.top_movies_per_genre(t.ratings, t.movies)


def genre_rating_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.genre_rating_by_gender(t.ratings, t.users, t.movies)


def genre_rating_by_age_group(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.genre_rating_by_age_group(t.ratings, t.users, t.movies)


def movie_rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.movie_rating_histogram(Tables(spark, base_dir).ratings)


def movie_rating_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.movie_rating_median(Tables(spark, base_dir).ratings)


def movie_rank_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.movie_rank_by_year(Tables(spark, base_dir).ratings)


def user_rating_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.user_rating_profile(Tables(spark, base_dir).ratings)


def movie_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.movie_dimension(Tables(spark, base_dir).movies)


def movie_genre_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.movie_genre_bridge(Tables(spark, base_dir).movies)


def user_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.user_dimension(Tables(spark, base_dir).users)


def user_age_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.user_age_groups(Tables(spark, base_dir).users)


# ---------------------------------------------------------------- commerce

def entity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.entity_totals(t.purchases, t.buyers, t.order_lines)


def orders_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.orders_by_country(t.purchases, t.buyers)


def top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.top_countries(t.purchases, t.buyers)


def orders_by_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.orders_by_year_month(Tables(spark, base_dir).purchases)


def order_status_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.order_status_by_year(Tables(spark, base_dir).purchases)


def items_per_order_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.items_per_order_histogram(Tables(spark, base_dir).order_lines)


def daily_orders_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.daily_orders_moving_average(Tables(spark, base_dir).purchases)


def duplicate_order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.duplicate_order_rows(Tables(spark, base_dir).purchases)


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.orders_without_lines(t.purchases, t.order_lines)


def orphan_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.orphan_order_lines(t.order_lines, t.purchases, t.products)


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.order_totals(Tables(spark, base_dir).order_lines)


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.category_revenue(t.order_lines, t.purchases, t.products)


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.top_categories(t.order_lines, t.purchases, t.products)


def category_revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.category_revenue_by_month(t.order_lines, t.purchases, t.products)


def freight_share_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.freight_share_by_category(t.order_lines, t.products)


def seller_revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.seller_revenue_by_year(t.order_lines, t.purchases)


def seller_rank_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.seller_rank_by_year(t.order_lines, t.purchases)


def revenue_by_country_year(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.revenue_by_country_year(t.order_lines, t.purchases, t.buyers)


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.revenue_rollup(t.order_lines, t.purchases, t.buyers)


def monthly_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.monthly_revenue_trend(t.order_lines, t.purchases)


def top_categories_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.top_categories_per_country(t.order_lines, t.purchases, t.buyers, t.products)


def subscriber_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.subscriber_spend(t.buyers, t.purchases, t.order_lines)


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.repeat_purchase_rate(t.purchases, t.buyers)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.cohort_retention(t.purchases, t.buyers)


def clean_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.clean_reviews(Tables(spark, base_dir).reviews)


def review_score_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.review_score_average(Tables(spark, base_dir).reviews)


def review_score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.review_score_histogram(Tables(spark, base_dir).reviews)


def review_score_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.review_score_by_category(t.reviews, t.order_lines, t.products)


def category_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.category_pair_counts(t.order_lines, t.products)


def frequent_category_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.frequent_category_sets(t.order_lines, t.products)


def purchases_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.purchases_table_profile(t.purchases, t.buyers)


# ---------------------------------------------------------------- load checks and cleaned ratings

def rating_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.rating_duplicates(Tables(spark, base_dir).ratings)


def distinct_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.distinct_ratings(Tables(spark, base_dir).ratings)


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return q.orphan_ratings(t.ratings, t.movies, t.users)


def unrated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return q.unrated_movies(t.movies, t.ratings)


def invalid_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.invalid_ratings(Tables(spark, base_dir).ratings)


def latest_rating_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.latest_rating_per_pair(Tables(spark, base_dir).ratings)


def user_rating_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.user_rating_sessions(Tables(spark, base_dir).ratings)


def shared_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.shared_titles(Tables(spark, base_dir).movies)


def rating_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.rating_table_profile(Tables(spark, base_dir).ratings)


def rating_fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return q.rating_fact_table(t.ratings, t.users, t.occupations, t.movies)


# ---------------------------------------------------------------- raw text of a ratings drop

def load_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.load_rating_lines(Tables(spark, base_dir).raw_lines)


def load_movie_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.load_movie_lines(Tables(spark, base_dir).raw_lines)


def load_user_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.load_user_lines(Tables(spark, base_dir).raw_lines)


def load_occupation_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.load_occupation_lines(Tables(spark, base_dir).raw_lines)


def raw_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.raw_line_rejects(Tables(spark, base_dir).raw_lines)


# ---------------------------------------------------------------- text reports

def movie_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.movie_rating_report(r.movie_rating_stats(t.ratings, t.movies))


def age_group_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.age_group_report(r.movie_rating_by_age_group(t.ratings, t.users, t.movies))


def top_rated_movie_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.top_rated_movie_report(top_rated_movie(spark, base_dir))


def genre_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.genre_rating_report(genre_rating_stats(spark, base_dir))


def gender_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.gender_rating_report(movie_rating_by_gender(spark, base_dir))


def occupation_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.occupation_rating_report(occupation_rating_stats(spark, base_dir))


def yearly_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.yearly_rating_report(yearly_rating_stats(spark, base_dir))


def review_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    reviews = Tables(spark, base_dir).reviews
    return rep.review_summary_report(c.review_score_average(reviews), c.review_score_histogram(reviews))


def entity_totals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.entity_totals_report(c.entity_totals(t.purchases, t.buyers, t.order_lines))


# ---------------------------------------------------------------- approximate answers

def approx_distinct_raters_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    return a.approx_distinct_raters_per_movie(Tables(spark, base_dir).ratings)


def approx_movie_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return a.approx_movie_rating_quantiles(Tables(spark, base_dir).ratings)


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return a.approx_distinct_customers_by_month(t.purchases, t.buyers)


def approx_top_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return a.approx_top_movies(Tables(spark, base_dir).ratings)


# ---------------------------------------------------------------- models

def rating_prediction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the bias model on ratings before 2024, save it, and score 2024's ratings
    with the saved copy."""
    run = new_run_dir(spark, "rating-model")
    ratings = Tables(spark, base_dir).ratings
    latest = materialize(q.latest_rating_per_pair(ratings), f"{run}/latest")
    train, test = m.train_test_split(ratings, latest)
    m.BiasModel.fit(train).save(f"{run}/model")
    return m.score_later_year(m.BiasModel.load(spark, f"{run}/model"), test)


def movie_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the bias model on every user's current ratings, save it, and list the ten
    unrated movies that suit each user's taste best."""
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "recommendation-model")
    latest = materialize(q.latest_rating_per_pair(t.ratings), f"{run}/latest")
    m.BiasModel.fit(latest).save(f"{run}/model")
    model = m.BiasModel.load(spark, f"{run}/model")
    deviations = materialize(model.deviations(latest), f"{run}/deviations")
    return m.recommend_personal(model, deviations, t.movies, sim.most_alike(deviations, "deviation"))


def similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return sim.similar_movies(Tables(spark, base_dir).ratings)


# ---------------------------------------------------------------- further analyses

def seller_review_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.seller_review_scores(t.reviews, t.order_lines)


def user_genre_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return r.user_genre_affinity(t.ratings, t.movies)


def rating_drop_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.rating_drop_reconciliation(Tables(spark, base_dir).raw_lines)


def movie_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.movie_rating_trend(Tables(spark, base_dir).ratings)


def category_revenue_share_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.category_revenue_share_by_country(t.order_lines, t.purchases, t.buyers, t.products)


def seller_delivery_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.seller_delivery_mix(t.order_lines, t.purchases)


def review_response_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.review_response_by_status(t.reviews, t.purchases)


def category_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.category_seasonality(t.order_lines, t.purchases, t.products)


def sales_fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return c.sales_fact_table(t.order_lines, t.purchases, t.buyers, t.products)


def movie_average_before_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.movie_average_before_rating(Tables(spark, base_dir).ratings)


# ---------------------------------------------------------------- customers, forecasts and segments

def customer_value_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return cus.customer_value_scores(subscriber_spend(spark, base_dir))


def category_purchase_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cus.category_purchase_sequences(t.buyers, t.purchases, t.order_lines, t.products)


def buyer_country_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    return cus.buyer_country_cleanup(Tables(spark, base_dir).buyers)


def category_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue from September 2024 to August 2025, forecast from the months before."""
    return forecast(materialize(category_revenue_by_month(spark, base_dir), new_run_dir(spark, "monthly-revenue")))


def rater_taste_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return segments(materialize(genre_profiles(t.ratings, t.movies), new_run_dir(spark, "profiles")))


# ---------------------------------------------------------------- tables kept up to date

def ratings_drop_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in every drop of the raw lines one after another, in a new table of current ratings."""
    return merge_all_drops(spark, Tables(spark, base_dir).raw_lines, new_run_dir(spark, "current-ratings")).ratings.read()


def drop_list_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the next drop changes in the movie and user lists, recorded under its name in a new history."""
    t = Tables(spark, base_dir)
    changes = drops.list_changes(t.raw_lines, t.later_lines)
    history = drops.change_history(spark, new_run_dir(spark, "list-changes"))
    history.merge(changes.withColumn("drop_name", F.lit(t.later_lines.agg(F.max(drop_name())).first()[0])))
    return history.read().select(*changes.columns)


def next_drop_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load a drop, take in the next one, and write all text reports over both."""
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "drops")
    loaded = drops.LoadedDrops(spark, f"{run}/tables")
    for number, lines in enumerate((t.raw_lines, t.later_lines)):
        loaded.merge_drop(lines, number)
    shop = {name: getattr(t, name) for name in ("purchases", "buyers", "order_lines", "reviews")}
    tables = {name: materialize(df, f"{run}/current/{name}") for name, df in loaded.read().items()}
    return drops.write_reports(drops.all_reports(tables | shop), f"{run}/reports")
