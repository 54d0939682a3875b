"""Reference SQL for the text reports, in DuckDB's dialect.

``printf('%.2f', x)`` rounds the exact binary value half to even, as the
reports do.
"""

from marquee.plans.commerce_sql import ENTITY_TOTALS, REVIEW_SCORE_AVERAGE, REVIEW_SCORE_HISTOGRAM
from marquee.plans.ratings_sql import (GENRE_RATING_STATS, MOVIE_RATING_BY_AGE_GROUP, MOVIE_RATING_BY_GENDER,
                                       MOVIE_RATING_STATS, OCCUPATION_RATING_STATS, TOP_RATED_MOVIE,
                                       YEARLY_RATING_STATS)


def _v(c: str) -> str:
    return f"coalesce(printf('%.2f', {c}), 'NA')"


MOVIE_RATING_REPORT = f"""
SELECT row_number() OVER (ORDER BY movie_id)::BIGINT AS position,
       title || ' AverageRating: ' || printf('%.2f', avg_rating) || ' (TotalRatings: '
         || total_ratings || ')' AS line
FROM ({MOVIE_RATING_STATS})
"""

AGE_GROUP_REPORT = f"""
SELECT row_number() OVER (ORDER BY movie_id)::BIGINT AS position,
       title || ' - [0-18: ' || {_v('avg_0_18')} || ', 18-35: ' || {_v('avg_18_35')}
         || ', 35-50: ' || {_v('avg_35_50')} || ', 50+: ' || {_v('avg_50_plus')} || ']' AS line
FROM ({MOVIE_RATING_BY_AGE_GROUP})
"""

TOP_RATED_MOVIE_REPORT = f"""
SELECT 1::BIGINT AS position,
       title || ' is the highest rated movie with an average rating of ' || printf('%.2f', avg_rating)
         || ' among movies with at least 5 ratings.' AS line
FROM ({TOP_RATED_MOVIE})
"""

GENRE_RATING_REPORT = f"""
SELECT row_number() OVER (ORDER BY genre)::BIGINT AS position,
       genre || ' - AverageRating ' || printf('%.2f', avg_rating) || ' (TotalRatings '
         || total_ratings || ')' AS line
FROM ({GENRE_RATING_STATS})
"""

GENDER_RATING_REPORT = f"""
SELECT row_number() OVER (ORDER BY movie_id)::BIGINT AS position,
       title || ' - Male_Avg: ' || printf('%.2f', male_avg) || ', Female_Avg: ' || printf('%.2f', female_avg) AS line
FROM ({MOVIE_RATING_BY_GENDER})
"""

OCCUPATION_RATING_REPORT = f"""
SELECT row_number() OVER (ORDER BY occupation)::BIGINT AS position,
       occupation || ' - TotalRatings: ' || total_ratings || ', AverageRating: ' || printf('%.2f', avg_rating) AS line
FROM ({OCCUPATION_RATING_STATS})
"""

YEARLY_RATING_REPORT = f"""
SELECT row_number() OVER (ORDER BY year)::BIGINT AS position,
       year || ' - TotalRatings: ' || total_ratings || ', AverageRating: ' || printf('%.2f', avg_rating) AS line
FROM ({YEARLY_RATING_STATS})
"""

REVIEW_SUMMARY_REPORT = f"""
SELECT 1::BIGINT AS position, 'Overall Average Score: ' || {_v('overall_average_score')} AS line
FROM ({REVIEW_SCORE_AVERAGE})
UNION ALL
SELECT (score + 1)::BIGINT, 'Score ' || score || ': ' || review_count || ' reviews'
FROM ({REVIEW_SCORE_HISTOGRAM})
"""

ENTITY_TOTALS_REPORT = f"""
SELECT 1::BIGINT AS position, 'Total Orders: ' || total_orders AS line FROM ({ENTITY_TOTALS})
UNION ALL SELECT 2, 'Total Customers: ' || total_customers FROM ({ENTITY_TOTALS})
UNION ALL SELECT 3, 'Total Sellers: ' || total_sellers FROM ({ENTITY_TOTALS})
"""
