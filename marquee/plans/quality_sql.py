"""Reference SQL for the load checks and cleaned views of the ratings, in DuckDB's dialect."""

RATING_DUPLICATES = """
SELECT user_id, movie_id, rating, rated_at, count(*)::BIGINT AS occurrences,
       bool_or(shard = 1) AND bool_or(shard = 2) AS in_both_shards
FROM ratings GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

DISTINCT_RATINGS = """
SELECT user_id, movie_id, rating, rated_at, min(shard) AS shard FROM ratings GROUP BY 1, 2, 3, 4
"""

ORPHAN_RATINGS = """
SELECT r.*,
  NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id) AS missing_movie,
  NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id) AS missing_user
FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
   OR NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
"""

UNRATED_MOVIES = """
SELECT movie_id, max(title) AS title FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id) GROUP BY movie_id
"""

INVALID_RATINGS = """
SELECT * FROM ratings WHERE rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""

LATEST_RATING_PER_PAIR = """
SELECT user_id, movie_id, rating, rated_at, times_rated FROM (
  SELECT user_id, movie_id, rating, rated_at,
         count(*) OVER (PARTITION BY user_id, movie_id)::BIGINT AS times_rated,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
  FROM ratings) WHERE rn = 1
"""

USER_RATING_SESSIONS = """
WITH o AS (
  SELECT user_id, movie_id, rated_at,
         CASE WHEN rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) <= 1800
              THEN 0 ELSE 1 END AS opens
  FROM ratings),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY rated_at, opens DESC
                                 ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*)::BIGINT AS ratings, count(DISTINCT movie_id)::BIGINT AS distinct_movies
FROM s GROUP BY user_id, session
"""

SHARED_TITLES = """
SELECT title, count(DISTINCT movie_id)::BIGINT AS movie_count, min(movie_id) AS smallest_movie_id
FROM movies GROUP BY title HAVING count(DISTINCT movie_id) >= 2
"""

RATING_TABLE_PROFILE = """
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT user_id)::BIGINT AS distinct_users,
       count(DISTINCT movie_id)::BIGINT AS distinct_movies,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at
                                          FROM ratings)))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))::BIGINT
         AS invalid_ratings,
       min(rated_at) AS min_rated_at, max(rated_at) AS max_rated_at,
       count(*) FILTER (WHERE shard = 1)::BIGINT AS shard_1_rows,
       count(*) FILTER (WHERE shard = 2)::BIGINT AS shard_2_rows
FROM ratings
"""

RATING_FACT_TABLE = """
WITH m AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY title DESC, genres DESC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1),
u AS (
  SELECT user_id, gender, age, occupation_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY age DESC NULLS LAST,
           gender DESC NULLS LAST, occupation_id DESC NULLS LAST, zip_code DESC NULLS LAST) AS rn
    FROM users) WHERE rn = 1),
o AS (SELECT occupation_id, max(occupation) AS occupation FROM occupations GROUP BY 1)
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.shard,
       CAST(year(to_timestamp(r.rated_at) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       u.gender, u.age, u.occupation_id, o.occupation, m.title, m.genres
FROM ratings r LEFT JOIN u ON u.user_id = r.user_id
LEFT JOIN o ON o.occupation_id = u.occupation_id
LEFT JOIN m ON m.movie_id = r.movie_id
"""

MOVIE_AVERAGE_BEFORE_RATING = """
SELECT user_id, movie_id, rating, rated_at, shard, count(*) OVER earlier AS earlier_ratings, avg(rating) OVER earlier AS earlier_avg
FROM ratings
WINDOW earlier AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
