"""Reference SQL for the rating analyses, in DuckDB's dialect.

Each constant states, over views named after the tables, what the analysis of
the same name returns. The tests run both and compare the results.
"""

# Epoch seconds to the UTC calendar year / month.
_YEAR = "CAST(year(to_timestamp(rated_at) AT TIME ZONE 'UTC') AS INTEGER)"
_MONTH = "CAST(month(to_timestamp(rated_at) AT TIME ZONE 'UTC') AS INTEGER)"

_TITLES = "(SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id)"
_TOKENS = "(SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)"
_AGE_GROUP = ("CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35' "
              "WHEN age <= 50 THEN '35-50' WHEN age > 50 THEN '50+' END")

MOVIE_RATING_STATS = f"""
SELECT s.movie_id, t.title, s.avg_rating, s.total_ratings
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*)::BIGINT AS total_ratings
      FROM ratings GROUP BY movie_id) s
JOIN {_TITLES} t USING (movie_id)
ORDER BY movie_id
"""

TOP_RATED_MOVIE = f"""
SELECT * FROM ({MOVIE_RATING_STATS}) WHERE total_ratings >= 5
ORDER BY avg_rating DESC, movie_id ASC LIMIT 1
"""

GENRE_RATING_STATS = f"""
SELECT g.genre, avg(r.rating) AS avg_rating, count(*)::BIGINT AS total_ratings
FROM ratings r JOIN {_TOKENS} g USING (movie_id)
GROUP BY g.genre ORDER BY g.genre
"""

MOVIE_RATING_BY_GENDER = f"""
SELECT s.movie_id, t.title, s.male_avg, s.female_avg
FROM (SELECT r.movie_id,
             coalesce(avg(r.rating) FILTER (WHERE u.gender = 'M'), 0.0) AS male_avg,
             coalesce(avg(r.rating) FILTER (WHERE u.gender = 'F'), 0.0) AS female_avg
      FROM ratings r JOIN users u USING (user_id) GROUP BY r.movie_id) s
JOIN {_TITLES} t USING (movie_id)
ORDER BY movie_id
"""

MOVIE_RATING_BY_AGE_GROUP = f"""
SELECT s.movie_id, t.title, s.avg_0_18, s.avg_18_35, s.avg_35_50, s.avg_50_plus
FROM (SELECT r.movie_id,
             avg(r.rating) FILTER (WHERE u.age <= 18) AS avg_0_18,
             avg(r.rating) FILTER (WHERE u.age > 18 AND u.age <= 35) AS avg_18_35,
             avg(r.rating) FILTER (WHERE u.age > 35 AND u.age <= 50) AS avg_35_50,
             avg(r.rating) FILTER (WHERE u.age > 50) AS avg_50_plus
      FROM ratings r JOIN users u USING (user_id) GROUP BY r.movie_id) s
JOIN {_TITLES} t USING (movie_id)
ORDER BY movie_id
"""

MOVIE_RATING_BY_GENDER_AND_AGE = f"""
SELECT s.movie_id, t.title, m_0_18, m_18_35, m_35_50, m_50_plus,
       f_0_18, f_18_35, f_35_50, f_50_plus FROM (
  SELECT r.movie_id,
    avg(r.rating) FILTER (WHERE u.gender = 'M' AND u.age <= 18) AS m_0_18,
    avg(r.rating) FILTER (WHERE u.gender = 'M' AND u.age > 18 AND u.age <= 35) AS m_18_35,
    avg(r.rating) FILTER (WHERE u.gender = 'M' AND u.age > 35 AND u.age <= 50) AS m_35_50,
    avg(r.rating) FILTER (WHERE u.gender = 'M' AND u.age > 50) AS m_50_plus,
    avg(r.rating) FILTER (WHERE u.gender = 'F' AND u.age <= 18) AS f_0_18,
    avg(r.rating) FILTER (WHERE u.gender = 'F' AND u.age > 18 AND u.age <= 35) AS f_18_35,
    avg(r.rating) FILTER (WHERE u.gender = 'F' AND u.age > 35 AND u.age <= 50) AS f_35_50,
    avg(r.rating) FILTER (WHERE u.gender = 'F' AND u.age > 50) AS f_50_plus
  FROM ratings r JOIN users u USING (user_id) GROUP BY r.movie_id) s
JOIN {_TITLES} t USING (movie_id)
"""

OCCUPATION_RATING_STATS = """
SELECT o.occupation, count(*)::BIGINT AS total_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN users u USING (user_id) JOIN occupations o USING (occupation_id)
GROUP BY o.occupation ORDER BY o.occupation
"""

OCCUPATION_GENRE_STATS = f"""
SELECT o.occupation, g.genre, count(*)::BIGINT AS total_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN users u USING (user_id) JOIN occupations o USING (occupation_id)
JOIN {_TOKENS} g ON g.movie_id = r.movie_id
GROUP BY o.occupation, g.genre
"""

YEARLY_RATING_STATS = f"""
SELECT {_YEAR} AS year, count(*)::BIGINT AS total_ratings, avg(rating) AS avg_rating
FROM ratings GROUP BY 1 ORDER BY 1
"""

MONTHLY_RATING_STATS = f"""
SELECT {_YEAR} AS year, {_MONTH} AS month, count(*)::BIGINT AS total_ratings,
       avg(rating) AS avg_rating
FROM ratings GROUP BY 1, 2 ORDER BY 1, 2
"""

GENRE_YEAR_STATS = f"""
SELECT g.genre, {_YEAR} AS year, count(*)::BIGINT AS total_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN {_TOKENS} g USING (movie_id)
GROUP BY 1, 2
"""

TOP_MOVIES_PER_GENRE = f"""
WITH stats AS (
  SELECT s.movie_id, t.title, s.avg_rating, s.total_ratings
  FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*)::BIGINT AS total_ratings
        FROM ratings GROUP BY movie_id) s JOIN {_TITLES} t USING (movie_id)
  WHERE s.total_ratings >= 5),
member AS (SELECT DISTINCT movie_id, genre FROM {_TOKENS}),
ranked AS (
  SELECT m.genre, s.*, row_number() OVER (PARTITION BY m.genre
           ORDER BY s.avg_rating DESC, s.movie_id ASC) AS rank
  FROM stats s JOIN member m USING (movie_id))
SELECT genre, rank::INTEGER AS rank, movie_id, title, avg_rating, total_ratings
FROM ranked WHERE rank <= 10
"""

GENRE_RATING_BY_GENDER = f"""
SELECT g.genre,
       avg(r.rating) FILTER (WHERE u.gender = 'M') AS male_avg,
       avg(r.rating) FILTER (WHERE u.gender = 'F') AS female_avg,
       count(*)::BIGINT AS total_ratings
FROM ratings r JOIN users u USING (user_id) JOIN {_TOKENS} g ON g.movie_id = r.movie_id
GROUP BY g.genre
"""

GENRE_RATING_BY_AGE_GROUP = f"""
SELECT g.genre,
       avg(r.rating) FILTER (WHERE u.age <= 18) AS avg_0_18,
       avg(r.rating) FILTER (WHERE u.age > 18 AND u.age <= 35) AS avg_18_35,
       avg(r.rating) FILTER (WHERE u.age > 35 AND u.age <= 50) AS avg_35_50,
       avg(r.rating) FILTER (WHERE u.age > 50) AS avg_50_plus
FROM ratings r JOIN users u USING (user_id) JOIN {_TOKENS} g ON g.movie_id = r.movie_id
GROUP BY g.genre
"""

MOVIE_RATING_HISTOGRAM = """
SELECT movie_id,
  count(*) FILTER (WHERE rating = 0.5) AS count_0_5, count(*) FILTER (WHERE rating = 1.0) AS count_1_0,
  count(*) FILTER (WHERE rating = 1.5) AS count_1_5, count(*) FILTER (WHERE rating = 2.0) AS count_2_0,
  count(*) FILTER (WHERE rating = 2.5) AS count_2_5, count(*) FILTER (WHERE rating = 3.0) AS count_3_0,
  count(*) FILTER (WHERE rating = 3.5) AS count_3_5, count(*) FILTER (WHERE rating = 4.0) AS count_4_0,
  count(*) FILTER (WHERE rating = 4.5) AS count_4_5, count(*) FILTER (WHERE rating = 5.0) AS count_5_0,
  count(*) FILTER (WHERE rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS count_other
FROM ratings GROUP BY movie_id
"""

MOVIE_RATING_MEDIAN = """
SELECT movie_id, quantile_disc(rating, 0.5) AS median_rating, count(*)::BIGINT AS total_ratings
FROM ratings GROUP BY movie_id
"""

MOVIE_RANK_BY_YEAR = f"""
SELECT year, rank::INTEGER AS rank, movie_id, total_ratings FROM (
  SELECT year, movie_id, total_ratings,
         row_number() OVER (PARTITION BY year ORDER BY total_ratings DESC, movie_id) AS rank
  FROM (SELECT {_YEAR} AS year, movie_id, count(*)::BIGINT AS total_ratings
        FROM ratings GROUP BY 1, 2))
WHERE rank <= 10
"""

USER_RATING_PROFILE = """
SELECT user_id, count(*)::BIGINT AS total_ratings, avg(rating) AS avg_rating,
       count(DISTINCT movie_id)::BIGINT AS distinct_movies,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""

MOVIE_DIMENSION = """
SELECT movie_id, t.title, (SELECT max(genres) FROM movies m2
                           WHERE m2.movie_id = t.movie_id AND m2.title = t.title) AS genres,
       t.listings
FROM (SELECT movie_id, max(title) AS title, count(*)::BIGINT AS listings
      FROM movies GROUP BY movie_id) t
"""

MOVIE_GENRE_BRIDGE = """
SELECT movie_id, CAST(unnest(range(1, len(tokens) + 1)) AS INTEGER) AS position,
       unnest(tokens) AS genre
FROM (SELECT movie_id, string_split(genres, '|') AS tokens FROM movies WHERE genres IS NOT NULL)
"""

USER_DIMENSION = """
SELECT user_id, gender, age, occupation_id, zip_code, listings FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id)::BIGINT AS listings,
         row_number() OVER (PARTITION BY user_id ORDER BY age DESC NULLS LAST,
           gender DESC NULLS LAST, occupation_id DESC NULLS LAST, zip_code DESC NULLS LAST) AS rn
  FROM users) WHERE rn = 1
"""

USER_AGE_GROUPS = f"""
SELECT user_id, gender, age, occupation_id, {_AGE_GROUP} AS age_group FROM users
"""

USER_GENRE_AFFINITY = f"""
WITH g AS (
  SELECT r.user_id, g.genre, count(*)::BIGINT AS total_ratings, avg(r.rating) AS avg_rating
  FROM ratings r JOIN {_TOKENS} g USING (movie_id) GROUP BY 1, 2),
u AS (SELECT user_id, avg(rating) AS user_avg FROM ratings GROUP BY 1)
SELECT g.*, u.user_avg, g.avg_rating - u.user_avg AS affinity FROM g JOIN u USING (user_id)
"""

MOVIE_RATING_TREND = f"""
WITH y AS (SELECT movie_id, {_YEAR} AS year, count(*)::BIGINT AS total_ratings, avg(rating) AS avg_rating
           FROM ratings GROUP BY 1, 2)
SELECT movie_id, year, total_ratings, avg_rating,
       lag(year) OVER (PARTITION BY movie_id ORDER BY year) AS prev_year,
       lag(avg_rating) OVER (PARTITION BY movie_id ORDER BY year) AS prev_avg_rating,
       avg_rating - lag(avg_rating) OVER (PARTITION BY movie_id ORDER BY year) AS change
FROM y
"""

MERGED_FILM_STATS = """
WITH RECURSIVE linked AS (SELECT DISTINCT a.movie_id, b.movie_id AS other FROM movies a JOIN movies b USING (title)),
reach(movie_id, other) AS (SELECT * FROM linked UNION SELECT r.movie_id, l.other FROM reach r JOIN linked l ON l.movie_id = r.other),
films AS (SELECT movie_id, min(other) AS film_id, count(*) AS film_ids FROM reach GROUP BY movie_id),
rated AS (SELECT film_id, count(*) AS n, avg(rating) AS mean FROM ratings JOIN films USING (movie_id) GROUP BY film_id)
SELECT movie_id, film_id, film_ids, coalesce(n, 0) AS total_ratings, mean AS avg_rating FROM films LEFT JOIN rated USING (film_id)
"""
