"""Reference SQL for movie similarity, in DuckDB's dialect (a plain self-join, fine
for test-sized tables)."""

SIMILAR_MOVIES = """
WITH l AS (
  SELECT user_id, movie_id, rating AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM ratings) WHERE rn = 1),
p AS (
  SELECT a.movie_id AS ma, b.movie_id AS mb, sum(a.r * b.r) AS dot, sum(a.r * a.r) AS sa,
         sum(b.r * b.r) AS sb, count(*) AS n
  FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2 HAVING count(*) >= 20),
s AS (SELECT ma, mb, CASE WHEN sa * sb > 0 THEN dot / sqrt(sa * sb) END AS sim, n FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY ma ORDER BY sim DESC NULLS LAST, mb) AS rk FROM s)
SELECT ma AS movie_id, rk::INTEGER AS rank, mb AS similar_movie_id, sim AS similarity,
       n::BIGINT AS common_raters
FROM r WHERE rk <= 10
"""
