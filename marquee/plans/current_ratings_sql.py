"""Reference SQL for the current ratings of all drops, over views named after the tables."""

from marquee.sources.raw_text_sql import LOAD_RATING_LINES

RATINGS_DROP_MERGE = f"""
WITH lines AS (
  SELECT *, CASE WHEN contains(path, '/') THEN regexp_replace(path, '/[^/]*$', '') ELSE '' END AS drop_name
  FROM ({LOAD_RATING_LINES})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC, drop_name) AS place,
         min(drop_name) OVER (PARTITION BY user_id, movie_id) AS first_drop
  FROM lines)
SELECT user_id, movie_id, rating, rated_at, drop_name AS set_by_drop, first_drop FROM ranked WHERE place = 1
"""
