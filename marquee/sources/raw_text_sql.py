r"""Reference SQL for parsing the raw lines of a ratings drop, in DuckDB's dialect.

A line loses one leading U+FEFF and one trailing carriage return, splits on
every comma, and its numeric fields must match the patterns below in full
(blanks around a number allowed) and fit their type.
"""

_FIELDS = r"""string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ',')"""
_INT = r"'[ \t]*-?[0-9]+[ \t]*'"
_DEC = r"'[ \t]*-?[0-9]+(\.[0-9]*)?[ \t]*'"


def _num(i: int, pattern: str, type_name: str) -> str:
    return (f"CASE WHEN regexp_full_match(f[{i}], {pattern}) "
            f"THEN TRY_CAST(trim(f[{i}], ' \t') AS {type_name}) END")


_RATINGS = f"""
SELECT path, line_no, line, {_num(1, _INT, 'BIGINT')} AS user_id, {_num(2, _INT, 'BIGINT')} AS movie_id,
       {_num(3, _DEC, 'DOUBLE')} AS rating, {_num(4, _INT, 'BIGINT')} AS rated_at,
       CASE WHEN ends_with(path, '/ratings_1.txt') THEN 1 ELSE 2 END AS shard
FROM (SELECT *, {_FIELDS} AS f FROM raw_lines
      WHERE ends_with(path, '/ratings_1.txt') OR ends_with(path, '/ratings_2.txt'))
"""

_MOVIES = f"""
SELECT path, line_no, line, {_num(1, _INT, 'BIGINT')} AS movie_id, f[2] AS title, f[3] AS genres
FROM (SELECT *, {_FIELDS} AS f FROM raw_lines WHERE ends_with(path, '/movies.txt'))
"""

_USERS = f"""
SELECT path, line_no, line, {_num(1, _INT, 'BIGINT')} AS user_id, f[2] AS gender,
       {_num(3, _INT, 'INTEGER')} AS age, {_num(4, _INT, 'BIGINT')} AS occupation_id, f[5] AS zip_code
FROM (SELECT *, {_FIELDS} AS f FROM raw_lines WHERE ends_with(path, '/users.txt'))
"""

_OCCUPATIONS = f"""
SELECT path, line_no, line, {_num(1, _INT, 'BIGINT')} AS occupation_id, f[2] AS occupation
FROM (SELECT *, {_FIELDS} AS f FROM raw_lines WHERE ends_with(path, '/occupation.txt'))
"""

_RATINGS_OK = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL"
_MOVIES_OK = "movie_id IS NOT NULL AND title IS NOT NULL"
_USERS_OK = "user_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL AND occupation_id IS NOT NULL"
_OCCUPATIONS_OK = "occupation_id IS NOT NULL AND occupation IS NOT NULL"

LOAD_RATING_LINES = f"""
SELECT path, line_no, user_id, movie_id, rating, rated_at, shard FROM ({_RATINGS}) WHERE {_RATINGS_OK}
"""

LOAD_MOVIE_LINES = f"""
SELECT path, line_no, movie_id, title, genres FROM ({_MOVIES}) WHERE {_MOVIES_OK}
"""

LOAD_USER_LINES = f"""
SELECT path, line_no, user_id, gender, age, occupation_id, zip_code FROM ({_USERS}) WHERE {_USERS_OK}
"""

LOAD_OCCUPATION_LINES = f"""
SELECT path, line_no, occupation_id, occupation FROM ({_OCCUPATIONS}) WHERE {_OCCUPATIONS_OK}
"""

RAW_LINE_REJECTS = f"""
SELECT path, line_no, line FROM ({_RATINGS}) WHERE NOT ({_RATINGS_OK})
UNION ALL SELECT path, line_no, line FROM ({_MOVIES}) WHERE NOT ({_MOVIES_OK})
UNION ALL SELECT path, line_no, line FROM ({_USERS}) WHERE NOT ({_USERS_OK})
UNION ALL SELECT path, line_no, line FROM ({_OCCUPATIONS}) WHERE NOT ({_OCCUPATIONS_OK})
UNION ALL SELECT path, line_no, line FROM raw_lines
  WHERE NOT (ends_with(path, '/ratings_1.txt') OR ends_with(path, '/ratings_2.txt')
             OR ends_with(path, '/movies.txt') OR ends_with(path, '/users.txt')
             OR ends_with(path, '/occupation.txt'))
"""

RATING_DROP_RECONCILIATION = f"""
WITH p AS (SELECT *, ({_RATINGS_OK}) AS ok FROM ({_RATINGS}))
SELECT path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE ok)::BIGINT AS parsed_rows,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS rejected_lines,
       (count(*) FILTER (WHERE ok) - (SELECT count(*) FROM (
          SELECT DISTINCT user_id, movie_id, rating, rated_at FROM p p2 WHERE p2.ok AND p2.path = p.path)))::BIGINT
         AS repeated_rows
FROM p GROUP BY path
"""
