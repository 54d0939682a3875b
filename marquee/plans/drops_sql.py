"""Reference SQL for the changes between two drops, over views named after the tables."""

from marquee.sources.raw_text_sql import LOAD_MOVIE_LINES, LOAD_USER_LINES


def _entries(sql: str, table: str, key: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    return (f"(SELECT * FROM ({sql.replace('raw_lines', table)}) "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)")


def _changes(name: str, sql: str, key: str, columns: list[str]) -> str:
    old, new = (_entries(sql, table, key, columns) for table in ("raw_lines", "later_lines"))
    return " UNION ALL ".join(f"""
SELECT '{name}' AS list_name, coalesce(o.{key}, n.{key}) AS item_id, '{c}' AS column_name,
  CASE WHEN o.{key} IS NULL THEN 'added' WHEN n.{key} IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CAST(o.{c} AS VARCHAR) AS old_value, CAST(n.{c} AS VARCHAR) AS new_value
FROM {old} o FULL JOIN {new} n ON o.{key} = n.{key} WHERE o.{c} IS DISTINCT FROM n.{c}""" for c in columns)


DROP_LIST_CHANGES = (_changes("movies", LOAD_MOVIE_LINES, "movie_id", ["title", "genres"]) + " UNION ALL "
                     + _changes("users", LOAD_USER_LINES, "user_id", ["age", "gender", "occupation_id", "zip_code"]))
