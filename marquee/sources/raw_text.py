"""Parse the text files of a ratings drop into typed tables, setting bad lines aside.

A drop is a set of headerless comma-separated files read by position:
``ratings_1.txt`` and ``ratings_2.txt`` (two shards of one table),
``movies.txt``, ``users.txt`` and ``occupation.txt``. The input is a table of
raw lines ``(path, line_no, line)``; every rule below is a column expression,
so parsing runs inside whole-stage code generation and splits across tasks
like any scan.

Each line loses one leading byte-order mark and one trailing carriage return,
then splits on every comma (quotes mean nothing, as in the files' producer).
Numbers may have blanks around them. A line that breaks its file's rule is not
parsed; it goes to the quarantine with its original text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

# File names of a drop, by the kind of table they hold.
RATING_FILES = ("ratings_1.txt", "ratings_2.txt")
MOVIE_FILE = "movies.txt"
USER_FILE = "users.txt"
OCCUPATION_FILE = "occupation.txt"

# Whole-field patterns (\z: no trailing line terminator may slip through).
INTEGER = r"^[ \t]*(-?[0-9]+)[ \t]*\z"
DECIMAL = r"^[ \t]*(-?[0-9]+(?:\.[0-9]*)?)[ \t]*\z"

LINE_COLUMNS = ["path", "line_no"]


def text_lines(reader_df: DataFrame) -> DataFrame:
    """(path, _block, line) from a DataFrame read by Spark's text source."""
    return reader_df.select(F.col("_metadata.file_path").alias("path"),
                            F.col("_metadata.file_block_start").alias("_block"),
                            F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, line) from the (path, _block, line) rows of whole files.

    A line's number is its position inside its split (the rows of a split are
    contiguous and in order within a task) plus the line counts of the earlier
    splits of the same file, summed over one row per split.
    """
    with_id = lines.withColumn("_rid", F.monotonically_increasing_id())
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (with_id.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
              .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .select("path", "_block", "_first", "_offset"))
    return with_id.join(splits, ["path", "_block"]).select(
        "path", (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("long").alias("line_no"), "line")


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw lines of text files as (path, line_no, line), one row per physical line.

    Lines are split on ``\\n`` only, so a carriage return before it stays in the
    line, as the parsers expect (the reader itself drops a byte-order mark at
    the very start of a file). Files are split across tasks by the text source
    and numbered by :func:`number_lines`.
    """
    return number_lines(text_lines(spark.read.option("lineSep", "\n").text(paths)))


def clean_line(line: str | Column = "line") -> Column:
    """The line without one leading byte-order mark and one trailing carriage return
    (prefix and suffix tests, cheaper than regular expressions on long lines)."""
    c = F.col(line) if isinstance(line, str) else line
    no_mark = F.when(c.startswith("\ufeff"), c.substr(F.lit(2), F.length(c))).otherwise(c)
    return (F.when(no_mark.endswith("\r"), no_mark.substr(F.lit(1), F.length(no_mark) - 1))
            .otherwise(no_mark))


def _fields(line: str = "line") -> Column:
    return F.split(clean_line(line), ",", -1)


def _number(fields: Column, i: int, pattern: str, type_name: str) -> Column:
    """Field ``i`` (0-based) parsed as ``type_name`` when it matches ``pattern``
    and fits the type; null otherwise (also when the field is missing)."""
    # regexp_extract gives '' when the whole field does not match (a match always
    # holds digits), so one pass of the pattern both checks and extracts.
    digits = F.regexp_extract(F.get(fields, i), pattern, 1)
    return F.when(digits != "", digits.try_cast(type_name))


def _ends_with_any(names: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for n in names:
        cond = cond | F.col("path").endswith("/" + n)
    return cond


def _rating_columns(f: Column) -> dict[str, Column]:
    return {"user_id": _number(f, 0, INTEGER, "bigint"),
            "movie_id": _number(f, 1, INTEGER, "bigint"),
            "rating": _number(f, 2, DECIMAL, "double"),
            "rated_at": _number(f, 3, INTEGER, "bigint"),
            "shard": F.when(F.col("path").endswith("_1.txt"), 1).otherwise(2)}


def _movie_columns(f: Column) -> dict[str, Column]:
    return {"movie_id": _number(f, 0, INTEGER, "bigint"),
            "title": F.get(f, 1),
            "genres": F.get(f, 2)}


def _user_columns(f: Column) -> dict[str, Column]:
    return {"user_id": _number(f, 0, INTEGER, "bigint"),
            "gender": F.get(f, 1),
            "age": _number(f, 2, INTEGER, "int"),
            "occupation_id": _number(f, 3, INTEGER, "bigint"),
            "zip_code": F.get(f, 4)}


def _occupation_columns(f: Column) -> dict[str, Column]:
    return {"occupation_id": _number(f, 0, INTEGER, "bigint"),
            "occupation": F.get(f, 1)}


# Per kind of file: its names, its typed columns and the columns a valid line
# must fill (a missing field reads as null).
_KINDS = {
    "ratings": (RATING_FILES, _rating_columns, ("user_id", "movie_id", "rating", "rated_at")),
    "movies": ((MOVIE_FILE,), _movie_columns, ("movie_id", "title")),
    "users": ((USER_FILE,), _user_columns, ("user_id", "gender", "age", "occupation_id")),
    "occupations": ((OCCUPATION_FILE,), _occupation_columns, ("occupation_id", "occupation")),
}


def _is_valid(columns: dict[str, Column], required: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for name in required:
        cond = cond & columns[name].isNotNull()
    return cond


def _load(raw: DataFrame, kind: str) -> DataFrame:
    names, build, required = _KINDS[kind]
    df = raw.filter(_ends_with_any(names)).withColumn("_f", _fields())
    cols = build(F.col("_f"))
    return (df.select("path", "line_no", *[c.alias(n) for n, c in cols.items()])
            .filter(_is_valid({n: F.col(n) for n in cols}, required)))


def load_rating_lines(raw: DataFrame) -> DataFrame:
    """Typed rating rows from both shard files of a drop, read as one table."""
    return _load(raw, "ratings")


def load_movie_lines(raw: DataFrame) -> DataFrame:
    """Movie rows by position: a quoted title holding a comma is cut at the comma."""
    return _load(raw, "movies")


def load_user_lines(raw: DataFrame) -> DataFrame:
    """Typed user rows by position; gender and zip code kept exactly as written."""
    return _load(raw, "users")


def load_occupation_lines(raw: DataFrame) -> DataFrame:
    """Occupation rows by position."""
    return _load(raw, "occupations")


def rejected_lines(raw: DataFrame, kind: str) -> DataFrame:
    """Lines of one kind of file (``ratings``, ``movies``, ``users``,
    ``occupations``) that its rule rejects, with the original text."""
    names, build, required = _KINDS[kind]
    df = raw.filter(_ends_with_any(names)).withColumn("_f", _fields())
    return df.filter(~_is_valid(build(F.col("_f")), required)).select("path", "line_no", "line")


def rating_line_rejects(raw: DataFrame) -> DataFrame:
    """Lines of the rating files that their rule rejects."""
    return rejected_lines(raw, "ratings")


def _line_is_valid() -> Column:
    """Whether a raw line passes the rule of its file; false for unknown files."""
    f = F.col("_f")
    rule = None
    for names, build, required in _KINDS.values():
        cond = _ends_with_any(names)
        ok = _is_valid(build(f), required)
        rule = F.when(cond, ok) if rule is None else rule.when(cond, ok)
    return F.coalesce(rule.otherwise(F.lit(False)), F.lit(False))


def raw_line_rejects(raw: DataFrame) -> DataFrame:
    """Every raw line that its file's rule rejects, and every line of a file that is
    none of a drop's files: path, line number and the original line, in one pass."""
    return (raw.withColumn("_f", _fields()).filter(~_line_is_valid())
            .select("path", "line_no", "line"))


def rating_drop_reconciliation(raw: DataFrame) -> DataFrame:
    """Per rating file of a drop, in one pass: its lines, the rows parsed from them,
    the rejected lines, and the parsed rows that repeat another row of the file
    (same user, movie, rating and time). Law: parsed + rejected = lines."""
    names, build, required = _KINDS["ratings"]
    df = raw.filter(_ends_with_any(names)).withColumn("_f", _fields())
    cols = build(F.col("_f"))
    parsed = df.select("path", *[cols[c].alias(c) for c in required]).withColumn(
        "_ok", _is_valid({c: F.col(c) for c in required}, required))
    per_tuple = parsed.groupBy("path", "_ok", *required).agg(F.count(F.lit(1)).alias("_n"))
    return (per_tuple.groupBy("path").agg(
        F.sum("_n").cast("long").alias("lines"),
        F.sum(F.when(F.col("_ok"), F.col("_n")).otherwise(0)).cast("long").alias("parsed_rows"),
        F.sum(F.when(~F.col("_ok"), F.col("_n")).otherwise(0)).cast("long").alias("rejected_lines"),
        F.sum(F.when(F.col("_ok"), F.col("_n") - 1).otherwise(0)).cast("long").alias("repeated_rows"))
        .orderBy("path"))


def read_positional_csv(spark: SparkSession, paths: str | list[str], schema: StructType,
                        sep: str = ",", quote: str = '"') -> DataFrame:
    """Headerless delimited files read by position with CSV quoting, as an opt-in
    alternative to the plain comma split: a quoted title keeps its comma.

    Lines that do not fit ``schema`` are kept with null fields (and their text in
    ``_corrupt_record``) rather than failing the job; extra fields are ignored.
    """
    with_corrupt = StructType(list(schema.fields)).add("_corrupt_record", "string")
    return (spark.read.schema(with_corrupt).option("sep", sep).option("quote", quote)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
            .csv(paths))


def write_parsed(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a parsed table (or a quarantine of rejected lines) as Parquet."""
    df.write.mode(mode).parquet(path)
