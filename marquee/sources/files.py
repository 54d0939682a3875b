"""Load the text files of a ratings drop and a shop's exports into typed tables.

The tables are written under the names the jobs read, so any job can run on the folder
afterwards. Lines that no table takes are kept beside them in a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.sets import union_shards
from marquee.sources import raw_text
from marquee.sources.delimited import read_exports
from marquee.sources.storage import materialize, new_run_dir
from marquee.sources.tables import SCHEMAS, table_path

EXPORTS = {
    "buyers": "Customer_List.csv",
    "purchases": "Orders.csv",
    "order_lines": "Order_Items.csv",
    "products": "Products.csv",
    "reviews": "Order_Reviews.csv",
}
QUARANTINE = "quarantine"


def load_tables(spark: SparkSession, lines: DataFrame, exports: dict[str, str], out_dir: str) -> dict[str, DataFrame]:
    """Write every table of a drop's raw lines and of the exports (path by table name) to new
    folders under ``out_dir``, lines that no table takes included; returns the written tables."""
    shards = [raw_text.load_rating_lines(lines.filter(F.col("path").endswith(f"/{name}")))
              for name in raw_text.RATING_FILES]
    parsed = {"ratings": union_shards(*shards), "movies": raw_text.load_movie_lines(lines),
              "users": raw_text.load_user_lines(lines), "occupations": raw_text.load_occupation_lines(lines)}
    tables = {name: df.select(*SCHEMAS[name].names) for name, df in parsed.items()}
    tables[QUARANTINE] = raw_text.raw_line_rejects(lines)
    tables |= read_exports(spark, exports, schemas=SCHEMAS)
    return {name: materialize(df, table_path(out_dir, name)) for name, df in tables.items()}


def table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The number of rows of each table."""
    return union_shards(*(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                          for name, df in tables.items()))


def filled_values(tables: dict[str, DataFrame]) -> DataFrame:
    """For each column of each table: the table's rows, and how many values are neither null nor empty text."""
    counts = []
    for name, df in tables.items():
        filled = [F.count(F.when(F.col(c).cast("string") != "", 1)) for c in df.columns]
        columns = F.array(*(F.struct(F.lit(c).alias("column_name"), n.alias("filled_values")) for c, n in zip(df.columns, filled)))
        counts.append(df.agg(F.count(F.lit(1)).alias("loaded_rows"), columns.alias("columns"))
                      .select(F.lit(name).alias("table_name"), "loaded_rows", F.inline("columns"))
                      .select("table_name", "column_name", "loaded_rows", "filled_values"))
    return union_shards(*counts)


def load_files(spark: SparkSession, files_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """As :func:`load_tables`, from a folder that holds the text files and the exports."""
    names = [*raw_text.RATING_FILES, raw_text.MOVIE_FILE, raw_text.USER_FILE, raw_text.OCCUPATION_FILE]
    lines = raw_text.read_text_lines(spark, [f"{files_dir}/{name}" for name in names])
    # Each table is a pass over the lines: number them once.
    lines = materialize(lines, new_run_dir(spark, "raw-lines"))
    return load_tables(spark, lines, {name: f"{files_dir}/{file}" for name, file in EXPORTS.items()}, out_dir)
