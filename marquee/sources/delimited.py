"""Delimited text exports with a header row: read with inferred or declared types.

Schema inference is a distributed scan of the files (one extra pass); giving
a schema skips it, which is what a production load should do once the types
are known. :func:`schema_catalog` turns the inferred schemas of several
exports into one table, so a load check can compare them run over run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("ordinal", T.IntegerType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("data_type", T.StringType(), False),
    T.StructField("nullable", T.BooleanType(), False),
])


def read_delimited(spark: SparkSession, path: str, sep: str = ";",
                   schema: T.StructType | None = None, **options: str) -> DataFrame:
    """A header-first delimited export as a DataFrame (types inferred unless given).

    Texts may hold line breaks. A file with such texts cannot be split, so each file is
    read by one task: a large export should come as a folder of several files.
    """
    reader = spark.read.option("header", "true").option("sep", sep).option("multiLine", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


# Timestamps are written with all six fractional digits, so nothing is lost.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_delimited(df: DataFrame, path: str, sep: str = ";", mode: str = "errorifexists") -> None:
    """Write ``df`` as a header-first delimited export, timestamps to the microsecond.

    Values are written as they are: the writer's default trimming of leading and
    trailing blanks is turned off, so a padded category survives a round trip.
    """
    (df.write.mode(mode).option("header", "true").option("sep", sep)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT).option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .csv(path))


def schema_catalog(spark: SparkSession, paths: dict[str, str], sep: str = ";") -> DataFrame:
    """One row per column of each export: table, 1-based position, name, inferred
    type and nullability. The rows come from the schemas, not the data, so the
    catalog is as small as the number of columns."""
    rows = []
    for table, path in paths.items():
        for i, f in enumerate(read_delimited(spark, path, sep).schema.fields, start=1):
            rows.append((table, i, f.name, f.dataType.simpleString(), f.nullable))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def load_commerce_csv(spark: SparkSession, paths: dict[str, str], sep: str = ";",
                      schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Load each export (declared types where given, inferred otherwise) and report,
    per table, its row count, column count, schema and each column's values.

    Counting the values makes Spark parse them, so a value that does not fit its
    column's type shows up as missing."""
    parts = []
    for table, path in paths.items():
        df = read_delimited(spark, path, sep, (schemas or {}).get(table))
        values = F.array(*[F.struct(F.lit(c).alias("column"), F.count(F.col(f"`{c}`")).alias("values"))
                           for c in df.columns])
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), values.alias("values")).select(
            F.lit(table).alias("table_name"), "rows",
            F.lit(len(df.columns)).alias("columns"),
            F.lit(df.schema.simpleString()).alias("schema"), "values"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_exports(spark: SparkSession, paths: dict[str, str], sep: str = ";",
                 schemas: dict[str, T.StructType] | None = None) -> dict[str, DataFrame]:
    """The exports as DataFrames, by table name: declared types where ``schemas``
    names the table (no inference pass), inferred types otherwise."""
    return {name: read_delimited(spark, path, sep, (schemas or {}).get(name))
            for name, path in paths.items()}
