"""Rating sessions of each user, kept current while ratings keep arriving in any order.

Each micro-batch is cut into sessions of its own, and these are merged into a written table.
Reading the table joins sessions that turned out to be one: a late rating can start a
session, extend one or connect two, however old they are.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.sessions import merge_sessions
from marquee.sources.merged import MergedTable

_CHUNK = 30 * 86400  # a user's timeline is cut into slices, so that a busy user is spread over many tasks


def fold_sessions(parts: DataFrame, gap: int = 1800) -> DataFrame:
    """Join parts of sessions (user_id, session_start, session_end, ratings, movies) no more than ``gap`` seconds apart."""
    slices = F.sequence(F.floor(F.col("session_start") / _CHUNK), F.floor(F.col("session_end") / _CHUNK))
    cut = parts.select("*", F.posexplode(slices).alias("later", "slice")).select(
        "user_id", F.greatest("session_start", F.col("slice") * _CHUNK).alias("from"),
        F.least("session_end", (F.col("slice") + 1) * _CHUNK - 1).alias("to"),
        F.when(F.col("later") == 0, F.col("ratings")).otherwise(0).alias("ratings"),
        F.when(F.col("later") == 0, F.col("movies")).otherwise(F.array().cast("array<long>")).alias("movies"))
    return merge_sessions(cut, "user_id", "from", "to", gap, sums=["ratings"], sets=["movies"], chunk=_CHUNK)


def session_table(spark: SparkSession, path: str, gap: int = 1800) -> MergedTable:
    """The written table of sessions under ``path``. A session lists its movies, at most all there are."""
    return MergedTable(spark, path, partial(fold_sessions, gap=gap))


def keep_sessions(ratings: DataFrame, path: str, checkpoint: str, gap: int = 1800, available_now: bool = True) -> StreamingQuery:
    """Merge a stream of ratings into the table of sessions under ``path``, each rating once."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        # Copies of a line are counted first, so they never reach one task as single rows.
        rows = batch.groupBy("user_id", "movie_id", "rated_at").agg(F.count(F.lit(1)).alias("ratings")).select(
            "user_id", F.col("rated_at").alias("session_start"), F.col("rated_at").alias("session_end"), "ratings",
            F.array("movie_id").alias("movies"))
        session_table(batch.sparkSession, path, gap).merge(rows, number=batch_id + 1)

    writer = ratings.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def current_sessions(spark: SparkSession, path: str, gap: int = 1800) -> DataFrame:
    """One row for each session so far, with its number of ratings and of different movies."""
    sessions = session_table(spark, path, gap).read()
    if sessions is None:
        sessions = spark.createDataFrame([], "user_id long, session_start long, session_end long, ratings long, movies array<long>")
    return sessions.select("user_id", "session_start", "session_end", "ratings", F.size("movies").cast("long").alias("distinct_movies"))
