"""Gap-based sessions over an ordered event column, split so a hot key is not one task.

A session is a maximal run of a key's events in which each follows the
previous one by at most ``gap``. A window over all of a key's events would put
a key holding a large share of the rows into one task, so the work is split:

1. each key's timeline is cut into chunks of ``chunk`` time units, and sessions
   are found inside each (key, chunk) with a window, in parallel across chunks;
2. each chunk is summarised in one row: its first and last event, whether it
   holds a single local session, and the start of its last local session;
3. over the summaries of a key (one per non-empty chunk, far fewer than its
   events), a chunk is *linked* to the previous non-empty chunk when its first
   event follows that chunk's last event by at most ``gap``; the true start of
   every chunk's last session is the last start that is not carried over, found
   with a running ``last(..., ignorenulls)``;
4. an event keeps its local session start unless it is in the first local
   session of a linked chunk, which inherits the previous chunk's last session
   start.

An event may also last for a while; the next one then follows its end. Such an event must
lie inside one chunk, or be cut at the chunk's borders.

The result equals one sorted pass over each key's whole timeline.

:func:`merge_sessions` returns the sessions themselves instead of labelled events. It adds up
each chunk's sessions before it looks across chunks, so events are shuffled once for this and
never joined. Only the first and last session of a chunk can go on in another one: a key's
sessions that have to be looked at together are two for each chunk at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _local_sessions(df: DataFrame, key: str, ts: str, end: str, gap: int) -> DataFrame:
    """Session start of each row within its (key, _chunk) slice."""
    w = Window.partitionBy(key, "_chunk").orderBy(ts)
    prev = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev.isNull() | ((F.col(ts) - prev) > gap), F.col(ts))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("_opens", opens)
            .withColumn("_local", F.max("_opens").over(running))
            .drop("_opens"))


def sessionize(df: DataFrame, key: str, ts: str, gap: int, name: str = "session_start",
               chunk: int = 30 * 86400, end: str | None = None) -> DataFrame:
    """Label each row with the start (smallest ``ts``) of its session.

    ``ts`` must be an integer time; ``chunk`` is the width of the slices a key's
    timeline is cut into (any positive width gives the same result). ``end`` names the time
    at which a lasting event ends.
    """
    local = _local_sessions(df.withColumn("_chunk", F.floor(F.col(ts) / chunk)), key, ts, end or ts, gap)
    summary = local.groupBy(key, "_chunk").agg(
        F.min(ts).alias("_first"), F.max(end or ts).alias("_last"),
        F.max("_local").alias("_last_local"))
    w = Window.partitionBy(key).orderBy("_chunk")
    linked = (F.col("_first") - F.lag("_last").over(w)) <= gap
    single = F.col("_last_local") == F.col("_first")
    # Start of the chunk's last session when it does not come from an earlier chunk.
    own_start = F.when(~(single & F.coalesce(linked, F.lit(False))), F.col("_last_local"))
    carried = (summary.withColumn("_linked", F.coalesce(linked, F.lit(False)))
               .withColumn("_own", own_start)
               .withColumn("_last_final", F.last("_own", ignorenulls=True).over(
                   w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_first_final", F.when(F.col("_linked"), F.lag("_last_final").over(w))
                           .otherwise(F.col("_first")))
               .select(key, "_chunk", "_first", "_first_final"))
    labelled = local.join(carried, [key, "_chunk"])
    start = F.when(F.col("_local") == F.col("_first"), F.col("_first_final")).otherwise(F.col("_local"))
    return labelled.withColumn(name, start).drop("_chunk", "_local", "_first", "_first_final")


def merge_sessions(events: DataFrame, key: str, start: str, end: str, gap: int, sums: Sequence[str] = (),
                   sets: Sequence[str] = (), chunk: int = 30 * 86400) -> DataFrame:
    """One row (key, session_start, session_end, sums, sets) for each session of ``events``.

    ``sums`` are added up, and ``sets`` are arrays whose different values are kept. Each event
    lasts from ``start`` to ``end``, both within one chunk. Events without a key or a time drop out.
    """
    def totals(last: str) -> list:
        return [F.max(last).alias("session_end"), *(F.sum(c).cast("long").alias(c) for c in sums),
                *(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in sets)]

    known = events.filter(F.col(key).isNotNull() & F.col(start).isNotNull())
    local = _local_sessions(known.withColumn("_chunk", F.floor(F.col(start) / chunk)), key, start, end, gap)
    runs = local.groupBy(key, "_chunk", "_local").agg(*totals(end))
    within = Window.partitionBy(key, "_chunk")
    inner = (F.col("_local") > F.min("_local").over(within)) & (F.col("_local") < F.max("_local").over(within))
    runs = runs.withColumn("_inner", F.when(inner, F.col("_local")))
    across = Window.partitionBy(key, "_inner").orderBy("_local")
    before = F.max("session_end").over(across.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | ((F.col("_local") - before) > gap), F.col("_local"))
    runs = runs.withColumn("_opens", opens).withColumn(
        "session_start", F.max("_opens").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy(key, "_inner", "session_start").agg(*totals("session_end"))
            .select(key, "session_start", "session_end", *sums, *sets))
