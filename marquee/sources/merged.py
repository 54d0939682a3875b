"""Tables that grow by merging, on plain Parquet storage.

Such a table keeps one row for each key. Its rule says how to fold several rows of a key
into one, and must give the same result whatever the order of the rows and however often
one of them comes again. New rows are therefore only added, as a run of their own, and
folded into the older ones later: when several runs of a level have gathered, they become
one run of the next level, so each row is rewritten a few times at most however many
merges follow. A merge that fails can simply be repeated.

Each merge ends by writing a new version, which lists the runs that count. Readers use the
latest version and never see half a merge. Of two merges that start from the same version
one fails. Runs that no longer count stay on storage for readers still on them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.storage import materialize


class MergedTable:
    """A table under ``path`` whose rows are combined by ``fold``; ``fanout`` runs of a level make one of the next."""

    def __init__(self, spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame], fanout: int = 8):
        self.spark, self.path, self.fold, self.fanout = spark, path.rstrip("/"), fold, fanout

    def _latest(self) -> tuple[int, list[tuple[str, int]]]:
        """The number of the latest version, 0 if there is none, and its runs with their levels."""
        try:
            versions = self.spark.read.schema("number long, run string, level int").parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, []
        number = versions.agg(F.max("number")).first()[0] or 0
        return number, [(r.run, r.level) for r in versions.filter(F.col("number") == number).orderBy("level", "run").collect()]

    def _union(self, runs: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(f"{self.path}/runs/{run}") for run in runs])

    def _written(self, rows: DataFrame) -> str:
        run = uuid.uuid4().hex
        materialize(self.fold(rows), f"{self.path}/runs/{run}")
        return run

    def _commit(self, number: int, runs: list[tuple[str, int]]) -> None:
        (self.spark.createDataFrame(runs, "run string, level int").coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.path}/versions/number={number}"))

    def merge(self, rows: DataFrame, number: int | None = None) -> None:
        """Add rows to the table; only these are read, unless enough runs have gathered to be folded.

        With ``number``, this is the merge that makes the version of that number, counted from
        1, and does nothing if the table is as far already. A numbered sequence of merges thus
        counts each one once however often it is started again, even if the rule adds up rows.
        """
        latest, runs = self._latest()
        if number is not None and number <= latest:
            return
        number = latest + 1 if number is None else number
        runs.append((self._written(rows), 0))
        level = 0
        while len(full := [run for run, at in runs if at == level]) >= self.fanout:
            runs = [(run, at) for run, at in runs if at != level] + [(self._written(self._union(full)), level + 1)]
            level += 1
        self._commit(number, runs)

    def compact(self) -> None:
        """Fold all runs into one, so that readers need not. Not for numbered merges."""
        number, runs = self._latest()
        if len(runs) > 1:
            self._commit(number + 1, [(self._written(self._union([run for run, _ in runs])), max(at for _, at in runs))])

    def read(self) -> DataFrame | None:
        """The rows of the latest version, one for each key; None before the first merge."""
        _, runs = self._latest()
        if not runs:
            return None
        rows = self._union([run for run, _ in runs])
        return rows if len(runs) == 1 else self.fold(rows)
