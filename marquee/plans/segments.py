"""Divide raters into segments of similar genre taste.

A rater's profile says which share of what they rated falls on each genre. The profiles
are clustered by k-means: Spark's own finds the centres, and a few more passes then make
sure that no segment is empty and that hardly anyone is nearer to another segment's mean.
In these passes each task returns only sums for its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import join_dimension
from marquee.plans.ratings import movie_genre_bridge
from marquee.sources.storage import materialize, new_run_dir


def genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(user_id, profile): the share of each genre in what the user rated, genres in alphabetical order.

    Contributions count as in the genre statistics; users without any drop out. The names
    of the genres, a few dozen, are listed in the driver.
    """
    rated = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    shares = (join_dimension(rated, movie_genre_bridge(movies), "movie_id").groupBy("user_id", "genre").agg(F.sum("n").alias("n"))
              .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("genre", "n"))).alias("counts"), F.sum("n").alias("all")))
    shares = materialize(shares, new_run_dir(ratings.sparkSession, "genre-counts"))
    genres = [row[0] for row in shares.select(F.explode(F.map_keys("counts")).alias("genre")).distinct().orderBy("genre").collect()]
    of_genre = [F.coalesce(F.col("counts")[genre], F.lit(0)) / F.col("all") for genre in genres]
    return shares.select("user_id", F.array(*of_genre).cast("array<double>").alias("profile"))


def _distances(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The profiles of a batch and their squared distances to each centre."""
    rows = batch.column("profile").flatten().to_numpy().reshape(batch.num_rows, -1)
    return rows, np.stack([((rows - centre) ** 2).sum(axis=1) for centre in centres], axis=1)


def _pass(profiles: DataFrame, old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, float, np.ndarray]:
    """Divide the profiles among the centres ``new``: sums and sizes by segment, how many
    have another centre than among ``old``, and the profile farthest from its centre."""
    k, width = new.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes, moved, worst, farthest = np.zeros((k, width)), np.zeros(k), 0, -1.0, np.zeros(width)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, distances = _distances(batch, new)
            own = distances.argmin(axis=1)
            np.add.at(sums, own, rows)
            sizes += np.bincount(own, minlength=k)
            moved += int((own != _distances(batch, old)[1].argmin(axis=1)).sum())
            nearest = distances.min(axis=1)
            if nearest.max() > worst:
                worst, farthest = float(nearest.max()), rows[nearest.argmax()]
        yield pa.RecordBatch.from_pylist([{"sums": sums.ravel().tolist(), "sizes": sizes.tolist(), "moved": moved,
                                           "worst": worst, "farthest": farthest.tolist()}])

    parts = profiles.mapInArrow(add_up, "sums array<double>, sizes array<double>, moved long, worst double, farthest array<double>")

    def total(column: str, length: int) -> list:
        return [F.sum(F.col(column)[i]) for i in range(length)]

    row = parts.agg(*total("sums", k * width), *total("sizes", k), F.sum("moved"), F.max(F.struct("worst", "farthest"))).first()
    worst = row[-1]
    return (np.array(row[:k * width]).reshape(k, width), np.array(row[k * width:-2]), row[-2], worst["worst"], np.array(worst["farthest"]))


def segments(profiles: DataFrame, k: int = 8, misplaced: float = 0.001, seed: int = 1) -> DataFrame:
    """(user_id, segment, distance): each profile's segment, from 0, and its distance to the segment's mean.

    At most the share ``misplaced`` of the profiles is nearer to another segment's mean. No
    segment is empty, unless fewer than ``k`` profiles differ. ``profiles`` is read once for
    each pass; without rows there are no segments.
    """
    if profiles.isEmpty():
        return profiles.select("user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    fitted = KMeans(k=k, seed=seed, maxIter=50).fit(profiles.select(array_to_vector("profile").alias("features")))
    old = np.array(fitted.clusterCenters())
    old = np.concatenate([old, np.full((k - len(old), old.shape[1]), 9.0)])  # farther than any profile: empty so far
    new, filled = old, False  # whether no segment of ``old`` is empty that could be filled
    while True:
        sums, sizes, moved, worst, farthest = _pass(profiles, old, new)
        if filled and moved <= misplaced * sizes.sum():
            break
        empty = np.flatnonzero(sizes == 0)
        filled = not len(empty) or worst < 1e-12
        old, new = new, np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], new)
        if not filled:
            new[empty[0]] = farthest

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = _distances(batch, old)[1].argmin(axis=1)
                distance = np.sqrt(_distances(batch, new)[1][np.arange(len(own)), own])
                yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(own, pa.int32()), pa.array(distance)],
                                                 ["user_id", "segment", "distance"])

    return profiles.mapInArrow(place, "user_id long, segment int, distance double")
