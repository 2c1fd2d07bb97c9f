"""Exact k-means over integer vectors whose dimensions are dealt over tasks.

Each vector is cut into blocks of columns.  A task computes the exact distances of its
blocks to the matching slices of the centroids.  The parts of a vector's distances are
added by its key, the nearest centroid is chosen, and every block of columns then
updates its own slices.  No task needs a whole vector or a whole centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.arrays import map_batches
from threatlens.operators.common import materialize
from threatlens.session import new_work_dir
from threatlens.sources.tables import table_path

CLUSTERS = 16
ROUNDS = 3
#: Columns of a block.
BLOCK_WIDTH = 32
#: Components are rounded down to multiples of 1 / SCALE.
SCALE = 64


def integer_vectors(rows: DataFrame, vector: str, dimensions: int, scale: int = SCALE) -> DataFrame:
    """Replace column ``vector`` by whole numbers; rows whose vector is incomplete, not finite or of another length go."""
    value = F.col(vector).cast("array<double>")
    usable = (F.size(value) == dimensions) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(usable).withColumn(vector, F.transform(value, lambda x: F.floor(x * scale)))


def cluster_vectors(
    rows: DataFrame, key: str, vector: str, first_centroids: list[list[int]], rounds: int = ROUNDS, width: int = BLOCK_WIDTH
) -> tuple[DataFrame, list[list[int]]]:
    """Assign each row to a centroid after ``rounds`` updates; returns the rows' cluster and distance, and the centroids.

    Distances are squared.  The nearest centroid is the one with the smaller number on a
    tie.  A centroid becomes the mean of its vectors, rounded down; one without vectors
    stays.  Rows are points of their own even if keys or vectors repeat.  Distances must
    fit in 63 bits.  Without centroids there is nothing to assign, so no row is returned.
    """
    spark = rows.sparkSession
    path = f"{new_work_dir(spark, 'vectors')}/points"
    rows.select(F.monotonically_increasing_id().alias("point"), key, vector).write.parquet(path)
    points = spark.read.parquet(path)
    centroids = np.array(first_centroids, dtype=np.int64)
    if not len(centroids):
        return points.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), []

    dimensions = centroids.shape[1]
    slices = [F.struct(F.lit(at).alias("at"), F.slice(vector, at + 1, width).alias("part")) for at in range(0, dimensions, width)]
    blocks = points.select("point", F.inline(F.array(*slices)))
    for _ in range(rounds):
        centroids = _moved(blocks, _nearest(blocks, centroids, width), centroids, width)
    nearest = _nearest(blocks, centroids, width)
    return points.select("point", key).join(nearest, "point").drop("point"), centroids.tolist()


def _nearest(blocks: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """The nearest centroid of each point: point, cluster, distance."""
    parts = map_batches(blocks, partial(_partial_distances, centroids=centroids, width=width), "point long, distances array<long>")
    sums = [F.sum(F.col("distances")[c]).alias(f"d{c}") for c in range(len(centroids))]
    choices = [F.struct(F.col(f"d{c}").alias("distance"), F.lit(c).alias("cluster")) for c in range(len(centroids))]
    best = F.array_min(F.array(*choices)).alias("best")
    return parts.groupBy("point").agg(*sums).select("point", best).select("point", "best.cluster", "best.distance")


def _partial_distances(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    """Squared distances of blocks of columns to the same columns of all centroids."""
    for batch in batches:
        for at in pc.unique(batch.column("at")).to_pylist():
            rows = batch.filter(pc.equal(batch.column("at"), at))
            own = centroids[:, at : at + width]
            parts = rows.column("part").flatten().to_numpy().reshape(len(rows), own.shape[1])
            distances = np.stack([((parts - c) ** 2).sum(axis=1) for c in own], axis=1)
            offsets = pa.array(np.arange(len(rows) + 1) * len(own), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(distances.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column("point"), lists], names=["point", "distances"])


def _moved(blocks: DataFrame, nearest: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The centroids after an update; each block of columns gives its own slice of each centroid."""
    sums = [F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(min(width, centroids.shape[1]))]
    totals = blocks.join(nearest, "point").groupBy("at", "cluster").agg(F.count(F.lit(1)).alias("n"), *sums)
    means = F.array(*[F.expr(f"(s{i} - pmod(s{i}, n)) div n") for i in range(len(sums))])  # rounded down, exactly
    moved = centroids.copy()
    for row in totals.select("at", "cluster", means.alias("part")).collect():  # one row for each slice of a centroid
        part = [x for x in row.part if x is not None]
        moved[row.cluster, row.at : row.at + len(part)] = part
    return moved


def embedding_clusters(spark: SparkSession, folder: str, dimensions: int = 64) -> DataFrame:
    """Clusters of all usable embeddings, started from vectors chosen by a hash of their ids."""
    rows = integer_vectors(spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding"), "embedding", dimensions)
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = [r.embedding for r in rows.orderBy(order, "embedding").limit(CLUSTERS).collect()]
    labelled, centroids = cluster_vectors(rows, "vec_id", "embedding", first)
    labelled = materialize(labelled)
    sums = {r.cluster: r.inertia for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    clusters = [(c, inertia, sum(sums.values()), digests[c]) for c, inertia in sums.items()]
    summary = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(summary, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
