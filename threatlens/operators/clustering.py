"""k-means over URL features, fixed-centre assignment and cluster summaries.

Fitting uses Spark ML's distributed k-means (k-means|| initialisation, each
iteration one pass over the cached features plus a tree aggregation of at most
k partial sums).  Assignment to a fixed set of centres is a single projection:
the centres are at most k rows, inlined as literals, and each row picks the
nearest with ``least`` over (distance, number) structs, so it needs no join and
no shuffle.  Distances to fixed centres are exact DECIMAL(38,0): hashes are
32-bit, so a squared distance can pass 2^64.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.operators.common import materialize
from threatlens.operators.features import FEATURE_ORDER, hashed_vectors
from threatlens.operators.sparse_kmeans import fit_sparse_one_hot

DEFAULT_K = 20
BATCH_MAX_ITER = 20
STREAM_MAX_ITER = 25
DEFAULT_SEED = 20161015
#: Distinct vectors in one partition of a fit.
PARTITION_VECTORS = 50_000


def fit_kmeans(
    features: DataFrame,
    k: int = DEFAULT_K,
    max_iter: int = BATCH_MAX_ITER,
    seed: int = DEFAULT_SEED,
    features_col: str = "features",
    weight_col: str | None = None,
) -> KMeansModel:
    """Fit Euclidean k-means; repeated rows add weight, and so does ``weight_col``."""
    weight = {"weightCol": weight_col} if weight_col else {}
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=k, maxIter=max_iter, seed=seed, solver="row", featuresCol=features_col, predictionCol="cluster", **weight)
    return kmeans.fit(features)


def fit_hashed(
    hashed: DataFrame, k: int = DEFAULT_K, max_iter: int = BATCH_MAX_ITER, seed: int = DEFAULT_SEED, rows: str | None = None
) -> KMeansModel | None:
    """Fit k-means on the four hashes of ``hashed``; None when it has no rows.

    A row stands for as many as its column ``rows`` says, or for one.

    The fit sees each distinct vector once, with its number of rows as weight,
    in partitions and an order that depend only on the vectors.  So equal rows
    give equal clusters, however they were stored.  Every step of the fit runs one
    task for each partition, so there are only as many as the vectors fill.
    """
    points = hashed.groupBy(*FEATURE_ORDER).agg(F.sum(rows or F.lit(1)).cast("double").alias("weight"))
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    partitions = -(-points.count() // PARTITION_VECTORS)
    if not partitions:
        points.unpersist()
        return None
    ordered = points.repartition(partitions, *FEATURE_ORDER).sortWithinPartitions(*FEATURE_ORDER)
    vectors = hashed_vectors(ordered).select("features", "weight").persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_kmeans(vectors, k=k, max_iter=max_iter, seed=seed, weight_col="weight")
    vectors.unpersist()
    points.unpersist()
    return model


def label_hashed(hashed: DataFrame, model: KMeansModel | None) -> DataFrame:
    """Add the ``cluster`` that ``model`` gives each row (null without a model)."""
    if model is None:
        return hashed.withColumn("cluster", F.lit(None).cast("int"))
    labelled = model.transform(hashed_vectors(hashed)).withColumn("cluster", F.col("cluster").cast("int"))
    return labelled.drop("features")


def cluster_hashed(
    hashed: DataFrame, k: int = DEFAULT_K, max_iter: int = BATCH_MAX_ITER, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit k-means on ``hashed`` and label the same rows."""
    return label_hashed(hashed, fit_hashed(hashed, k, max_iter, seed))


def cluster_one_hot(
    indexed: DataFrame, k: int = DEFAULT_K, max_iter: int = BATCH_MAX_ITER
) -> DataFrame:
    """Fit k-means on one-hot URL and classification features; add ``cluster``.

    The fit keeps its centres sparse and distributed, so it works alike for any
    number of distinct URLs.
    """
    sizes = indexed.agg(F.max("urlIndex").alias("u"), F.max("classificationIndex").alias("c")).first()
    labels = fit_sparse_one_hot(indexed, int(sizes["u"] or 0), int(sizes["c"] or 0), k, max_iter)
    return indexed.join(labels, ["urlIndex", "classificationIndex"])


def cluster_intervals(records: DataFrame, k: int = DEFAULT_K, max_iter: int = STREAM_MAX_ITER) -> DataFrame:
    """Fit k-means on the records of each ``interval`` alone; one row per interval and distinct (url, classification).

    ``records`` has the hashed features and a column ``interval``.  The driver loops over
    the intervals, as a stream does over its batches.
    """
    items = materialize(records.groupBy("interval", "url", "classification", *FEATURE_ORDER).agg(F.count(F.lit(1)).alias("rows")))
    labelled = []
    for row in items.select("interval").distinct().orderBy("interval").collect():
        own = items.where(F.col("interval") == row.interval)
        labelled.append(label_hashed(own, fit_hashed(own, k, max_iter, rows="rows")))
    empty = items.where(F.lit(False)).withColumn("cluster", F.lit(None).cast("int"))
    return reduce(DataFrame.unionByName, labelled, empty).select("interval", "url", "classification", "cluster")


def cluster_stability(labelled: DataFrame) -> DataFrame:
    """How far the clusters of each ``interval`` agree with those of the interval before, over the items in both.

    Agreement is the Jaccard index of the two sets of pairs that share a cluster.  Pairs are
    counted from the sizes of the clusters and of their intersections, so none is listed, and
    cluster numbers need not mean the same.  It is null where no pair shares a cluster.
    """
    labelled = materialize(labelled)
    order = labelled.select("interval").distinct()
    order = order.withColumn("previous", F.lag("interval").over(Window.orderBy("interval"))).where(F.col("previous").isNotNull())
    now = labelled.join(order, "interval")
    before = labelled.select(F.col("interval").alias("previous"), "url", "classification", F.col("cluster").alias("old"))
    shared = now.join(before, ["previous", "url", "classification"]).select("interval", "old", "cluster")
    sides = [["interval", "old", "cluster"], ["interval", "old"], ["interval", "cluster"], ["interval"]]
    sizes = shared.groupingSets(sides, "interval", "old", "cluster").agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("side"))
    pairs = F.expr("n * (n - 1) div 2")
    counts = sizes.groupBy("interval").agg(
        F.sum(F.when(F.col("side") == 3, F.col("n"))).alias("shared"),
        *[F.sum(F.when(F.col("side") == side, pairs)).alias(name) for side, name in ((1, "together_before"), (2, "together_now"), (0, "together_both"))],
    )
    filled = order.join(counts, "interval", "left").na.fill(0, ["shared", "together_before", "together_now", "together_both"])
    either = F.col("together_before") + F.col("together_now") - F.col("together_both")
    return filled.withColumn("stability", F.when(either > 0, F.col("together_both") / either))


# ---------------------------------------------------------------- fixed centres


def first_distinct_vectors(
    hashed: DataFrame, order: tuple[str, ...], k: int = DEFAULT_K
) -> list[tuple[int, ...]]:
    """The first ``k`` distinct hash vectors in ``order``, numbered in that order.

    Each distinct vector keeps its smallest position (a partial aggregation),
    then a top-k takes the first k; at most k rows reach the driver.
    """
    first = hashed.groupBy(*FEATURE_ORDER).agg(F.min(F.struct(*order)).alias("__first"))
    rows = first.orderBy("__first").limit(k).collect()
    return [tuple(int(r[c]) for c in FEATURE_ORDER) for r in rows]


def _squared_distance(centre: tuple[int, ...]) -> Column:
    terms = []
    for col, value in zip(FEATURE_ORDER, centre):
        diff = (F.col(col) - F.lit(value)).cast("decimal(19,0)")
        terms.append(diff * diff)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("decimal(38,0)")


def nearest_centre(centres: list[tuple[int, ...]]) -> Column:
    """Number of the nearest centre by exact squared distance; ties go to the lower number."""
    if not centres:
        return F.lit(None).cast("int")
    options = [F.struct(_squared_distance(c).alias("d"), F.lit(i).alias("c")) for i, c in enumerate(centres)]
    best = options[0] if len(options) == 1 else F.least(*options)
    return best.getField("c").cast("int")


def assign_fixed_centres(hashed: DataFrame, centres: list[tuple[int, ...]]) -> DataFrame:
    return hashed.withColumn("cluster", nearest_centre(centres))


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("count"))


def cluster_cost(labelled: DataFrame, centres: list[tuple[int, ...]]) -> DataFrame:
    """Rows and exact within-cluster sum of squared distances per cluster."""
    dist = F.lit(None).cast("decimal(38,0)")
    for i, c in enumerate(centres):
        dist = F.when(F.col("cluster") == i, _squared_distance(c)).otherwise(dist)
    return labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(dist).cast("decimal(38,0)").alias("cost")
    )


def cluster_label_mix(labelled: DataFrame) -> DataFrame:
    """Rows per (cluster, classification) and their share of the cluster."""
    counts = labelled.groupBy("cluster", "classification").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("cluster"))
    return counts.select("cluster", "classification", "rows", (F.col("rows") / total).cast("double").alias("share"))


def cluster_domain_profile(labelled: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` registrable domains by rows in each cluster.

    The rank filter over the window lets Spark apply a per-partition group
    limit before the shuffle, so only ``top`` rows per cluster and partition move.
    """
    counts = labelled.groupBy("cluster", "domainname").agg(F.count(F.lit(1)).alias("rows"))
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.col("rows").desc(), F.col("domainname")))
    ranked = counts.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("cluster", F.col("rank").cast("int").alias("rank"), "domainname", "rows")


def domain_cluster_spread(labelled: DataFrame) -> DataFrame:
    """Rows, distinct URLs and distinct clusters per registrable domain."""
    return labelled.groupBy("domainname").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("url").alias("distinct_urls"),
        F.countDistinct("cluster").alias("clusters"),
    )
