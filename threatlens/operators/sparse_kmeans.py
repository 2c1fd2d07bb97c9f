"""Exact Lloyd k-means on one-hot (URL, classification) features without dense centres.

A one-hot feature vector has at most two ones: the classification position and
the URL position (the last category of each is all zeros).  A centre is the
mean of its members, so its coordinates are member counts divided by the
cluster size n_j:

    centre_j[class c] = A[j, c] / n_j        centre_j[url u] = B[j, u] / n_j

and the squared distance of a point x = (u, c) to centre j is

    |x|^2 - 2 (A[j, c] [c hot] + B[j, u] [u hot]) / n_j + |centre_j|^2.

So one Lloyd iteration is a few grouped aggregations: counts per (cluster,
class) and per (cluster, url), kept as per-key maps of at most k entries, then
a join of the distinct points with those maps and an argmin over k scores.
Nothing grows with the number of distinct URLs except tables that stay
distributed; only k cluster sizes and norms reach the driver per iteration.

Points are the distinct (url, classification) pairs with their row counts as
weights, so a URL reported a million times is one point of weight a million:
repeats add weight exactly as in the row-level fit, and hot URLs cause no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.operators.common import materialize


def _class_maps(assigned: DataFrame) -> DataFrame:
    """(c, amap): per class, cluster -> members with that class (only for hot classes)."""
    counts = assigned.where("ch").groupBy("cluster", "c").agg(F.sum("w").alias("a"))
    return counts.groupBy("c").agg(F.map_from_entries(F.collect_list(F.struct("cluster", "a"))).alias("amap"))


def _url_maps(assigned: DataFrame) -> DataFrame:
    """(u, bmap): per URL, cluster -> members with that URL (at most k entries)."""
    counts = assigned.where("uh").groupBy("cluster", "u").agg(F.sum("w").alias("b"))
    return counts.groupBy("u").agg(F.map_from_entries(F.collect_list(F.struct("cluster", "b"))).alias("bmap"))


def _norms(assigned: DataFrame) -> dict[int, tuple[float, float]]:
    """cluster -> (n_j, |centre_j|^2), at most k rows."""
    a = assigned.where("ch").groupBy("cluster", "c").agg(F.sum("w").alias("x"))
    b = assigned.where("uh").groupBy("cluster", "u").agg(F.sum("w").alias("x"))
    squares = a.select("cluster", "x").unionByName(b.select("cluster", "x")).groupBy("cluster").agg(
        F.sum(F.col("x").cast("double") * F.col("x")).alias("s")
    )
    sizes = assigned.groupBy("cluster").agg(F.sum("w").alias("n"))
    rows = sizes.join(squares, "cluster", "left").collect()
    out = {}
    for r in rows:
        n = float(r["n"])
        out[int(r["cluster"])] = (n, float(r["s"] or 0.0) / (n * n))
    return out


def _assign(points: DataFrame, assigned: DataFrame) -> DataFrame:
    """Each point's nearest centre under the clusters of ``assigned``; ties go to the lower cluster number.

    The table of classes is cached first, so Spark knows its size and broadcasts it
    below ``spark.sql.autoBroadcastJoinThreshold``: points are not shuffled by class.
    """
    class_maps, norms = _class_maps(assigned).persist(), _norms(assigned)
    class_maps.count()
    df = points.join(class_maps, "c", "left").join(_url_maps(assigned), "u", "left")
    options = []
    for j, (n, norm) in sorted(norms.items()):
        a = F.coalesce(F.element_at(F.col("amap"), F.lit(j)), F.lit(0)).cast("double")
        b = F.coalesce(F.element_at(F.col("bmap"), F.lit(j)), F.lit(0)).cast("double")
        dot = (F.when(F.col("ch"), a).otherwise(0.0) + F.when(F.col("uh"), b).otherwise(0.0)) / F.lit(n)
        options.append(F.struct((F.lit(norm) - 2 * dot).alias("d"), F.lit(j).alias("j")))
    best = options[0] if len(options) == 1 else F.least(*options)
    moved = materialize(df.select("u", "c", "w", "uh", "ch", best.getField("j").cast("int").alias("cluster")))
    class_maps.unpersist()
    return moved


def fit_sparse_one_hot(
    indexed: DataFrame, url_size: int, class_size: int, k: int, max_iter: int
) -> DataFrame:
    """Cluster (urlIndex, classificationIndex) rows; returns (urlIndex, classificationIndex, cluster) per distinct pair.

    ``url_size`` and ``class_size`` are the one-hot vector sizes: indexes at or
    above them are the all-zero last category.  Initial centres are the k
    heaviest distinct points; iterations stop when no point moves.
    """
    points = indexed.groupBy("urlIndex", "classificationIndex").agg(F.count(F.lit(1)).alias("w"))
    points = materialize(
        points.select(
            F.col("urlIndex").cast("long").alias("u"),
            F.col("classificationIndex").cast("long").alias("c"),
            "w",
            (F.col("urlIndex") < url_size).alias("uh"),
            (F.col("classificationIndex") < class_size).alias("ch"),
        )
    )
    # The points that save most as centres come first (at most k rows reach the driver).
    seeds = points.orderBy(F.desc("w"), "u", "c").limit(k).collect()
    init = points.sparkSession.createDataFrame(
        [(r["u"], r["c"], 1, r["uh"], r["ch"], j) for j, r in enumerate(seeds)],
        "u long, c long, w long, uh boolean, ch boolean, cluster int",
    )
    if not seeds:
        return indexed.select("urlIndex", "classificationIndex", F.lit(None).cast("int").alias("cluster"))
    assigned = _assign(points, init)
    for _ in range(max_iter - 1):
        moved = _assign(points, assigned)
        changed = moved.alias("n").join(assigned.alias("o"), ["u", "c"]).where(
            F.col("n.cluster") != F.col("o.cluster")
        ).limit(1).count()
        assigned = moved
        if changed == 0:
            break
    return assigned.select(
        F.col("u").cast("double").alias("urlIndex"), F.col("c").cast("double").alias("classificationIndex"), "cluster"
    )
