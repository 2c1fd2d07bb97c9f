"""End-to-end batch jobs: feed files to clusters, and feeds or captured topics to the store.

Each job decodes its input once and writes accepted rows and rejects in the same
pass to a table partitioned by status.  Everything after that (fitting, which
rereads its input on every iteration, and the reports) reads the written
accepted rows, so the JSON decode never runs twice and a lost executor only
costs the partitions it held, not a replay of the decode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.murmur import string_hash
from threatlens.operators import clustering as C
from threatlens.operators import features as FE
from threatlens.operators import ingest as I
from threatlens.operators.common import materialize
from threatlens.operators.domains import SuffixRules
from threatlens.operators.store import ThreatStore, created_at
from threatlens.sources.tables import JOINED_TOPIC

FEED_KEY = list(I.FEED_KEY)
RECORD_ORDER = ["timestamp", "partition", "offset"]


@dataclass
class JobOutput:
    """The labelled rows of a job and the folders it wrote."""

    rows: DataFrame
    staged_path: str
    store_path: str | None = None


def stage_feed(feed: DataFrame, out_dir: str, table: str = "staged_feed") -> tuple[DataFrame, str]:
    """Decode the feed once; write URL rows and rejects as one table partitioned by status.

    Returns the accepted URL rows (read back from the written table) and the
    path of the rejects, which have the quarantine columns.
    """
    decoded = I.decoded_feed(feed)
    ok = F.col("reason").isNull()
    staged = decoded.select(
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        *FEED_KEY,
        F.col("u.url").alias("url"),
        F.col("u.classification").alias("classification"),
        F.lit("feed").alias("source"),
        F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string")).alias("ref"),
        F.when(~ok, F.col("line")).alias("raw"),
        "reason",
    )
    path = f"{out_dir}/{table}"
    staged.write.mode("overwrite").partitionBy("status").parquet(path)
    spark = feed.sparkSession
    accepted = spark.read.parquet(path).where(F.col("status") == "accepted").select(*FEED_KEY, "url", "classification")
    return accepted, path


def read_rejects(spark: SparkSession, staged_path: str) -> DataFrame:
    """The rejects of a staged table (quarantine columns)."""
    staged = spark.read.parquet(staged_path)
    return staged.where(F.col("status") == "rejected").select("source", "ref", "raw", "reason")


def _report(labelled: DataFrame, columns: list[str], rows: int, truncate: bool) -> None:
    """Print the preview and the rows-per-cluster report (side outputs of the batch jobs)."""
    labelled.select(*columns).orderBy(*FEED_KEY).show(rows, truncate=truncate)
    C.cluster_sizes(labelled).orderBy("cluster").show(C.DEFAULT_K + 1)


def cluster_feed_hashed(
    feed: DataFrame,
    rules: SuffixRules,
    out_dir: str,
    k: int = C.DEFAULT_K,
    max_iter: int = C.BATCH_MAX_ITER,
    preview_rows: int = 100,
    show: bool = True,
) -> JobOutput:
    """Cluster a feed by hashed URL parts and label every accepted line."""
    accepted, rejects = stage_feed(feed, out_dir)
    hashed = materialize(FE.hash_url_features(accepted, rules, tuple(FEED_KEY)))
    labelled = C.cluster_hashed(hashed, k=k, max_iter=max_iter)
    rows = labelled.select(
        *FEED_KEY, "url", "classification", "domainHash", "hostnameHash", "pathHash", "classificationHash", "cluster"
    )
    if show:
        _report(rows, [*FEED_KEY, "url", "classification", *FE.HASH_COLUMNS, "cluster"], preview_rows, False)
    return JobOutput(rows, rejects)


def cluster_feed_one_hot(
    feed: DataFrame,
    out_dir: str,
    k: int = C.DEFAULT_K,
    max_iter: int = C.BATCH_MAX_ITER,
    preview_rows: int = 100,
    show: bool = True,
) -> JobOutput:
    """Cluster a feed by exact URL and label with one-hot features."""
    accepted, rejects = stage_feed(feed, out_dir)
    indexed = FE.index_categories(accepted, tuple(FEED_KEY))
    labelled = C.cluster_one_hot(indexed, k=k, max_iter=max_iter)
    rows = labelled.select(*FEED_KEY, "url", "classification", "urlIndex", "classificationIndex", "cluster")
    if show:
        _report(rows, [*FEED_KEY, "url", "classification", "urlIndex", "classificationIndex", "cluster"], preview_rows, True)
    return JobOutput(rows, rejects)


def store_documents(labelled: DataFrame, message_col: str | None = "messageId", clock=None) -> DataFrame:
    """Shape labelled rows as store documents: id, url, classification, cluster, messageId, createdAt."""
    message = F.col(message_col) if message_col else F.lit("")
    return labelled.select(
        "id", "url", "classification", F.col("cluster").cast("int").alias("cluster"),
        message.alias("messageId"), created_at(clock).alias("createdAt"),
        *[c for c in labelled.columns if c in (*FEED_KEY, *RECORD_ORDER, "topic")],
    )


def open_store(spark: SparkSession, path: str, initial: DataFrame) -> ThreatStore:
    """A store at ``path``, seeded with ``initial`` documents the first time."""
    store = ThreatStore(spark, path)
    if not store.exists():
        store.initialize(initial)
    return store


def recluster_store(
    store: ThreatStore, rules: SuffixRules, k: int = C.DEFAULT_K, max_iter: int = C.BATCH_MAX_ITER
) -> DataFrame:
    """Refit one k-means over every stored document and write the new clusters back.

    The result replaces the stored documents once it is complete.
    """
    hashed = FE.add_hashes(store.read().drop("cluster"), rules)
    store.upsert(C.cluster_hashed(hashed, k=k, max_iter=max_iter), ["createdAt"])
    return store.read()


def backfill_feed_to_store(
    feed: DataFrame,
    rules: SuffixRules,
    initial_store: DataFrame,
    out_dir: str,
    k: int = C.DEFAULT_K,
    max_iter: int = C.BATCH_MAX_ITER,
) -> JobOutput:
    """Cluster the whole feed once and upsert its URLs (id = hash of url, messageId '') into the store."""
    accepted, rejects = stage_feed(feed, out_dir)
    hashed = materialize(FE.hash_url_features(accepted, rules, tuple(FEED_KEY)).withColumn("id", string_hash("`url`")))
    labelled = C.cluster_hashed(hashed, k=k, max_iter=max_iter)
    store = open_store(feed.sparkSession, f"{out_dir}/store", initial_store)
    store.upsert(store_documents(labelled, message_col=None), FEED_KEY)
    return JobOutput(store.read(), rejects, store.path)


def stage_joined(wire: DataFrame, rules: SuffixRules, out_dir: str) -> tuple[DataFrame, str]:
    """Decode joined-topic records once; write feature rows and rejects partitioned by status."""
    joined = I.joined_message_records(wire.where(F.col("topic") == JOINED_TOPIC))
    ok = F.col("reason").isNull()
    staged = joined.select(
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "topic", "partition", "offset", "timestamp",
        F.col("u.url").alias("url"),
        F.col("u.classification").alias("classification"),
        F.col("m.messageId").alias("messageId"),
        F.col("topic").alias("source"),
        F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")).alias("ref"),
        F.when(~ok, F.make_valid_utf8(F.col("value").cast("string"))).alias("raw"),
        "reason",
    )
    path = f"{out_dir}/staged_joined"
    staged.write.mode("overwrite").partitionBy("status").parquet(path)
    spark = wire.sparkSession
    accepted = spark.read.parquet(path).where(F.col("status") == "accepted").select(
        "topic", "partition", "offset", "timestamp", "url", "classification", "messageId"
    )
    return FE.build_url_message_records(accepted, rules), path


def replay_joined_topic_batch(
    wire: DataFrame,
    rules: SuffixRules,
    initial_store: DataFrame,
    out_dir: str,
    k: int = C.DEFAULT_K,
    max_iter: int = C.STREAM_MAX_ITER,
) -> JobOutput:
    """Reprocess a whole captured joined topic as one batch: one fit, then upsert into the store."""
    records, rejects = stage_joined(wire, rules, out_dir)
    labelled = C.cluster_hashed(materialize(records), k=k, max_iter=max_iter)
    store = open_store(wire.sparkSession, f"{out_dir}/store", initial_store)
    store.upsert(store_documents(labelled), RECORD_ORDER)
    return JobOutput(store.read(), rejects, store.path)


def sweep_cluster_count(
    hashed: DataFrame, ks: list[int], max_iter: int = C.BATCH_MAX_ITER, seed: int = C.DEFAULT_SEED
) -> list[tuple[int, float, int]]:
    """(k, training cost, clusters found) for each k, over one persisted feature table."""
    vectors = FE.hashed_vectors(hashed).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    for k in ks:
        model = C.fit_kmeans(vectors, k=k, max_iter=max_iter, seed=seed)
        results.append((k, float(model.summary.trainingCost), len(model.clusterCenters())))
    vectors.unpersist()
    return results
