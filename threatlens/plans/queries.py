"""Named queries over a folder of application tables.

Each function takes a session and the folder holding ``feed_lines``,
``wire_records``, ``threat_store`` and ``suffix_rules`` (Parquet) and returns a
DataFrame.  Jobs with side outputs (rejects, the keyed store) write them to a
fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.urls import url_hostname
from threatlens.operators import clustering as C
from threatlens.operators import features as FE
from threatlens.operators import ingest as I
from threatlens.operators.common import materialize
from threatlens.operators.domains import SuffixRules, resolve_domains
from threatlens.operators.payload_fields import profile_fields
from threatlens.operators.store import stamp
from threatlens.plans import jobs as J
from threatlens.session import new_work_dir
from threatlens.sources import tables as TB

FEED_KEY = I.FEED_KEY
RECORD_KEY = I.RECORD_KEY
RECORD_ORDER = ("timestamp", "partition", "offset")
# Clock injected into documents shaped for the store by ``to_stored_threats``:
# 2016-10-22T00:00:00 UTC in seconds since the epoch.
FIXED_CLOCK_EPOCH = 1477094400
SWEEP_KS = (2, 5, 10, 15, 20, 25, 30)


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return TB.read_feed_lines(spark, base)


def _wire(spark: SparkSession, base: str) -> DataFrame:
    return TB.read_wire_records(spark, base)


def _rules(spark: SparkSession, base: str) -> SuffixRules:
    return SuffixRules(TB.read_suffix_rules(spark, base))


def _url_rows(spark: SparkSession, base: str) -> DataFrame:
    return materialize(I.extract_url_threats(_feed(spark, base)))


def _topic_rows(spark: SparkSession, base: str) -> DataFrame:
    return materialize(I.url_topic_rows(_wire(spark, base)))


def _hashed_feed(spark: SparkSession, base: str) -> DataFrame:
    return FE.hash_url_features(_url_rows(spark, base), _rules(spark, base), FEED_KEY)


def _url_records(spark: SparkSession, base: str) -> DataFrame:
    return FE.build_url_records(_topic_rows(spark, base), _rules(spark, base))


def _message_rows(spark: SparkSession, base: str) -> DataFrame:
    return materialize(I.extract_url_messages(_wire(spark, base), keep_time=True))


def _message_records(spark: SparkSession, base: str) -> DataFrame:
    return FE.build_url_message_records(_message_rows(spark, base), _rules(spark, base))


def _fixed_centre_rows(spark: SparkSession, base: str) -> tuple[DataFrame, list]:
    hashed = FE.add_hashes(_url_rows(spark, base), _rules(spark, base)).persist()
    centres = C.first_distinct_vectors(hashed, FEED_KEY)
    return C.assign_fixed_centres(hashed, centres), centres


# ---------------------------------------------------------------- ingestion


def decode_events(spark: SparkSession, base: str) -> DataFrame:
    return I.decode_events(_feed(spark, base))


def repair_double_encoded(spark: SparkSession, base: str) -> DataFrame:
    return I.repair_double_encoded(_feed(spark, base))


def unwrap_envelopes(spark: SparkSession, base: str) -> DataFrame:
    return I.unwrap_envelopes(_wire(spark, base))


def parse_payloads(spark: SparkSession, base: str) -> DataFrame:
    return I.parse_payloads(_wire(spark, base))


def split_joined_events(spark: SparkSession, base: str) -> DataFrame:
    return I.split_joined_events(_wire(spark, base))


def extract_url_threats(spark: SparkSession, base: str) -> DataFrame:
    return _url_rows(spark, base)


def extract_url_messages(spark: SparkSession, base: str) -> DataFrame:
    return I.extract_url_messages(_wire(spark, base))


def quarantine_bad_events(spark: SparkSession, base: str) -> DataFrame:
    """Write the rejects table, then return it."""
    rejects = I.quarantine_bad_events(_feed(spark, base), _wire(spark, base))
    path = f"{new_work_dir(spark, 'quarantine')}/rejects"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    return I.reject_reason_counts(_feed(spark, base), _wire(spark, base))


def rejects_by_file(spark: SparkSession, base: str) -> DataFrame:
    return I.rejects_by_file(_feed(spark, base))


def decode_events_strict(spark: SparkSession, base: str) -> DataFrame:
    return I.decode_events_strict(_feed(spark, base))


def decode_message_bodies(spark: SparkSession, base: str) -> DataFrame:
    return I.decode_message_bodies(_wire(spark, base))


def decode_attachment_events(spark: SparkSession, base: str) -> DataFrame:
    return I.decode_attachment_events(_wire(spark, base))


def read_feed_files(spark: SparkSession, base: str) -> DataFrame:
    """Write accepted feed events as a typed table and rejects beside it; return the typed table."""
    out = new_work_dir(spark, "feed-events")
    decoded = I.decoded_feed(_feed(spark, base))
    staged = decoded.select(
        F.when(F.col("ev.ok"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        *FEED_KEY,
        *I.event_columns(),
        F.lit("feed").alias("source"),
        F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string")).alias("ref"),
        F.when(~F.col("ev.ok"), F.col("line")).alias("raw"),
        F.col("ev.reason").alias("reason"),
    )
    staged.write.mode("overwrite").partitionBy("status").parquet(f"{out}/events")
    typed = spark.read.parquet(f"{out}/events").where(F.col("status") == "accepted")
    return typed.select(*FEED_KEY, *I.EVENT_COLUMNS)


# ---------------------------------------------------------------- URLs and hashes


def normalize_urls(spark: SparkSession, base: str) -> DataFrame:
    return FE.normalize_urls(FE.distinct_urls(_url_rows(spark, base)), _rules(spark, base))


def collapse_subdomains(spark: SparkSession, base: str) -> DataFrame:
    return FE.normalize_urls(FE.distinct_urls(_url_rows(spark, base)), _rules(spark, base), strip_subdomains=True)


def resolve_host_domains(spark: SparkSession, base: str) -> DataFrame:
    hosts = FE.distinct_urls(_url_rows(spark, base)).select(url_hostname(F.col("url")).alias("hostname")).distinct()
    return resolve_domains(hosts, "hostname", _rules(spark, base)).select("hostname", "domainname")


def tidy_urls(spark: SparkSession, base: str) -> DataFrame:
    return FE.tidy_urls(FE.distinct_urls(_url_rows(spark, base)))


def group_urls_by_tidy_key(spark: SparkSession, base: str) -> DataFrame:
    return FE.group_urls_by_tidy_key(_url_rows(spark, base))


def hash_strings(spark: SparkSession, base: str) -> DataFrame:
    rows = _url_rows(spark, base)
    normalized = FE.normalize_urls(FE.distinct_urls(rows), _rules(spark, base))
    return FE.hash_strings(normalized, rows)


def hash_url_features(spark: SparkSession, base: str) -> DataFrame:
    return _hashed_feed(spark, base)


def build_url_records(spark: SparkSession, base: str) -> DataFrame:
    return _url_records(spark, base).drop("timestamp")


def build_url_message_records(spark: SparkSession, base: str) -> DataFrame:
    return _message_records(spark, base).drop("timestamp")


def find_id_collisions(spark: SparkSession, base: str) -> DataFrame:
    new_pairs = _message_records(spark, base).select("id", "url", "messageId")
    stored = TB.read_threat_store(spark, base).select("id", "url", F.coalesce(F.col("messageId"), F.lit("")).alias("messageId"))
    pairs = new_pairs.unionByName(stored).distinct()
    grouped = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("pairs"), F.min("url").alias("example_url"))
    return grouped.where(F.col("pairs") >= 2)


# ---------------------------------------------------------------- features and clusters


def index_categories(spark: SparkSession, base: str) -> DataFrame:
    return FE.index_categories(_url_rows(spark, base), FEED_KEY)


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    indexed = FE.index_categories(_url_rows(spark, base), FEED_KEY).persist()
    return FE.one_hot_encode(indexed, FEED_KEY)


def assemble_hashed_features(spark: SparkSession, base: str) -> DataFrame:
    return FE.assemble_hashed_features(_hashed_feed(spark, base), FEED_KEY)


def assemble_one_hot_features(spark: SparkSession, base: str) -> DataFrame:
    indexed = FE.index_categories(_url_rows(spark, base), FEED_KEY).persist()
    return FE.assemble_one_hot_features(FE.one_hot_encode(indexed, FEED_KEY), FEED_KEY)


def fit_one_hot_clusters(spark: SparkSession, base: str) -> DataFrame:
    indexed = FE.index_categories(_url_rows(spark, base), FEED_KEY)
    return C.cluster_one_hot(indexed).select(*FEED_KEY, "url", "classification", "cluster")


def fit_hashed_clusters(spark: SparkSession, base: str) -> DataFrame:
    return C.cluster_hashed(_hashed_feed(spark, base)).select(*FEED_KEY, "url", "classification", "cluster")


def assign_clusters(spark: SparkSession, base: str) -> DataFrame:
    labelled, _ = _fixed_centre_rows(spark, base)
    return labelled.select(*FEED_KEY, "cluster")


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    labelled, _ = _fixed_centre_rows(spark, base)
    return C.cluster_sizes(labelled)


def cluster_cost(spark: SparkSession, base: str) -> DataFrame:
    labelled, centres = _fixed_centre_rows(spark, base)
    return C.cluster_cost(labelled, centres)


def sweep_cluster_count(spark: SparkSession, base: str) -> DataFrame:
    """Training cost of hashed k-means for several k, to choose the number of clusters."""
    results = J.sweep_cluster_count(_hashed_feed(spark, base), list(SWEEP_KS))
    return spark.createDataFrame(results, "k int, cost double, clusters int")


def preview_clusters(spark: SparkSession, base: str, rows: int = 100) -> DataFrame:
    labelled, _ = _fixed_centre_rows(spark, base)
    # A top-k on (file_name, line_no): each task keeps its first ``rows`` rows.
    return labelled.select(*FEED_KEY, "url", "classification", "cluster").orderBy(*FEED_KEY).limit(rows)


def cluster_label_mix(spark: SparkSession, base: str) -> DataFrame:
    labelled, _ = _fixed_centre_rows(spark, base)
    return C.cluster_label_mix(labelled)


def cluster_domain_profile(spark: SparkSession, base: str) -> DataFrame:
    labelled, _ = _fixed_centre_rows(spark, base)
    return C.cluster_domain_profile(labelled)


def domain_cluster_spread(spark: SparkSession, base: str) -> DataFrame:
    labelled, _ = _fixed_centre_rows(spark, base)
    return C.domain_cluster_spread(labelled)


def cluster_feed_hashed(spark: SparkSession, base: str) -> DataFrame:
    out = J.cluster_feed_hashed(_feed(spark, base), _rules(spark, base), new_work_dir(spark, "cluster-feed-hashed"))
    return out.rows


def cluster_feed_one_hot(spark: SparkSession, base: str) -> DataFrame:
    return J.cluster_feed_one_hot(_feed(spark, base), new_work_dir(spark, "cluster-feed-one-hot")).rows


# ---------------------------------------------------------------- reports


def _domain_reports(spark: SparkSession, base: str) -> DataFrame:
    rules = _rules(spark, base)
    feed_rows = _url_rows(spark, base).select("url", "classification")
    topic_rows = _topic_rows(spark, base).select("url", "classification")
    return FE.split_urls(feed_rows.unionByName(topic_rows), rules)


def profile_payload_fields(spark: SparkSession, base: str) -> DataFrame:
    return profile_fields(I.payload_texts(_wire(spark, base)))


# DuckDB statement of ``stamp_records`` over the bus-record table.
STAMP_RECORDS_SQL = """
SELECT topic, "partition", "offset",
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S') AS stamp,
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS day
FROM wire_records
"""


def stamp_records(spark: SparkSession, base: str) -> DataFrame:
    wire = _wire(spark, base)
    return wire.select(*RECORD_KEY, stamp(F.col("timestamp")).alias("stamp"), stamp(F.col("timestamp"), day=True).alias("day"))


# ---------------------------------------------------------------- store


def to_stored_threats(spark: SparkSession, base: str) -> DataFrame:
    """Store documents from the joined topic, clustered by fixed centres, stamped with a fixed clock."""
    return _stored_threats(spark, base).drop("timestamp")


def _stored_threats(spark: SparkSession, base: str) -> DataFrame:
    records = _message_records(spark, base).persist()
    centres = C.first_distinct_vectors(records, RECORD_ORDER)
    labelled = C.assign_fixed_centres(records, centres)
    docs = J.store_documents(labelled, clock=F.timestamp_seconds(F.lit(FIXED_CLOCK_EPOCH)))
    return docs.select(*RECORD_KEY, "id", "url", "classification", "cluster", "messageId", "createdAt", "timestamp")


def upsert_threats(spark: SparkSession, base: str) -> DataFrame:
    docs = _stored_threats(spark, base)
    store = J.open_store(spark, f"{new_work_dir(spark, 'upsert')}/store", TB.read_threat_store(spark, base))
    store.upsert(docs, list(RECORD_ORDER))
    return store.read()


def recluster_store(spark: SparkSession, base: str) -> DataFrame:
    store = J.open_store(spark, f"{new_work_dir(spark, 'recluster-store')}/store", TB.read_threat_store(spark, base))
    return J.recluster_store(store, _rules(spark, base))


def backfill_feed_to_store(spark: SparkSession, base: str) -> DataFrame:
    out = J.backfill_feed_to_store(
        _feed(spark, base), _rules(spark, base), TB.read_threat_store(spark, base), new_work_dir(spark, "backfill")
    )
    return out.rows


def replay_joined_topic_batch(spark: SparkSession, base: str) -> DataFrame:
    out = J.replay_joined_topic_batch(
        _wire(spark, base), _rules(spark, base), TB.read_threat_store(spark, base), new_work_dir(spark, "replay")
    )
    return out.rows


__all__ = [name for name in dir() if not name.startswith("_")]
