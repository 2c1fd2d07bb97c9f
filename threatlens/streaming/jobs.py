"""Structured Streaming jobs over message-bus records.

Sources deliver records with the Kafka source columns (key, value, topic,
partition, offset, timestamp, timestampType): ``kafka_stream`` subscribes to
topics on a broker, ``capture_stream`` replays captured records from Parquet
files, one or more files per micro-batch.

Every job processes a micro-batch with ``foreachBatch`` and writes each output
to ``<table>/batch_id=<n>`` with overwrite.  Spark commits a batch only after
the function returns; after a failure the batch is replayed with the same id and
rewrites the same folders, so outputs hold every record exactly once.  Progress
lives in the checkpoint folder, so a restarted job resumes where it stopped.

A record belongs to the batch it arrives in, whatever its event time: the jobs
keep no state across batches (each batch is clustered on its own), so there
are no watermarks and late events are never dropped.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from typing import Callable

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatlens.functions.murmur import string_hash
from threatlens.functions.urls import tidy_url
from threatlens.operators import clustering as C
from threatlens.operators import features as FE
from threatlens.operators import ingest as I
from threatlens.operators import reports as R
from threatlens.operators.common import keep_rows, materialize
from threatlens.operators.domains import SuffixRules
from threatlens.operators.store import ThreatStore
from threatlens.plans import jobs as J
from threatlens.sources.tables import JOINED_TOPIC, MONITORED_TOPICS, URL_TOPIC, WIRE_SCHEMA
from threatlens.sources.topic_log import register_topic_log
from threatlens.streaming import state

log = logging.getLogger(__name__)

# DuckDB statement of what ``mirror_topics`` keeps of a capture: every record of the monitored topics.
MONITORED_RECORDS_SQL = f"""
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM wire_records
WHERE topic IN ({", ".join(f"'{t}'" for t in MONITORED_TOPICS)})
"""

URL_INTERVAL = "10 seconds"
JOINED_INTERVAL = "30 seconds"
# Bytes fetched per partition request from the broker.
FETCH_BYTES = 5_242_880


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topics: tuple[str, ...],
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to ``topics`` on a Kafka broker (needs the Kafka connector on the classpath).

    ``starting_offsets`` is ``earliest``, ``latest`` or the connector's JSON of offsets;
    it counts only for a job without a checkpoint.  Set ``max_offsets_per_trigger``
    when starting on a long topic, or the first batch holds all of it.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("kafka.max.partition.fetch.bytes", str(FETCH_BYTES))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def capture_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Replay captured bus records stored as Parquet files under ``path``, oldest file first."""
    return (
        spark.readStream.schema(WIRE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


@dataclass
class StreamRun:
    """Where a stream job keeps its outputs and progress, and how it is triggered."""

    out_dir: str
    checkpoint: str | None = None
    interval: str | None = URL_INTERVAL
    available_now: bool = False
    # Called with (batch_id, rows or None) after a batch's outputs are written.
    on_batch: Callable[[int, int | None], None] | None = None

    @property
    def checkpoint_path(self) -> str:
        return self.checkpoint or f"{self.out_dir}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.out_dir}/{name}"


def _write_batch(df: DataFrame, run: StreamRun, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{run.table(table)}/batch_id={batch_id}")


def read_batches(spark: SparkSession, run: StreamRun, table: str, schema: str) -> DataFrame:
    """All batches written to ``table`` so far (with their batch_id)."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(run.table(table))


def _start(stream: DataFrame, process: Callable[[DataFrame, int], None], run: StreamRun, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", run.checkpoint_path).foreachBatch(process)
    if run.available_now:
        writer = writer.trigger(availableNow=True)
    elif run.interval:
        writer = writer.trigger(processingTime=run.interval)
    return writer.start()


def _finish(query: StreamingQuery, run: StreamRun) -> StreamingQuery:
    if run.available_now:
        query.awaitTermination()
    return query


def _counted(run: StreamRun, batch_id: int, rows: int | None) -> None:
    if rows is not None:
        log.info("batch %s: %s rows", batch_id, rows)
        print(f"batch {batch_id}: {rows} records")
    if run.on_batch:
        run.on_batch(batch_id, rows)


# ---------------------------------------------------------------- raw and decoded records


def mirror_topics(stream: DataFrame, run: StreamRun, topics: tuple[str, ...] = MONITORED_TOPICS) -> StreamingQuery:
    """Append the raw records of ``topics`` to a Parquet table (exactly once through the file sink log)."""
    query = (
        stream.where(F.col("topic").isin(*topics))
        .writeStream.format("parquet")
        .option("path", run.table("records"))
        .option("checkpointLocation", run.checkpoint_path)
    )
    if run.available_now:
        query = query.trigger(availableNow=True)
    elif run.interval:
        query = query.trigger(processingTime=run.interval)
    return _finish(query.start(), run)


def monitor_topics(stream: DataFrame, run: StreamRun, topics: tuple[str, ...] = MONITORED_TOPICS) -> StreamingQuery:
    """Per batch: report the record count and keep the decoded payloads (``docs``, ``batch_counts``)."""
    spark = stream.sparkSession
    docs_stream = I.parse_payloads(stream.where(F.col("topic").isin(*topics)))

    def process(docs: DataFrame, batch_id: int) -> None:
        # The write counts the records as they pass, so the batch is read once.
        seen = Observation()
        _write_batch(docs.observe(seen, F.count(F.lit(1)).alias("records")), run, "docs", batch_id)
        rows = seen.get["records"]
        _write_batch(spark.createDataFrame([(rows,)], "records bigint"), run, "batch_counts", batch_id)
        _counted(run, batch_id, rows)

    return _finish(_start(docs_stream, process, run, "monitor_topics"), run)


def append_topic_events(stream: DataFrame, run: StreamRun) -> StreamingQuery:
    """Decode URL-topic records; append typed events (``events``) and rejects (``rejects``)."""

    decoded_stream = _slim(
        I.decoded_records(stream.where(F.col("topic") == URL_TOPIC)), I.event_fields()
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.persist(StorageLevel.MEMORY_AND_DISK)
        good = keep_rows(decoded, F.col("reason").isNull())
        _write_batch(good.select(*I.RECORD_KEY, *I.EVENT_COLUMNS), run, "events", batch_id)
        _write_batch(_rejects(decoded), run, "rejects", batch_id)
        decoded.unpersist()
        _counted(run, batch_id, None)

    return _finish(_start(decoded_stream, process, run, "append_topic_events"), run)


# ---------------------------------------------------------------- decoded tables for stateful jobs

_STAGED_KEY = "topic string, partition int, offset bigint, timestamp timestamp"


def _stage(decoded: DataFrame, run: StreamRun, table: str) -> StreamingQuery:
    """Append decoded records to ``table``, split by status, exactly once through the file sink log.

    Jobs with state read this table as a stream: their plans start from plain columns,
    and several of them share one decode.
    """
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    writer = decoded.withColumn("status", status).writeStream.format("parquet").partitionBy("status")
    writer = writer.option("path", run.table(table)).option("checkpointLocation", f"{run.checkpoint_path}-{table}")
    writer = writer.trigger(availableNow=True) if run.available_now else writer.trigger(processingTime=run.interval)
    return _finish(writer.start(), run)


def stage_urls(stream: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append the URL topic's url, classification or reject reason to the table ``decoded_urls``."""
    return _stage(_url_stream(stream), run, "decoded_urls")


def staged_urls(reader, run: StreamRun) -> DataFrame:
    """Accepted rows of ``decoded_urls``; ``reader`` is ``spark.read`` or ``spark.readStream``."""
    schema = f"{_STAGED_KEY}, reason string, url string, classification string, raw string, status string"
    return reader.schema(schema).parquet(run.table("decoded_urls")).where("status = 'accepted'").drop("reason", "raw", "status")


def stage_message_links(stream: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append the URLs that mail messages carry to the table ``message_links``, exactly once."""
    writer = I.message_urls(stream, keep_time=True).drop("recipients").writeStream.format("parquet")
    writer = writer.option("path", run.table("message_links")).option("checkpointLocation", f"{run.checkpoint_path}-links")
    writer = writer.trigger(availableNow=True) if run.available_now else writer.trigger(processingTime=run.interval)
    return _finish(writer.start(), run)


def correlate_staged(spark: SparkSession, run: StreamRun, window: int = R.HOUR) -> DataFrame:
    """Match the staged message links with the staged URL reports; see ``reports.match_links``."""
    links = spark.read.schema(f"{_STAGED_KEY}, url string, messageId string").parquet(run.table("message_links"))
    return R.match_links(links.fillna("", ["messageId"]), staged_urls(spark.read, run), window)


def count_event_hours(stream: DataFrame, run: StreamRun, lateness: int = state.DAY, topics: tuple[str, ...] = MONITORED_TOPICS) -> StreamingQuery:
    """Per batch: count the events of ``topics`` by the hour they happened (``event_hours``).

    An event that happened more than ``lateness`` microseconds before its record arrived
    counts as late.  Each batch adds its own counts, so no state is kept and no event is
    ever too late to be reported; ``event_hours`` adds the batches up.
    """
    decoded = _slim(I.decoded_records(stream.where(F.col("topic").isin(*topics))), {"event_time": F.col("ev.event_time")})

    def process(batch: DataFrame, batch_id: int) -> None:
        happened = F.coalesce("event_time", "timestamp")
        hour = F.timestamp_micros((F.floor(F.unix_micros(happened) / R.HOUR) * R.HOUR).cast("long"))
        late = F.unix_micros(happened) < F.unix_micros("timestamp") - lateness
        hours = keep_rows(batch, F.col("reason").isNull()).select("topic", hour.alias("hour"), late.alias("late"))
        _write_batch(hours.groupBy("topic", "hour", "late").agg(F.count(F.lit(1)).alias("events")), run, "event_hours", batch_id)
        _counted(run, batch_id, None)

    return _finish(_start(decoded, process, run, "count_event_hours"), run)


def event_hours(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Events by topic, hour and whether they were late, over all batches so far."""
    counts = read_batches(spark, run, "event_hours", "topic string, hour timestamp, late boolean, events bigint")
    return counts.groupBy("topic", "hour", "late").agg(F.sum("events").alias("events"))


def alert_on_new_domains(spark: SparkSession, rules: SuffixRules, run: StreamRun, silence: int = state.DAY) -> StreamingQuery:
    """Report staged URL rows whose registrable domain is new or returns after ``silence`` microseconds (``alerts``)."""
    # Python processors need this store.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", state.STORE)
    rows = FE.split_urls(staged_urls(spark.readStream, run), rules)

    def process(alerts: DataFrame, batch_id: int) -> None:
        _write_batch(alerts, run, "alerts", batch_id)
        _counted(run, batch_id, None)

    own = replace(run, checkpoint=f"{run.checkpoint_path}-alerts")
    return _finish(_start(state.alert_on_new_domains(rows, silence), process, own, "alert_on_new_domains"), run)


_EVENT_SCHEMA = "type string, uuid string, host string, event_time timestamp, data string"


def stage_events(stream: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append the events of all topics, or why they were rejected, to the table ``decoded_events``."""
    return _stage(_slim(I.decoded_records(stream), I.event_fields()), run, "decoded_events")


def drop_repeated_events(spark: SparkSession, run: StreamRun, limit: int = state.DAY) -> StreamingQuery:
    """Pass staged events on (``events``) unless the same event came at most ``limit`` microseconds before."""
    # Python processors need this store.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", state.STORE)
    schema = f"{_STAGED_KEY}, reason string, {_EVENT_SCHEMA}, raw string, status string"
    staged = spark.readStream.schema(schema).parquet(run.table("decoded_events")).where("status = 'accepted'")

    def process(events: DataFrame, batch_id: int) -> None:
        _write_batch(events, run, "events", batch_id)
        _counted(run, batch_id, None)

    own = replace(run, checkpoint=f"{run.checkpoint_path}-repeats")
    return _finish(_start(state.drop_repeated_events(staged, limit), process, own, "drop_repeated_events"), run)


# ---------------------------------------------------------------- clustering streams


def _slim(decoded: DataFrame, fields: dict) -> DataFrame:
    """Only what a batch needs: the key, the good row's fields, and a reject's raw text.

    The decode is declared once on the stream, so each micro-batch only plans
    it; jobs cache this projection per batch, which keeps Spark from turning
    every decoded event body back into JSON text.
    """
    bad = F.col("reason").isNotNull()
    return decoded.select(
        *I.RECORD_KEY, "timestamp", "reason",
        *[F.when(~bad, col).alias(name) for name, col in fields.items()],
        F.when(bad, F.make_valid_utf8(F.col("value").cast("string"))).alias("raw"),
    )


def _rejects(slim: DataFrame) -> DataFrame:
    return keep_rows(slim, F.col("reason").isNotNull()).select(
        F.col("topic").alias("source"),
        F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("ref"),
        "raw",
        "reason",
    )


def _url_stream(stream: DataFrame) -> DataFrame:
    """URL-topic records decoded to url and classification, or a reject reason."""
    decoded = I.decoded_url_records(stream.where(F.col("topic") == URL_TOPIC))
    return _slim(decoded, {"url": F.col("u.url"), "classification": F.col("u.classification")})


def _url_batch_rows(batch: DataFrame, rules: SuffixRules) -> tuple[DataFrame, DataFrame, DataFrame]:
    slim = batch.persist(StorageLevel.MEMORY_AND_DISK)
    good = keep_rows(slim, F.col("reason").isNull()).select(*I.RECORD_KEY, "timestamp", "url", "classification")
    return FE.build_url_records(good, rules), _rejects(slim), slim


def _joined_stream(stream: DataFrame) -> DataFrame:
    """Joined-topic records decoded to url, classification and messageId, or a reject reason."""
    return _slim(
        I.joined_message_records(stream.where(F.col("topic") == JOINED_TOPIC)),
        {"url": F.col("u.url"), "classification": F.col("u.classification"), "messageId": F.col("m.messageId")},
    )


def _joined_batch_rows(batch: DataFrame, rules: SuffixRules) -> tuple[DataFrame, DataFrame, DataFrame]:
    joined = batch.persist(StorageLevel.MEMORY_AND_DISK)
    good = keep_rows(joined, F.col("reason").isNull()).select(*I.RECORD_KEY, "timestamp", "url", "classification", "messageId")
    return FE.build_url_message_records(good, rules), _rejects(joined), joined


def featurize_joined_stream(stream: DataFrame, rules: SuffixRules, run: StreamRun) -> StreamingQuery:
    """Per batch: decode and featurize joined-topic records (``features``), rejects to ``rejects``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        records, bad, joined = _joined_batch_rows(batch, rules)
        _write_batch(records, run, "features", batch_id)
        _write_batch(bad, run, "rejects", batch_id)
        joined.unpersist()
        _counted(run, batch_id, None)

    return _finish(_start(_joined_stream(stream), process, run, "featurize_joined_stream"), run)


def featurize_url_stream(stream: DataFrame, rules: SuffixRules, run: StreamRun) -> StreamingQuery:
    """Per batch: decode and featurize URL-topic records (``features``), rejects to ``rejects``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        records, bad, slim = _url_batch_rows(batch, rules)
        _write_batch(records.drop("timestamp"), run, "features", batch_id)
        _write_batch(bad, run, "rejects", batch_id)
        slim.unpersist()
        _counted(run, batch_id, None)

    return _finish(_start(_url_stream(stream), process, run, "featurize_url_stream"), run)


def cluster_url_stream(
    stream: DataFrame,
    rules: SuffixRules,
    run: StreamRun,
    k: int = C.DEFAULT_K,
    max_iter: int = C.STREAM_MAX_ITER,
    preview_rows: int = 20,
) -> StreamingQuery:
    """Per batch: featurize URL records, fit a fresh k-means on that batch alone and label it.

    Writes ``clusters`` (labelled rows), ``batches`` (rows and whether a model
    was fitted) and ``rejects``.  A batch without usable rows fits nothing.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        records, bad, slim = _url_batch_rows(batch, rules)
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
        rows = records.count()
        _write_batch(bad, run, "rejects", batch_id)
        if rows > 0:
            labelled = C.cluster_hashed(records, k=k, max_iter=max_iter).select(
                *I.RECORD_KEY, "id", "url", "classification", "cluster"
            )
            _write_batch(labelled, run, "clusters", batch_id)
            labelled.orderBy(*I.RECORD_KEY).show(preview_rows)
        else:
            print(f"batch {batch_id}: no URL rows, nothing to cluster")
        spark = batch.sparkSession
        report = spark.createDataFrame([(rows, rows > 0)], "rows bigint, fitted boolean")
        _write_batch(report, run, "batches", batch_id)
        records.unpersist()
        slim.unpersist()
        _counted(run, batch_id, rows)

    return _finish(_start(_url_stream(stream), process, run, "cluster_url_stream"), run)


def replay_url_topic(
    spark: SparkSession, log_path: str, run: StreamRun, since: str | None = None, max_records: int | None = None
) -> StreamingQuery:
    """Read the URL topic of a topic log again from the moment ``since`` (``urls``, ``rejects``), to catch up after an outage.

    A batch holds at most ``max_records`` records, rejected ones included.  The moment
    counts only for a job without a checkpoint; a restarted one goes on where it stopped.
    """
    register_topic_log(spark)
    options = {"path": log_path, "topic": URL_TOPIC, "startingTimestamp": since, "maxRecordsPerTrigger": max_records}
    records = spark.readStream.format("topic_log").options(**{k: v for k, v in options.items() if v is not None}).load()

    def process(batch: DataFrame, batch_id: int) -> None:
        slim = batch.persist(StorageLevel.MEMORY_AND_DISK)
        good = keep_rows(slim, F.col("reason").isNull())
        urls = good.select(*I.RECORD_KEY, string_hash("`url`").alias("id"), "url", "classification")
        _write_batch(urls, run, "urls", batch_id)
        _write_batch(_rejects(slim), run, "rejects", batch_id)
        slim.unpersist()
        _counted(run, batch_id, None)

    return _drain_or_run(_url_stream(records), process, run, "replay_url_topic")


def _drain_or_run(stream: DataFrame, process: Callable[[DataFrame, int], None], run: StreamRun, name: str) -> StreamingQuery:
    """Like ``_start`` and ``_finish`` for sources that plan one batch at a time: they are drained batch by batch."""
    if not run.available_now:
        return _start(stream, process, run, name)
    query = _start(stream, process, replace(run, available_now=False, interval=None), name)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def label_url_stream(stream: DataFrame, rules: SuffixRules, model_path: str, run: StreamRun) -> StreamingQuery:
    """Label URL-topic records with the k-means model saved at ``model_path`` (``clusters``, ``rejects``).

    Nothing is fitted on the stream, so a cluster number means the same in every
    batch and after a restart.
    """
    model = KMeansModel.load(model_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        records, bad, slim = _url_batch_rows(batch, rules)
        labelled = C.label_hashed(records, model).select(*I.RECORD_KEY, "id", "url", "classification", "cluster")
        _write_batch(labelled, run, "clusters", batch_id)
        _write_batch(bad, run, "rejects", batch_id)
        slim.unpersist()
        _counted(run, batch_id, None)

    return _finish(_start(_url_stream(stream), process, run, "label_url_stream"), run)


def flag_known_threats(stream: DataFrame, stored: DataFrame, run: StreamRun) -> StreamingQuery:
    """Flag mail messages that carry a URL of the ``stored`` documents (``flags``).

    URLs are compared by their exact-match key, so scheme, user, port, host case
    and one trailing slash do not hide a known one.  The stored documents are
    reduced to one row per key before the stream starts.
    """
    known = materialize(
        stored.select(tidy_url(F.col("url")).alias("tidy"), "createdAt")
        .where("tidy <> ''")
        .groupBy("tidy")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("createdAt").alias("first_stored"))
    )
    carried = I.message_urls(stream)

    def process(batch: DataFrame, batch_id: int) -> None:
        urls = batch.persist(StorageLevel.MEMORY_AND_DISK)
        flags = urls.withColumn("tidy", tidy_url(F.col("url"))).join(known, "tidy").drop("tidy")
        _write_batch(flags, run, "flags", batch_id)
        urls.unpersist()
        _counted(run, batch_id, None)

    return _finish(_start(carried, process, run, "flag_known_threats"), run)


def cluster_joined_stream(
    stream: DataFrame,
    rules: SuffixRules,
    store: ThreatStore,
    run: StreamRun,
    k: int = C.DEFAULT_K,
    max_iter: int = C.STREAM_MAX_ITER,
) -> StreamingQuery:
    """Per batch: cluster new URL-and-message records on their own and upsert them into ``store``.

    A batch that is replayed after a failure puts the same documents in the same places.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        records, bad, joined = _joined_batch_rows(batch, rules)
        _write_batch(bad, run, "rejects", batch_id)
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
        rows = records.count()
        if rows > 0:
            labelled = C.cluster_hashed(records, k=k, max_iter=max_iter)
            store.upsert(J.store_documents(labelled), list(J.RECORD_ORDER))
        else:
            print(f"batch {batch_id}: no URL-and-message rows, nothing to cluster or store")
        spark = batch.sparkSession
        _write_batch(spark.createDataFrame([(rows, rows > 0)], "rows bigint, fitted boolean"), run, "batches", batch_id)
        records.unpersist()
        joined.unpersist()
        _counted(run, batch_id, rows)

    return _finish(_start(_joined_stream(stream), process, run, "cluster_joined_stream"), run)
