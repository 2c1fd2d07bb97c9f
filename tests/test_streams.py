"""Stream jobs replayed from capture files: same rows as the batch transforms, exactly once."""

from __future__ import annotations

import json
import os
import random
import shutil
import tempfile
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import reference_rules as ref
from threatlens.functions.urls import tidy_url
from threatlens.operators import features as FE
from threatlens.operators import ingest as I
from threatlens.operators.common import materialize
from threatlens.operators.domains import SuffixRules
from threatlens.plans import jobs as J
from threatlens.plans import queries as Q
from threatlens.sources import tables as TB
from threatlens.streaming import feed_files as FF
from threatlens.streaming import jobs as S

ORDER = ["timestamp", "partition", "offset"]


@pytest.fixture(scope="module")
def capture(spark, data_root):
    """Capture files of the odd tables: three time slices with an empty file between them."""
    base = str(data_root / "odd")
    wire = TB.read_wire_records(spark, base)
    folder = tempfile.mkdtemp(prefix="capture-")
    bounds = wire.selectExpr("percentile_approx(unix_micros(timestamp), array(0.3, 0.7)) AS q").first()["q"]
    micros = F.unix_micros("timestamp")
    slices = [micros <= bounds[0], F.lit(False), (micros > bounds[0]) & (micros <= bounds[1]), micros > bounds[1]]
    for i, cond in enumerate(slices):
        tmp = f"{folder}/tmp-{i}"
        wire.where(cond).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        dest = f"{folder}/files/capture-{i}.parquet"
        os.makedirs(f"{folder}/files", exist_ok=True)
        os.rename(f"{tmp}/{part}", dest)
        os.utime(dest, (1_000_000 + i, 1_000_000 + i))
    return base, f"{folder}/files"


def _run(label):
    return S.StreamRun(out_dir=tempfile.mkdtemp(prefix=f"{label}-"), available_now=True)


def test_mirror_and_monitor(spark, capture):
    base, files = capture
    wire = TB.read_wire_records(spark, base)
    run = _run("mirror")
    S.mirror_topics(S.capture_stream(spark, files), run)
    got = spark.read.parquet(run.table("records")).select("topic", "partition", "offset").collect()
    want = wire.where(F.col("topic").isin(*TB.MONITORED_TOPICS)).select("topic", "partition", "offset").collect()
    assert sorted(got) == sorted(want)

    run = _run("monitor")
    S.monitor_topics(S.capture_stream(spark, files), run)
    docs = S.read_batches(spark, run, "docs", "topic string, partition int, offset bigint, ok boolean, doc_type string, doc string")
    batch_docs = I.parse_payloads(wire)
    assert sorted(docs.drop("batch_id").collect()) == sorted(batch_docs.collect())
    counts = S.read_batches(spark, run, "batch_counts", "records bigint").collect()
    assert len(counts) == 4 and sum(r.records for r in counts) == len(want)
    assert 0 in [r.records for r in counts]


def test_features_stream_equals_batch(spark, capture):
    base, files = capture
    rules = SuffixRules(TB.read_suffix_rules(spark, base))
    run = _run("features")
    S.featurize_url_stream(S.capture_stream(spark, files), rules, run)
    cols = ["topic", "partition", "offset", "id", "url", "domainHash", "hostnameHash", "pathHash", "classification", "classificationHash"]
    streamed = S.read_batches(spark, run, "features", ", ".join(f"{c} {t}" for c, t in [
        ("topic", "string"), ("partition", "int"), ("offset", "bigint"), ("id", "bigint"), ("url", "string"),
        ("domainHash", "bigint"), ("hostnameHash", "bigint"), ("pathHash", "bigint"),
        ("classification", "string"), ("classificationHash", "bigint")]))
    assert sorted(streamed.select(*cols).collect()) == sorted(Q.build_url_records(spark, base).select(*cols).collect())


def test_cluster_url_stream_fits_each_batch(spark, capture):
    base, files = capture
    rules = SuffixRules(TB.read_suffix_rules(spark, base))
    run = _run("url-clusters")
    S.cluster_url_stream(S.capture_stream(spark, files), rules, run)
    rows = S.read_batches(spark, run, "clusters", "topic string, partition int, offset bigint, id bigint, url string, classification string, cluster int").collect()
    batches = S.read_batches(spark, run, "batches", "rows bigint, fitted boolean").collect()
    assert sum(b.rows for b in batches) == len(rows) == Q.build_url_records(spark, base).count()
    assert any(not b.fitted for b in batches) and all(b.fitted == (b.rows > 0) for b in batches)
    assert all(0 <= r.cluster < 20 for r in rows)


def test_joined_stream_restart_matches_uninterrupted_run(spark, capture):
    base, files = capture
    rules = SuffixRules(TB.read_suffix_rules(spark, base))
    initial = TB.read_threat_store(spark, base)

    run = _run("joined")
    store = J.open_store(spark, run.table("store"), initial)
    S.cluster_joined_stream(S.capture_stream(spark, files), rules, store, run)
    uninterrupted = store.read()

    run2 = _run("joined-restart")
    store2 = J.open_store(spark, run2.table("store"), initial)
    state = {"stopped": False}

    def stop_once(batch_id, rows):
        if batch_id == 2 and not state["stopped"]:
            state["stopped"] = True
            raise RuntimeError("stop during batch 2")

    run2.on_batch = stop_once
    with pytest.raises(Exception):
        S.cluster_joined_stream(S.capture_stream(spark, files), rules, store2, run2)
    run2.on_batch = None
    S.cluster_joined_stream(S.capture_stream(spark, files), rules, store2, run2)
    restarted = store2.read()

    key = ["id", "url", "classification", "messageId"]
    assert sorted(restarted.select(*key).collect()) == sorted(uninterrupted.select(*key).collect())
    batch = Q.replay_joined_topic_batch(spark, base)
    assert sorted(restarted.select(*key).collect()) == sorted(batch.select(*key).collect())


def test_known_threats_are_flagged_by_exact_match_key(spark, capture):
    base, files = capture
    run = _run("flags")
    stored = TB.read_threat_store(spark, base)
    S.flag_known_threats(S.capture_stream(spark, files), stored, run)
    schema = "topic string, partition int, offset bigint, url string, messageId string, recipients int, documents bigint, first_stored string"
    got = S.read_batches(spark, run, "flags", schema).drop("batch_id").collect()
    known = {}
    for r in stored.select("createdAt", tidy_url(F.col("url")).alias("tidy")).collect():
        known.setdefault(r.tidy, []).append(r.createdAt)
    carried = I.message_urls(TB.read_wire_records(spark, base)).withColumn("tidy", tidy_url(F.col("url"))).collect()
    want = [(*r[:6], len(known[r.tidy]), min(known[r.tidy])) for r in carried if r.tidy and r.tidy in known]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_feed_files_are_loaded_once_with_their_line_numbers(spark, tmp_path):
    # Made-up feed lines; the long file is read by several tasks.
    event = '{"type":"UrlFeed","uuid":"u","host":"h","timestamp":null,"data":{"url":"http://a.test/%d","classification":["phish"]}}'
    folder = tmp_path / "feed"
    folder.mkdir()
    long = ["" if i % 7 == 0 else event % i for i in range(1, 3001)]
    (folder / "long.jsonl").write_text("\n".join(long) + "\n")
    run = _run("feed-files")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        FF.load_new_feed_files(spark, str(folder), run)
        (folder / "late.jsonl").write_bytes(f"{event % 1}\r\n\r\n{event % 3}".encode())
        FF.load_new_feed_files(spark, str(folder), run)
        FF.load_new_feed_files(spark, str(folder), run)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.url) for r in FF.loaded_urls(spark, run).collect())
    want = [("late.jsonl", i, f"http://a.test/{i}") for i in (1, 3)]
    want += [("long.jsonl", i, f"http://a.test/{i}") for i in range(1, 3001) if i % 7]
    assert got == want
    assert FF.loaded_rejects(spark, run).count() == 3000 // 7 + 1


def test_topic_events_match_the_rules(spark, capture):
    base, files = capture
    run = _run("events")
    S.append_topic_events(S.capture_stream(spark, files), run)
    schema = "topic string, partition int, offset bigint, type string, uuid string, host string, event_time timestamp, data string"
    want, records = {}, TB.read_wire_records(spark, base).where(F.col("topic") == TB.URL_TOPIC).collect()
    for r in records:
        try:
            want[r.partition, r.offset] = ref.decode(ref.unwrap(r.value))
        except ref.Reject:
            pass
    rows = S.read_batches(spark, run, "events", schema).collect()
    assert {(r.partition, r.offset) for r in rows} == set(want)
    for r in rows:
        event = want[r.partition, r.offset]
        assert (r.type, r.uuid, r.host, r.event_time) == (event["type"], event["uuid"], event["host"], event["event_time"])
        assert (json.loads(r.data) if r.data is not None else None) == event["data"]
    rejects = S.read_batches(spark, run, "rejects", "source string, ref string, raw string, reason string")
    assert len(rows) + rejects.count() == len(records)


def test_new_and_returning_domains_raise_alerts(spark, capture, tmp_path):
    """The files arrive in two runs, so the second one needs what the first one left in the state store."""
    base, files = capture
    rules = SuffixRules(TB.read_suffix_rules(spark, base))
    run, arrived = _run("alerts"), tmp_path / "arrived"
    arrived.mkdir()
    for names in (["capture-0.parquet", "capture-1.parquet"], ["capture-2.parquet", "capture-3.parquet"]):
        for name in names:
            shutil.copy2(f"{files}/{name}", arrived / name)
        S.stage_urls(S.capture_stream(spark, str(arrived)), run)
        S.alert_on_new_domains(spark, rules, run)
    schema = "topic string, partition int, offset bigint, domainname string, url string, seen_at timestamp, last_seen timestamp"
    got = {(r.partition, r.offset): (r.domainname, r.url, r.seen_at, r.last_seen) for r in S.read_batches(spark, run, "alerts", schema).collect()}

    rows = FE.split_urls(materialize(I.url_topic_rows(TB.read_wire_records(spark, base))), rules).collect()
    want, last = {}, {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        before = last.get(r.domainname)
        if before is None or r.timestamp - before > timedelta(days=1):
            want[r.partition, r.offset] = (r.domainname, r.url, r.timestamp, before)
        last[r.domainname] = r.timestamp
    assert got == want
    assert any(row[3] for row in want.values())


def test_events_count_in_the_hour_they_happened(spark, capture):
    base, files = capture
    run, want = _run("hours"), Counter()
    S.count_event_hours(S.capture_stream(spark, files), run)
    for r in TB.read_wire_records(spark, base).where(F.col("topic").isin(*TB.MONITORED_TOPICS)).collect():
        try:
            happened = ref.decode(ref.unwrap(r.value))["event_time"] or r.timestamp
        except ref.Reject:
            continue
        late = happened < r.timestamp - timedelta(days=1)
        want[r.topic, happened.replace(minute=0, second=0, microsecond=0), late] += 1
    assert {(r.topic, r.hour, r.late): r.events for r in S.event_hours(spark, run).collect()} == want
    assert {late for _, _, late in want} == {True, False}


def test_repeated_events_pass_once(spark, capture, tmp_path):
    """The files arrive in two runs; each record is sent a second and a third time, near and far from the first."""
    base, files = capture
    run, arrived, records = _run("repeats"), tmp_path / "arrived", []
    arrived.mkdir()
    for number in range(4):
        # Made-up repeats: the last file brings part of the first one again.
        batch = spark.read.parquet(f"{files}/capture-{number}.parquet")
        if number == 3:
            last = batch.agg(F.max("timestamp")).first()[0]
            again = spark.read.parquet(f"{files}/capture-0.parquet").withColumn("offset", F.col("offset") + 1_000_000)
            for hours in (1, 20, 60):
                moved = again.withColumns({"timestamp": F.lit(last + timedelta(hours=hours)), "offset": F.col("offset") + hours})
                batch = batch.union(moved)
        records += batch.collect()
        batch.coalesce(1).write.parquet(str(tmp_path / f"part-{number}"))
        part = next((tmp_path / f"part-{number}").glob("*.parquet"))
        shutil.copy(part, arrived / f"{number}.parquet")
        os.utime(arrived / f"{number}.parquet", (1_000_000 + number, 1_000_000 + number))
        if number in (1, 3):
            S.stage_events(S.capture_stream(spark, str(arrived)), run)
            S.drop_repeated_events(spark, run, limit=36 * 3_600_000_000)
    schema = "topic string, partition int, offset bigint, type string, uuid string, host string, event_time timestamp, data string"
    got = S.read_batches(spark, run, "events", schema).collect()

    want, last, dropped = Counter(), {}, 0
    for r in sorted(records, key=lambda r: (r.timestamp, r.partition, r.offset)):
        try:
            event = ref.decode(ref.unwrap(r.value))
        except ref.Reject:
            continue
        key = (r.topic, event["uuid"])
        if event["uuid"] is None or key not in last or r.timestamp - last[key] > timedelta(hours=36):
            want[r.topic, r.partition, r.offset, event["uuid"], event["event_time"]] += 1
        else:
            dropped += 1
        last[key] = r.timestamp
    assert Counter((r.topic, r.partition, r.offset, r.uuid, r.event_time) for r in got) == want
    assert dropped
