"""Threat reports and the keyed store, against plain-Python counts."""

from __future__ import annotations

import re
import shutil
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import reference_rules as ref
from threatlens.operators import ingest as I
from threatlens.operators.store import ThreatStore
from threatlens.plans import queries as Q
from threatlens.sources import tables as TB


def _topic_rows(spark, tables):
    return I.url_topic_rows(TB.read_wire_records(spark, tables)).collect()


def _expected_store(spark, tables, new_docs, order):
    store = {r.id: tuple(r) for r in TB.read_threat_store(spark, tables).collect()}
    latest = {}
    for d in new_docs:
        if d.id not in latest or order(d) > order(latest[d.id]):
            latest[d.id] = d
    for i, d in latest.items():
        store[i] = (d.id, d.url, d.classification, d.cluster, d.messageId, d.createdAt)
    return store


def test_upsert_replaces_by_latest_record(spark, tables):
    assert Q.to_stored_threats(spark, tables).columns == [
        "topic", "partition", "offset", "id", "url", "classification", "cluster", "messageId", "createdAt"
    ]
    docs = Q._stored_threats(spark, tables).collect()
    assert {d.createdAt for d in docs} <= {"2016-10-22T00:00:00"}
    assert all(d.id == ref.string_hash(d.url + d.messageId) for d in docs)
    want = _expected_store(spark, tables, docs, lambda d: (d.timestamp, d.partition, d.offset))
    got = {r.id: tuple(r) for r in Q.upsert_threats(spark, tables).collect()}
    assert got == want


def test_backfill_and_replay_keep_other_documents(spark, tables):
    stored = {r.id: tuple(r) for r in TB.read_threat_store(spark, tables).collect()}
    feed_ids = {}
    for r in sorted(Q.extract_url_threats(spark, tables).collect(), key=lambda r: (r.file_name, r.line_no)):
        feed_ids[ref.string_hash(r.url)] = (r.url, r.classification)
    got = {r.id: r for r in Q.backfill_feed_to_store(spark, tables).collect()}
    assert set(got) == set(stored) | set(feed_ids)
    for i, row in got.items():
        if i in feed_ids:
            assert (row.url, row.classification, row.messageId) == (*feed_ids[i], "")
            assert 0 <= row.cluster < 20 and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", row.createdAt)
        else:
            assert tuple(row) == stored[i]
    replay = {r.id: r for r in Q.replay_joined_topic_batch(spark, tables).collect()}
    new = {}
    records = I.extract_url_messages(TB.read_wire_records(spark, tables), keep_time=True).collect()
    for r in sorted(records, key=lambda r: (r.timestamp, r.partition, r.offset)):
        new[ref.string_hash(r.url + r.messageId)] = (r.url, r.classification, r.messageId)
    assert set(replay) == set(stored) | set(new)
    for i, row in replay.items():
        if i in new:
            assert (row.url, row.classification, row.messageId) == new[i]
        else:
            assert tuple(row) == stored[i]


def test_find_id_collisions(spark, tables):
    pairs = defaultdict(set)
    for r in Q.build_url_message_records(spark, tables).collect():
        pairs[r.id].add((r.url, r.messageId))
    for r in TB.read_threat_store(spark, tables).collect():
        pairs[r.id].add((r.url, r.messageId or ""))
    want = {i: (len(p), min(u for u, _ in p)) for i, p in pairs.items() if len(p) >= 2}
    got = {r.id: (r.pairs, r.example_url) for r in Q.find_id_collisions(spark, tables).collect()}
    assert got == want


# Made-up store documents, with the order in which they came.
STORED = "id long, url string, classification string, cluster int, messageId string, createdAt string, seq long"


def _stored(store) -> list[tuple]:
    return sorted(tuple(r) for r in store.read().collect())


def test_upserts_replace_documents_with_the_same_id(spark, tmp_path):
    store = ThreatStore(spark, str(tmp_path / "store"))
    assert not store.exists()
    first = [(1, "a", "phish", 0, None, "2016-09-01T00:00:00", 0), (2, "b", "spam", 1, "", "2016-09-01T00:00:00", 0)]
    store.initialize(spark.createDataFrame(first, STORED))
    assert store.exists()
    new = [(2, "b2", "spam", 3, "m", "t1", 1), (2, "b3", "spam", 4, "m", "t1", 2), (3, "c", "x", 5, "", "t1", 1)]
    want = [(1, "a", "phish", 0, None, "2016-09-01T00:00:00"), (2, "b3", "spam", 4, "m", "t1"), (3, "c", "x", 5, "", "t1")]
    for _ in range(2):
        store.upsert(spark.createDataFrame(new, STORED), ["seq"])
        assert _stored(store) == want
    store.upsert(spark.createDataFrame([], STORED), ["seq"])
    assert _stored(ThreatStore(spark, str(tmp_path / "store"))) == want
    # Documents can be replaced by ones that are computed from the store itself.
    store.upsert(store.read().withColumn("cluster", F.lit(9)), ["createdAt"])
    assert [row[:3] + (9,) + row[4:] for row in want] == _stored(store)


def test_an_upsert_that_stops_is_finished_by_the_next_use(spark, tmp_path, monkeypatch):
    rows = [(n, f"u{n}", "x", 0, "", "t0", 0) for n in range(100)]
    newer = [(n, f"new{n}", "y", 1, "", "t1", 1) for n in range(90, 110)]
    want = sorted([row[:-1] for row in rows[:90]] + [row[:-1] for row in newer])
    store = ThreatStore(spark, str(tmp_path / "store"))
    store.initialize(spark.createDataFrame(rows, STORED))

    def stop(self):
        # Spark deletes a partition before it puts the new one in its place.
        shutil.rmtree(next((tmp_path / "store/documents").glob("part=*")))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ThreatStore, "_replace_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.upsert(spark.createDataFrame(newer + [(n, f"u{n}", "x", 0, "", "t0", 0) for n in range(90)], STORED), ["seq"])
    assert _stored(ThreatStore(spark, str(tmp_path / "store"))) == want
    # A stop before everything is staged leaves the store as it was.
    (tmp_path / "store/staged/_SUCCESS").unlink()
    (tmp_path / "store/staged/_DONE").unlink()
    assert _stored(ThreatStore(spark, str(tmp_path / "store"))) == want


def test_recluster_store_changes_only_clusters(spark, data_root):
    base = str(data_root / "odd")
    before = TB.read_threat_store(spark, base)
    after = Q.recluster_store(spark, base)
    rest = ["id", "url", "classification", "messageId", "createdAt"]
    assert Counter(after.select(rest).collect()) == Counter(before.select(rest).collect())
    clusters = defaultdict(set)
    for r in after.collect():
        clusters[r.url, r.classification].add(r.cluster)
    assert all(len(c) == 1 and 0 <= min(c) < 20 for c in clusters.values())


def _merged(reports: dict[str, list[tuple[str, str]]]) -> dict[str, tuple]:
    threats = defaultdict(list)
    for source, rows in reports.items():
        for url, label in rows:
            if ref.tidy(url):
                threats[ref.tidy(url)].append((url, label, source))
    merged = {}
    for tidy, found in threats.items():
        labels, sources, urls = Counter(r[1] for r in found), Counter(r[2] for r in found), {r[0] for r in found}
        merged[tidy] = (min(urls), min(labels, key=lambda label: (-labels[label], label)), len(urls), *(sources[name] for name in reports))
    return merged
