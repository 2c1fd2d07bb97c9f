"""Decoding of feed lines and bus records, checked row by row against plain-Python rules."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import Row

from tests import reference_rules as ref
from pyspark.sql import functions as F

from threatlens.operators import ingest as I
from threatlens.plans import queries as Q
from threatlens.sources import tables as TB


def _feed(spark, tables):
    return TB.read_feed_lines(spark, tables)


def _wire(spark, tables):
    return TB.read_wire_records(spark, tables)


def test_decode_events_matches_rules(spark, tables):
    feed = _feed(spark, tables)
    lines = {(r.file_name, r.line_no): r.line for r in feed.collect()}
    got = {(r.file_name, r.line_no): r for r in I.decode_events(feed).collect()}
    assert set(got) == set(lines)
    for key, line in lines.items():
        row = got[key]
        try:
            want = ref.decode(line)
        except ref.Reject:
            assert row.ok is False, (key, line)
            assert row.type is None and row.data is None and row.event_time is None
            continue
        assert row.ok is True, (key, line)
        assert (row.type, row.uuid, row.host) == (want["type"], want["uuid"], want["host"])
        assert row.event_time == want["event_time"], (key, line)
        assert (json.loads(row.data) if row.data is not None else None) == want["data"]


def test_extract_url_threats_matches_rules(spark, tables):
    feed = _feed(spark, tables)
    want = {}
    for r in feed.collect():
        try:
            event = ref.decode(r.line)
            want[(r.file_name, r.line_no)] = ref.url_and_label(event["data"])
        except ref.Reject:
            pass
    got = {(r.file_name, r.line_no): (r.url, r.classification) for r in I.extract_url_threats(feed).collect()}
    assert got == want


def test_repair_double_encoded_unwraps_one_level(spark, tables):
    feed = _feed(spark, tables)
    rows = {(r.file_name, r.line_no): r for r in I.repair_double_encoded(feed).collect()}
    for r in feed.collect():
        out = rows[(r.file_name, r.line_no)]
        try:
            value = ref.loads(r.line.strip(ref.SPACE))
        except ValueError:
            value = None
        if isinstance(value, str):
            assert out.wrapped and out.repaired == value
        else:
            assert not out.wrapped and out.repaired == r.line


def test_unwrap_envelopes_matches_rules(spark, tables):
    wire = _wire(spark, tables)
    got = {(r.topic, r.partition, r.offset): r for r in I.unwrap_envelopes(wire).collect()}
    assert len(got) == wire.count()
    for r in wire.collect():
        out = got[(r.topic, r.partition, r.offset)]
        try:
            want = ref.unwrap(r.value)
        except ref.Reject:
            assert out.ok is False and out.event is None
            continue
        assert out.ok is True and out.event == want


def test_joined_records_match_rules(spark, tables):
    wire = _wire(spark, tables)
    joined = [r for r in wire.collect() if r.topic == TB.JOINED_TOPIC]
    split = {(r.topic, r.partition, r.offset): r for r in I.split_joined_events(wire).collect()}
    messages = {(r.topic, r.partition, r.offset): r for r in I.extract_url_messages(wire).collect()}
    assert len(split) == len(joined)
    expected_messages = {}
    for r in joined:
        key = (r.topic, r.partition, r.offset)
        try:
            ue, me = ref.split_joined(ref.unwrap(r.value))
        except ref.Reject:
            assert split[key].ok is False and split[key].url_event is None
            continue
        assert split[key].ok is True
        assert (json.loads(split[key].url_event) if split[key].url_event else None) == ue
        assert (json.loads(split[key].message_event) if split[key].message_event else None) == me
        try:
            expected_messages[key] = ref.url_message(ref.unwrap(r.value))
        except ref.Reject:
            pass
    got = {k: (v.url, v.classification, v.messageId) for k, v in messages.items()}
    assert got == expected_messages


def test_quarantine_lists_every_reject_once(spark, tables):
    feed, wire = _feed(spark, tables), _wire(spark, tables)
    rejects = I.quarantine_bad_events(feed, wire).collect()
    refs = [(r.source, r.ref) for r in rejects]
    assert len(refs) == len(set(refs))
    accepted = I.extract_url_threats(feed).count()
    assert sum(1 for s, _ in refs if s == "feed") + accepted == feed.count()
    assert all(r.reason for r in rejects)
    counts = {r.source: r for r in I.reject_reason_counts(feed, wire).collect()}
    assert counts["feed"].total == feed.count()
    assert counts["feed"].rejected == sum(1 for s, _ in refs if s == "feed")


def test_strict_decode_names_the_first_bad_line(spark, tables):
    with pytest.raises(I.BadFeedLine, match=r":\d+"):
        I.decode_events_strict(_feed(spark, tables))


def test_strict_decode_passes_clean_feed(spark):
    # Made-up feed lines for the test.
    lines = [
        Row(file_name="f", line_no=1, line='{"type":"UrlFeed","data":{"url":"http://a.example.com/x","classification":["phish"]}}'),
        Row(file_name="f", line_no=2, line='"{\\"data\\":{\\"classification\\":[\\"spam\\",\\"x\\"]}}"'),
    ]
    feed = spark.createDataFrame(lines)
    got = sorted(tuple(r) for r in I.decode_events_strict(feed).collect())
    assert got == [("f", 1, "http://a.example.com/x", "phish"), ("f", 2, "", "spam")]


ODD_LINES = [
    # Made-up lines covering the decoding rules.
    ("  \t", False),
    ('{"type":"UrlFeed","version":1,"data":{}}', False),
    ('{"timestamp":"2016-10-15 17:00:00","data":{}}', False),
    ('{"timestamp":1476550800000,"data":{"url":5,"classification":["a"]}}', True),
    ('{"timestamp":"2016-10-15T17:00:00+02:00","data":{"url":"u","classification":["b"]}}', True),
    ('"\\"{}\\""', False),
    ('{"data":"{}"}', False),
    ('{"data":null}', True),
    ('{"data":{"url":null,"classification":["a"]}}', True),
    ('[1,2]', False),
    ('{"data":{"url":"x","classification":[]}}', True),
    ('{"data":{"url":"x","classification":"phish"}}', True),
    ('{"uuid":"\\ud83d\\ude00","data":{"url":"h\\u00e9","classification":["Phish "]}}', True),
]


def test_odd_lines(spark):
    rows = [Row(file_name="odd", line_no=i, line=text) for i, (text, _) in enumerate(ODD_LINES)]
    feed = spark.createDataFrame(rows)
    decoded = {r.line_no: r for r in I.decode_events(feed).collect()}
    for i, (text, ok) in enumerate(ODD_LINES):
        assert decoded[i].ok is ok, text
    got = {r.line_no: (r.url, r.classification) for r in I.extract_url_threats(feed).collect()}
    assert got == {3: ("5", "a"), 4: ("u", "b"), 12: ("hé", "Phish ")}
    assert decoded[3].event_time.isoformat() == "2016-10-15T17:00:00"
    assert decoded[4].event_time.isoformat() == "2016-10-15T15:00:00"


def test_message_and_attachment_summaries(spark, tables):
    wire = _wire(spark, tables)
    bodies = {(r.topic, r.partition, r.offset): r for r in I.decode_message_bodies(wire).collect()}
    attachments = {(r.topic, r.partition, r.offset): r for r in I.decode_attachment_events(wire).collect()}
    want_bodies, want_attachments = {}, {}
    for r in wire.collect():
        if r.topic not in (TB.MESSAGE_TOPIC, TB.ATTACHMENT_TOPIC):
            continue
        try:
            event = ref.decode(ref.unwrap(r.value))
        except ref.Reject:
            continue
        data = event["data"] or {}
        key = (r.topic, r.partition, r.offset)
        if r.topic == TB.MESSAGE_TOPIC:
            parts = data.get("messageParts") or []
            mid = data.get("originalMessageId")
            want_bodies[key] = (
                None if mid is None else str(mid),
                data.get("messageSize"),
                len(parts),
                len(data.get("hashedRecipients") or []),
                len(data.get("badUrls") or []),
                sum(1 for p in parts if "charset" not in p),
            )
        else:
            labels = data.get("classification")
            first = labels[0] if isinstance(labels, list) and labels else None
            want_attachments[key] = (data.get("id"), data.get("action"), data.get("source"), first)
    got_bodies = {k: (v.originalMessageId, v.messageSize, v.parts, v.recipients, v.bad_urls, v.parts_no_charset) for k, v in bodies.items()}
    assert got_bodies == want_bodies
    got_attachments = {k: (v.sha256, v.action, v.source, v.classification) for k, v in attachments.items()}
    assert got_attachments == want_attachments


def test_text_after_a_value_and_huge_times_are_rejected(spark):
    # Made-up lines: good ones, and ones that a lenient parser would accept or fail on.
    lines = {
        '{"data":{"url":"a"}}': None,
        '{"data":{"url":"a"}} junk': "bad_json",
        '{"data":{}}, {"data":{}}': "bad_json",
        '"{\\"data\\":{}}"': None,
        '"{\\"data\\":{}}" junk': "bad_json",
        '{"data":{},"data":{}}': None,
        '{"timestamp":99999999999999999,"data":{}}': "bad_timestamp",
        '{"timestamp":1476500000000,"data":{}}': None,
    }
    feed = spark.createDataFrame([("f", n, line) for n, line in enumerate(lines)], "file_name string, line_no long, line string")
    got = {r.line_no: r.reason for r in I.decoded_feed(feed).select("line_no", F.col("ev.reason").alias("reason")).collect()}
    assert [got[n] for n in range(len(lines))] == list(lines.values())


def test_rejects_by_file_names_what_to_mend(spark):
    # Made-up feed lines, one for each fault.
    good = '{"type":"t","uuid":"u","host":"h","timestamp":null,"data":{"url":"a","classification":["phish"]}}'
    lines = {
        good: None, " ": "blank", '"  "': "blank", "{": "bad_json", "[]": "bad_event",
        good.replace("null", '"soon"'): "bad_timestamp",
        '{"type":"t","uuid":"u","host":"h","timestamp":"soon","data":3}': "bad_event",
        '{"type":"t","uuid":"u","host":"h","timestamp":null,"data":null}': "no_url",
        good.replace('"a"', "null"): "no_url", good.replace('["phish"]', "[]"): "no_classification",
    }
    feed = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
    want = Counter(v for v in lines.values() if v)
    got = I.rejects_by_file(feed).collect()
    assert {r.reason: r.rejected for r in got} == want
    assert all(r.lines == len(lines) and r.share == r.rejected / len(lines) for r in got)


def test_last_value_of_a_repeated_key_counts(spark):
    # Made-up lines with repeated keys in the header, the body, and a wrapped event.
    event = '{"type":"A","type":"UrlFeed","host":"h","data":{"url":"http://a.test","url":"http://b.test","classification":["x"],"classification":["phish"]}}'
    feed = spark.createDataFrame([("f", 1, event), ("f", 2, json.dumps(event))], "file_name string, line_no bigint, line string")
    assert [tuple(r) for r in I.extract_url_threats(feed).collect()] == [("f", n, "http://b.test", "phish") for n in (1, 2)]
    assert {(r.ok, r.type) for r in I.decode_events(feed).collect()} == {(True, "UrlFeed")}


def test_read_feed_files_keeps_every_accepted_event(spark, tables):
    want = {}
    for r in _feed(spark, tables).collect():
        try:
            want[r.file_name, r.line_no] = ref.decode(r.line)
        except ref.Reject:
            pass
    rows = Q.read_feed_files(spark, tables).collect()
    assert len(rows) == len(want)
    for r in rows:
        event = want[r.file_name, r.line_no]
        assert (r.type, r.uuid, r.host, r.event_time) == (event["type"], event["uuid"], event["host"], event["event_time"])
        assert (json.loads(r.data) if r.data is not None else None) == event["data"]


def test_event_bodies_are_copied_once(spark):
    columns = ["cast(string(id) AS binary) AS value", "'UrlFeed' AS topic", "1 AS partition", "id AS offset", "current_timestamp() AS timestamp"]
    rows = I.url_topic_rows(spark.range(1).selectExpr(*columns))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("$.data,") == 1
