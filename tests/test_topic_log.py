"""Replays of a topic log: from a moment, in bounded batches, each record once, also across a restart."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from threatlens.plans import queries as Q
from threatlens.sources import tables as TB
from threatlens.sources.topic_log import share_limit, write_topic_log
from threatlens.streaming import jobs as S

SINCE = datetime(2016, 10, 18, tzinfo=timezone.utc)
URLS = "topic string, partition int, offset bigint, id bigint, url string, classification string"
REJECTS = "source string, ref string, raw string, reason string"


@pytest.fixture(scope="module")
def log(spark, data_root, tmp_path_factory):
    """A log of the odd tables, in files of 20 records, with its URL-topic records as plain rows."""
    path = str(tmp_path_factory.mktemp("log"))
    wire = TB.read_wire_records(spark, str(data_root / "odd"))
    write_topic_log(wire, path, file_records=20)
    rows = wire.where(F.col("topic") == TB.URL_TOPIC).select("partition", "offset", F.unix_micros("timestamp").alias("at")).collect()
    return path, rows


def wanted(rows, since: datetime) -> Counter:
    """Position -> records from the smallest offset at or after ``since`` in each partition."""
    micros, start = int(since.timestamp() * 1_000_000), {}
    for row in rows:
        if row.at >= micros:
            start[row.partition] = min(start.get(row.partition, row.offset), row.offset)
    return Counter((r.partition, r.offset) for r in rows if r.partition in start and r.offset >= start[r.partition])


def read_positions(spark, run) -> dict[int, Counter]:
    """The positions that each batch wrote, accepted or rejected."""
    batches = defaultdict(Counter)
    for row in S.read_batches(spark, run, "urls", URLS).collect():
        batches[row.batch_id][row.partition, row.offset] += 1
    for row in S.read_batches(spark, run, "rejects", REJECTS).collect():
        _, partition, offset = row.ref.split(":")
        batches[row.batch_id][int(partition), int(offset)] += 1
    return batches


def check(batches: dict[int, Counter], rows, limit: int) -> None:
    assert sum(batches.values(), Counter()) == wanted(rows, SINCE)
    assert all(sum(found.values()) <= limit or len(found) == 1 for found in batches.values())
    latest = {}
    for batch in sorted(batches):
        for partition, offset in sorted(batches[batch]):
            assert offset >= latest.get(partition, offset)
            latest[partition] = offset


def test_replay_from_a_moment_in_bounded_batches(spark, data_root, log, tmp_path):
    path, rows = log
    limit = -(-len(rows) // 10)
    run = S.StreamRun(out_dir=str(tmp_path), available_now=True)
    S.replay_url_topic(spark, path, run, SINCE.isoformat(), limit)
    batches = read_positions(spark, run)
    assert len(batches) > 3
    check(batches, rows, limit)
    urls = S.read_batches(spark, run, "urls", URLS).drop("batch_id").collect()
    accepted = Q.build_url_records(spark, str(data_root / "odd")).select("topic", "partition", "offset", "id", "url", "classification")
    assert sorted(urls) == sorted(r for r in accepted.collect() if (r.partition, r.offset) in wanted(rows, SINCE))


def test_restart_goes_on_where_the_job_stopped(spark, log, tmp_path):
    path, rows = log
    limit = -(-len(rows) // 10)

    def stop(batch_id, _):
        if batch_id == 2:
            raise RuntimeError("stopped after the writes of batch 2")

    run = S.StreamRun(out_dir=str(tmp_path), available_now=True, on_batch=stop)
    with pytest.raises(Exception, match="batch 2"):
        S.replay_url_topic(spark, path, run, SINCE.isoformat(), limit)
    run.on_batch = None
    # The moment of a restarted job doesn't matter.
    S.replay_url_topic(spark, path, run, "2016-10-01", limit)
    check(read_positions(spark, run), rows, limit)
    S.replay_url_topic(spark, path, run, None, limit)
    check(read_positions(spark, run), rows, limit)


def test_records_added_later_are_read_by_the_next_run(spark, tmp_path):
    # Made-up records; offsets have gaps, one repeats, and one is out of order in time.
    def records(offsets):
        rows = [(None, b"{}", TB.URL_TOPIC, 0, n, datetime(2016, 10, 15, 1 if n == 7 else n % 24), 0) for n in offsets]
        return spark.createDataFrame(rows, TB.WIRE_SCHEMA)

    log, run = str(tmp_path / "log"), S.StreamRun(out_dir=str(tmp_path / "out"), available_now=True)
    write_topic_log(records([1, 3, 5, 7, 7, 7, 9]), log)
    S.replay_url_topic(spark, log, run, "2016-10-15T05:00:00+00:00", 2)
    assert {b: dict(found) for b, found in read_positions(spark, run).items()} == {0: {(0, 5): 1}, 1: {(0, 7): 3}, 2: {(0, 9): 1}}
    write_topic_log(records([12, 13]), log)
    S.replay_url_topic(spark, log, run, None, 2)
    assert dict(read_positions(spark, run)[3]) == {(0, 12): 1, (0, 13): 1}


def test_limit_is_shared_in_proportion():
    assert share_limit({"0": 60, "1": 40, "2": 0}, 10) == {"0": 6, "1": 4, "2": 0}
    assert sum(share_limit({"0": 90, "1": 9, "2": 0}, 10).values()) == 10
    assert share_limit({"0": 1, "1": 1}, 1) in ({"0": 1, "1": 0}, {"0": 0, "1": 1})
    assert share_limit({"0": 4}, None) == share_limit({"0": 4}, 9) == {"0": 4}
    assert share_limit({}, 3) == {}
