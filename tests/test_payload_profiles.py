"""Payload fields and mergeable URL summaries against plain loops."""

from __future__ import annotations

import json
from collections import defaultdict

from tests import reference_rules as ref
from threatlens.operators.payload_fields import field_types, profile_fields
from threatlens.plans import queries as Q
from threatlens.sources import tables as TB


def test_field_types():
    value = json.loads('{"a/b~": [1, "x", [true], {"k": null}], "A": {}, "a": 1.5, "a": "last"}')
    assert field_types(value) == {
        ("", "object"), ("/a~1b~0", "list"), ("/a~1b~0/*", "number"), ("/a~1b~0/*", "string"), ("/a~1b~0/*", "list"),
        ("/a~1b~0/*/*", "boolean"), ("/a~1b~0/*", "object"), ("/a~1b~0/*/k", "null"), ("/A", "object"), ("/a", "string"),
    }
    assert field_types("{}") == {("", "string")}


def walk(value, path=""):
    """Every value with its path, by recursion."""
    yield path, value
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk(member, path + "/" + key.replace("~", "~0").replace("/", "~1"))
    if isinstance(value, list):
        for item in value:
            yield from walk(item, path + "/*")


def name(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    for kind, text in ((dict, "object"), (list, "list"), (str, "string"), ((int, float), "number")):
        if isinstance(value, kind):
            return text
    return "null"


def test_profile_finds_every_field(spark, tables):
    want = defaultdict(list)
    for r in TB.read_wire_records(spark, tables).collect():
        try:
            value = ref.loads(ref.unwrap(r.value))
        except (ref.Reject, ValueError):
            continue
        for field in {(path, name(part)) for path, part in walk(value)}:
            want[r.topic, *field].append(r.timestamp)
    got = {(r.topic, r.path, r.type): (r.records, r.first_seen, r.last_seen) for r in Q.profile_payload_fields(spark, tables).collect()}
    assert got == {field: (len(times), min(times), max(times)) for field, times in want.items()}
    assert profile_fields(spark.createDataFrame([], "topic string, timestamp timestamp, event string")).count() == 0
