"""Fields and value types that occur in JSON payloads, to notice when producers change their format."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "list", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
_PARTIAL = pa.schema(
    [("topic", pa.string()), ("path", pa.string()), ("type", pa.string()), ("records", pa.int64()), ("first", pa.int64()), ("last", pa.int64())]
)


def field_types(value: Any) -> set[tuple[str, str]]:
    """The path and type of a JSON value and of all values in it.

    A member of an object adds ``/`` and its key, an item of a list adds ``/*``.  In keys,
    ``~`` is written ``~0`` and ``/`` is written ``~1``.
    """
    found, waiting = set(), [("", value)]
    while waiting:
        path, part = waiting.pop()
        found.add((path, _TYPES[type(part)]))
        if isinstance(part, dict):
            waiting += [(f"{path}/{key.replace('~', '~0').replace('/', '~1')}", member) for key, member in part.items()]
        elif isinstance(part, list):
            waiting += [(f"{path}/*", item) for item in part]
    return found


def profile_fields(payloads: DataFrame) -> DataFrame:
    """Per topic, path and type: the records with such a value, and when the first and the last of them arrived.

    ``payloads`` has topic, timestamp and the JSON text ``event``.  Each batch is reduced to
    its distinct fields before the shuffle, so a field of all records costs no more than a rare one.
    """
    texts = payloads.select("topic", F.unix_micros("timestamp").alias("micros"), "event")
    partial = texts.mapInArrow(_count_fields, "topic string, path string, type string, records long, first long, last long")
    return partial.groupBy("topic", "path", "type").agg(
        F.sum("records").alias("records"),
        F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields: dict[tuple[str, str, str], list[int]] = {}
        for topic, micros, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for path, kind in field_types(json.loads(text)):
                seen = fields.setdefault((topic, path, kind), [0, micros, micros])
                seen[:] = seen[0] + 1, min(seen[1], micros), max(seen[2], micros)
        rows = [(*key, *seen) for key, seen in fields.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(_PARTIAL)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PARTIAL, strict=True)], schema=_PARTIAL)
