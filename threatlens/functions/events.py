"""Column expressions that decode threat-event JSON without a per-row parser in Python.

An event is a JSON object with the header keys ``type``, ``uuid``, ``host``,
``timestamp`` and ``data``.  Sensors sometimes wrap the object once more as a
JSON string; one level of wrapping is undone, a second is not.  Decoding is done
with Spark's VARIANT functions, so parsing happens once per value in the JVM and
every later field access walks the binary variant instead of re-reading text.

``decode_event`` returns a struct with an ``ok`` flag and a short ``reason`` for
rejected values, so callers can keep good rows and quarantine the rest in the
same pass instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HEADER_KEYS = ("type", "uuid", "host", "timestamp", "data")

# ISO-8601 date-time with a literal 'T', optional seconds and fraction, optional zone.
_ISO_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?\z"
# Milliseconds of the years 0001 to 9999, which a timestamp can hold.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _vtype(v: Column) -> Column:
    """Top-level JSON kind of a variant: STRING, BIGINT, DECIMAL(..), VOID (null), OBJECT<..>, ..."""
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


# Closes the list in parse_strictly; no input text holds this value.
_END = "\x1e~end~"


def parse_strictly(text: Column) -> Column:
    """The VARIANT of a JSON text that holds one value and nothing after it, else null.

    Spark's parser stops after the first value.  Inside a list, whatever follows
    either breaks the list or adds an item to it.  Of a repeated key the last value
    counts; Spark reads that choice from the session, where it stays.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + _END.replace("\x1e", "\\u001e") + '"]')))
    items = F.try_variant_get(listed, "$", "array<variant>")
    end = F.try_variant_get(F.try_element_at(items, F.lit(2)), "$", "string")
    return F.when((F.size(items) == 2) & (end == F.lit(_END)), F.try_element_at(items, F.lit(1)))


def strip_outer_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def unwrap_json_string(text: Column) -> Column:
    """Struct(wrapped, repaired): the content of a JSON string value, else the text unchanged."""
    t = strip_outer_space(text)
    parsed = parse_strictly(t)
    wrapped = t.startswith('"') & parsed.isNotNull()
    return F.struct(
        F.coalesce(wrapped, F.lit(False)).alias("wrapped"),
        F.when(wrapped, F.variant_get(parsed, "$", "string")).otherwise(text).alias("repaired"),
    )


def _header_text(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "string")


def _header_ok(v: Column, key: str) -> Column:
    kind = _vtype(_field(v, f"$.{key}"))
    return kind.isNull() | kind.isin("STRING", "VOID")


def _is_object(v: Column) -> Column:
    """True when the variant is a JSON object (a cast to an empty struct only succeeds for objects)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _event_time(v: Column) -> tuple[Column, Column]:
    """(timestamp, ok) for the ``timestamp`` header."""
    raw = _field(v, "$.timestamp")
    kind = _vtype(raw)
    text = F.try_variant_get(raw, "$", "string")
    # Missing seconds become ':00'; no zone means UTC.  Cast rules then read the
    # 'Z' or '+hh:mm' suffix, so the instant does not depend on the session zone.
    full = F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}([Z+-]|\z)"),
        F.regexp_replace(text, r"^(.{16})", "$1:00"),
    ).otherwise(text)
    zoned = F.when(full.rlike(r"(Z|[+-]\d{2}:?\d{2})\z"), full).otherwise(F.concat(full, F.lit("Z")))
    from_text = F.when(text.rlike(_ISO_TS), zoned.try_cast("timestamp"))
    millis = F.try_variant_get(raw, "$", "bigint")
    from_millis = F.timestamp_millis(F.when(millis.between(*_MILLIS_RANGE), millis))
    ts = F.when(kind == "STRING", from_text).when(_is_number(kind), from_millis)
    ok = kind.isNull() | (kind == "VOID") | ts.isNotNull()
    return ts, ok


def unwrap_once(t: Column, parsed: Column) -> Column:
    """The event variant of trimmed text ``t`` whose parse is ``parsed``: a JSON string is parsed once more."""
    return F.when(is_wrapped(t, parsed), parse_strictly(F.variant_get(parsed, "$", "string"))).otherwise(parsed)


def is_wrapped(t: Column, parsed: Column) -> Column:
    return t.startswith('"') & parsed.isNotNull()


def inner_text(t: Column, parsed: Column) -> Column:
    """The text that holds the event: the content of a JSON string, else ``t`` itself."""
    return F.when(is_wrapped(t, parsed), F.variant_get(parsed, "$", "string")).otherwise(t)


def unwrap_variant_once(v: Column) -> Column:
    """Like ``unwrap_once`` for a value that is already a VARIANT (a member of a joined event).

    Objects pass unchanged; any other value is replaced by the parse of its text.
    For a JSON string that is its content; for numbers, lists or null the result
    is again not an object, so the event is rejected either way.  This avoids
    computing the type of large member events.
    """
    return F.when(_is_object(v), v).otherwise(parse_strictly(F.try_variant_get(v, "$", "string")))


def event_body(v: Column) -> Column:
    """The raw ``data`` field of a parsed event; reading it copies the whole body."""
    return _field(v, "$.data")


def decode_parsed_event(t: Column, v: Column, data_raw: Column, keys: Column | None = None) -> Column:
    """Decode one event.

    ``t`` is the trimmed source text (used only to tell empty input from bad
    JSON), ``v`` the parsed, once-unwrapped VARIANT, ``data_raw`` its
    ``event_body`` and ``keys`` its top-level keys (``json_object_keys`` of the
    event text; derived from ``v`` if not given).  All should be column
    references: callers name them first so the JSON is parsed and its body
    copied once.

    Returns struct(ok, reason, type, uuid, host, event_time, data_v): ``data_v``
    is the body as VARIANT for further field access (``to_json`` gives its
    text where an output needs it).  Rejected values have ok = false, a reason
    code and null decoded fields.
    """
    if keys is None:
        keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    is_object = _is_object(v)
    unknown = F.exists(keys, lambda k: ~k.isin(*HEADER_KEYS))
    headers_ok = _header_ok(v, "type") & _header_ok(v, "uuid") & _header_ok(v, "host")
    ts, ts_ok = _event_time(v)
    data_missing = data_raw.isNull() | F.is_variant_null(data_raw)
    data_ok = data_missing | _is_object(data_raw)

    reason = (
        F.when(t.isNull() | (t == ""), F.lit("empty"))
        .when(v.isNull(), F.lit("bad_json"))
        .when(~is_object, F.lit("not_object"))
        .when(unknown, F.lit("unknown_key"))
        .when(~headers_ok, F.lit("bad_header"))
        .when(~data_ok, F.lit("bad_data"))
        .when(~ts_ok, F.lit("bad_timestamp"))
    )
    ok = reason.isNull()
    data_v = F.when(ok & ~data_missing, data_raw)
    return F.struct(
        ok.alias("ok"),
        reason.alias("reason"),
        F.when(ok, _header_text(v, "type")).alias("type"),
        F.when(ok, _header_text(v, "uuid")).alias("uuid"),
        F.when(ok, _header_text(v, "host")).alias("host"),
        F.when(ok, ts).alias("event_time"),
        data_v.alias("data_v"),
    )


def url_and_label(data_v: Column) -> Column:
    """struct(url, classification, reason) from an event body, per the URL-row rules.

    url: the string as is, the text of a number, '' when absent; JSON null or
    another kind rejects.  classification: first item of a non-empty list whose
    first item is a string; anything else rejects.
    """
    url_raw = _field(data_v, "$.url")
    url_kind = _vtype(url_raw)
    url = (
        F.when(url_raw.isNull(), F.lit(""))
        .when(url_kind == "STRING", F.variant_get(url_raw, "$", "string"))
        .when(_is_number(url_kind), F.variant_get(url_raw, "$", "string"))
    )
    labels = F.try_variant_get(data_v, "$.classification", "array<variant>")
    first = F.try_element_at(labels, F.lit(1))
    label = F.when(_vtype(first) == "STRING", F.variant_get(first, "$", "string"))
    reason = (
        F.when(data_v.isNull(), F.lit("no_data"))
        .when(url_kind == "VOID", F.lit("null_url"))
        .when(url.isNull(), F.lit("bad_url"))
        .when(label.isNull(), F.lit("bad_classification"))
    )
    return F.struct(
        F.when(reason.isNull(), url).alias("url"),
        F.when(reason.isNull(), label).alias("classification"),
        reason.alias("reason"),
    )


def message_id(data_v: Column) -> Column:
    """struct(messageId, reason): originalMessageId as text, '' when absent."""
    raw = _field(data_v, "$.originalMessageId")
    kind = _vtype(raw)
    text = (
        F.when(raw.isNull(), F.lit(""))
        .when((kind == "STRING") | _is_number(kind) | (kind == "BOOLEAN"), F.variant_get(raw, "$", "string"))
    )
    reason = F.when(data_v.isNull(), F.lit("no_data")).when(text.isNull(), F.lit("bad_message_id"))
    return F.struct(F.when(reason.isNull(), text).alias("messageId"), reason.alias("reason"))
