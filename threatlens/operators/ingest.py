"""Event ingestion: feed lines and bus records to typed events, URL rows and rejects.

All operators are ``DataFrame -> DataFrame`` and shared by batch and stream jobs.
Parsing is staged through intermediate columns (trim, parse, unwrap, decode) so
that Catalyst parses each JSON value once: it does not inline a non-trivial
expression into a projection that uses it several times.

Nothing is filtered silently.  Every input row either becomes a good row or
carries a reason code that ``quarantine_bad_events`` lists.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions import events as E
from threatlens.operators.common import keep_rows, materialize
from threatlens.sources.tables import (
    ATTACHMENT_TOPIC,
    JOINED_TOPIC,
    MESSAGE_TOPIC,
    MONITORED_TOPICS,
    URL_TOPIC,
)

FEED_KEY = ("file_name", "line_no")
RECORD_KEY = ("topic", "partition", "offset")
EVENT_COLUMNS = ("type", "uuid", "host", "event_time", "data")


def event_fields(struct: str = "ev") -> dict[str, Column]:
    """Name -> expression of the typed event columns of a decoded event struct.

    The body becomes JSON text only here, where an output needs it.
    """
    fields = {c: F.col(f"{struct}.{c}") for c in ("type", "uuid", "host", "event_time")}
    fields["data"] = F.to_json(F.col(f"{struct}.data_v"))
    return fields


def event_columns(struct: str = "ev") -> list[Column]:
    return [expr.alias(name) for name, expr in event_fields(struct).items()]

# Java looks single characters up in a table, but tries ranges one by one.
_B64 = rf"^[{ascii_letters}{digits}+/]*={{0,2}}\z"


def _decode_text(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add struct column ``out`` decoding the JSON event text in column ``text``."""
    return (
        df.withColumn("__t", E.strip_outer_space(F.col(text)))
        .withColumn("__v0", E.parse_strictly(F.col("__t")))
        .withColumns(
            {
                "__inner": E.inner_text(F.col("__t"), F.col("__v0")),
                "__v": E.unwrap_once(F.col("__t"), F.col("__v0")),
            }
        )
        .withColumns({"__keys": F.json_object_keys(F.col("__inner")), "__data": E.event_body(F.col("__v"))})
        .withColumn(out, E.decode_parsed_event(F.col("__t"), F.col("__v"), F.col("__data"), F.col("__keys")))
        .drop("__t", "__v0", "__inner", "__v", "__keys", "__data")
    )


# ---------------------------------------------------------------- feed lines


def repair_double_encoded(feed: DataFrame) -> DataFrame:
    """Undo one level of JSON-string wrapping per line; other lines pass unchanged."""
    fixed = E.unwrap_json_string(F.col("line"))
    return feed.select(*FEED_KEY, fixed.getField("wrapped").alias("wrapped"), fixed.getField("repaired").alias("repaired"))


def decoded_feed(feed: DataFrame) -> DataFrame:
    """Feed lines with the decoded event struct ``ev`` and URL struct ``u``; ``reason`` is null for good rows."""
    df = _decode_text(feed, "line", "ev")
    df = df.withColumn(
        "u",
        F.when(F.col("ev.ok"), E.url_and_label(F.col("ev.data_v"))),
    )
    return df.withColumn("reason", F.coalesce(F.col("ev.reason"), F.col("u.reason")))


def decode_events(feed: DataFrame) -> DataFrame:
    """One row per feed line: ok flag and the typed event header and body (null when rejected)."""
    df = _decode_text(feed, "line", "ev")
    return df.select(*FEED_KEY, F.col("ev.ok").alias("ok"), *event_columns())


def read_feed_events(feed: DataFrame) -> DataFrame:
    """Accepted feed events only, as a typed table."""
    return keep_rows(decode_events(feed), F.col("ok")).drop("ok")


def extract_url_threats(feed: DataFrame) -> DataFrame:
    """URL and first classification of every accepted feed line (attachment events keep url '')."""
    return url_rows_from_feed(decoded_feed(feed))


def url_rows_from_feed(decoded: DataFrame) -> DataFrame:
    return keep_rows(decoded, F.col("reason").isNull()).select(
        *FEED_KEY, F.col("u.url").alias("url"), F.col("u.classification").alias("classification")
    )


class BadFeedLine(RuntimeError):
    """Raised by the strict decode on the first feed line that cannot become a URL row."""


def decode_events_strict(feed: DataFrame) -> DataFrame:
    """URL rows of the feed, failing the whole job if any line is rejected.

    The check runs as one distributed job that looks for the first bad line by
    (file_name, line_no); only that line's key and reason reach the driver.
    """
    decoded = decoded_feed(feed)
    bad = (
        keep_rows(decoded, F.col("reason").isNotNull())
        .select(*FEED_KEY, "reason")
        .orderBy(*FEED_KEY)
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0]
        raise BadFeedLine(f"undecodable feed line {row['file_name']}:{row['line_no']} ({row['reason']})")
    return url_rows_from_feed(decoded)


# ---------------------------------------------------------------- bus records


def unwrapped_records(wire: DataFrame) -> DataFrame:
    """Bus records with ``event`` (payload text) and ``env_reason`` (null when the envelope is good)."""
    df = wire.withColumn("__vs", F.col("value").cast("string"))
    df = df.withColumn("__env", F.when(F.is_valid_utf8(F.col("__vs")), E.parse_strictly(F.col("__vs"))))
    df = df.withColumn("__pl", F.try_variant_get(F.col("__env"), "$.payload", "variant"))
    df = df.withColumn(
        "__p", F.when(F.schema_of_variant(F.col("__pl")) == "STRING", F.variant_get(F.col("__pl"), "$", "string"))
    )
    df = df.withColumn("__b64", (F.length(F.col("__p")) % 4 == 0) & F.col("__p").rlike(_B64))
    df = df.withColumn("__bytes", F.when(F.col("__b64"), F.unbase64(F.col("__p"))))
    df = df.withColumn("__text", F.col("__bytes").cast("string"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(F.col("__vs")), F.lit("bad_utf8"))
        .when(F.col("__env").isNull(), F.lit("bad_envelope"))
        .when(F.col("__p").isNull(), F.lit("no_payload"))
        .when(~F.col("__b64"), F.lit("bad_base64"))
        .when(~F.is_valid_utf8(F.col("__text")), F.lit("bad_payload_utf8"))
    )
    df = df.withColumn("env_reason", reason)
    df = df.withColumn("event", F.when(F.col("env_reason").isNull(), F.col("__text")))
    return df.drop("__vs", "__env", "__pl", "__p", "__b64", "__bytes", "__text")


def unwrap_envelopes(wire: DataFrame) -> DataFrame:
    """Payload text of every record's envelope; ok is false for bad envelopes."""
    return unwrapped_records(wire).select(
        *RECORD_KEY, F.col("env_reason").isNull().alias("ok"), "event"
    )


def _payload_documents(wire: DataFrame) -> DataFrame:
    """Records with ``__doc``, the VARIANT of their payload; null when envelope or payload are bad."""
    return unwrapped_records(wire).withColumn("__doc", E.parse_strictly(F.col("event")))


def parse_payloads(wire: DataFrame) -> DataFrame:
    """Schema-free JSON documents of the monitored topics (a string payload stays a string)."""
    df = _payload_documents(wire.where(F.col("topic").isin(*MONITORED_TOPICS)))
    ok = F.col("__doc").isNotNull()
    doc_type = F.when(
        F.schema_of_variant(F.try_variant_get(F.col("__doc"), "$.type", "variant")) == "STRING",
        F.try_variant_get(F.col("__doc"), "$.type", "string"),
    )
    return df.select(
        *RECORD_KEY,
        ok.alias("ok"),
        F.when(ok, doc_type).alias("doc_type"),
        F.to_json(F.col("__doc")).alias("doc"),
    )


def payload_texts(wire: DataFrame) -> DataFrame:
    """Topic, arrival time and text of every payload that is one JSON value."""
    return keep_rows(_payload_documents(wire), F.col("__doc").isNotNull()).select("topic", "timestamp", "event")


def decoded_records(wire: DataFrame) -> DataFrame:
    """Records with the decoded event struct ``ev`` (null when the envelope is bad) and ``reason``."""
    df = _decode_text(unwrapped_records(wire), "event", "ev")
    return df.withColumn("reason", F.coalesce(F.col("env_reason"), F.col("ev.reason")))


def decoded_url_records(wire: DataFrame) -> DataFrame:
    """URL-topic records with ``u`` (url, classification) and ``reason`` (null for good rows)."""
    df = decoded_records(wire.where(F.col("topic") == URL_TOPIC))
    df = df.withColumn("u", F.when(F.col("reason").isNull(), E.url_and_label(F.col("ev.data_v"))))
    return df.withColumn("reason", F.coalesce(F.col("reason"), F.col("u.reason")))


def url_topic_rows(wire: DataFrame) -> DataFrame:
    """Accepted URL-topic records as (topic, partition, offset, timestamp, url, classification)."""
    return keep_rows(decoded_url_records(wire), F.col("reason").isNull()).select(
        *RECORD_KEY, "timestamp", F.col("u.url").alias("url"), F.col("u.classification").alias("classification")
    )


def read_topic_events(wire: DataFrame) -> DataFrame:
    """Accepted URL-topic events as a typed table (key dropped)."""
    df = decoded_records(wire.where(F.col("topic") == URL_TOPIC))
    return keep_rows(df, F.col("reason").isNull()).select(*RECORD_KEY, *event_columns())


def _member_type(m: Column) -> Column:
    return F.try_variant_get(m, "$.type", "string")


def _last_member(members: Column, kind: str) -> Column:
    return F.try_element_at(F.filter(members, lambda m: _member_type(m) == kind), F.lit(-1))


def _member_event(member: str) -> Column:
    return E.unwrap_variant_once(F.try_variant_get(F.col(member), "$.event", "variant"))


def split_records(wire: DataFrame) -> DataFrame:
    """Joined-topic records with decoded sides ``ue`` and ``me`` and ``split_reason``.

    The last member of each type wins; other member types are ignored.  A member
    event that is a JSON string is unwrapped once, then checked like any event.
    """
    df = decoded_records(wire.where(F.col("topic") == JOINED_TOPIC))
    df = df.withColumn(
        "__members",
        F.when(F.col("reason").isNull(), F.try_variant_get(F.col("ev.data_v"), "$.events", "array<variant>")),
    )
    typed = F.forall(
        F.col("__members"),
        lambda m: F.schema_of_variant(F.try_variant_get(m, "$.type", "variant")) == "STRING",
    )
    df = df.withColumns(
        {
            "__typed": F.coalesce(typed, F.lit(False)),
            "__um": _last_member(F.col("__members"), URL_TOPIC),
            "__mm": _last_member(F.col("__members"), MESSAGE_TOPIC),
        }
    )
    df = df.withColumns(
        {
            "__has_u": F.col("__um").isNotNull(),
            "__has_m": F.col("__mm").isNotNull(),
            "__uv": _member_event("__um"),
            "__mv": _member_event("__mm"),
        }
    )
    df = df.withColumns({"__ud": E.event_body(F.col("__uv")), "__md": E.event_body(F.col("__mv"))})
    present = F.lit("x")
    df = df.withColumns(
        {
            side: F.when(F.col(has), E.decode_parsed_event(present, F.col(event), F.col(body)))
            for side, event, body, has in (("ue", "__uv", "__ud", "__has_u"), ("me", "__mv", "__md", "__has_m"))
        }
    )
    side_bad = (F.col("__has_u") & ~F.col("ue.ok")) | (F.col("__has_m") & ~F.col("me.ok"))
    split_reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("__members").isNull(), F.lit("no_members"))
        .when(~F.col("__typed"), F.lit("untyped_member"))
        .when(side_bad, F.lit("bad_member_event"))
    )
    df = df.withColumn("split_reason", split_reason)
    return df.drop("__members", "__typed", "__um", "__mm", "__ud", "__md")


def split_joined_events(wire: DataFrame) -> DataFrame:
    """Each joined record's URL event and message event as JSON text (null when absent)."""
    df = split_records(wire)
    ok = F.col("split_reason").isNull()

    def side(event: str, present: str) -> Column:
        return F.when(ok & F.col(present), F.to_json(F.col(event)))

    return df.select(
        *RECORD_KEY,
        ok.alias("ok"),
        side("__uv", "__has_u").alias("url_event"),
        side("__mv", "__has_m").alias("message_event"),
    )


def joined_message_records(wire: DataFrame) -> DataFrame:
    """Joined records with url, classification, messageId and ``reason`` (null for good rows).

    The side whose own type is 'UrlFeed' is the URL side; otherwise the two sides swap.
    """
    df = split_records(wire)
    url_first = F.col("ue.type") == URL_TOPIC
    df = df.withColumns(
        {
            "__url_side": F.when(url_first, F.col("ue.data_v")).otherwise(F.col("me.data_v")),
            "__msg_side": F.when(url_first, F.col("me.data_v")).otherwise(F.col("ue.data_v")),
        }
    )
    df = df.withColumns({"u": E.url_and_label(F.col("__url_side")), "m": E.message_id(F.col("__msg_side"))})
    reason = (
        F.when(F.col("split_reason").isNotNull(), F.col("split_reason"))
        .when(~F.col("__has_u"), F.lit("no_url_member"))
        .when(~F.col("__has_m"), F.lit("no_message_member"))
        .when(F.col("u.reason").isNotNull(), F.col("u.reason"))
        .when(F.col("m.reason").isNotNull(), F.col("m.reason"))
    )
    return df.withColumn("reason", reason).drop("__url_side", "__msg_side", "__uv", "__mv")


def extract_url_messages(wire: DataFrame, keep_time: bool = False) -> DataFrame:
    """URL, first classification and original message id of every accepted joined record."""
    extra = ["timestamp"] if keep_time else []
    return keep_rows(joined_message_records(wire), F.col("reason").isNull()).select(
        *RECORD_KEY,
        *extra,
        F.col("u.url").alias("url"),
        F.col("u.classification").alias("classification"),
        F.col("m.messageId").alias("messageId"),
    )


# ---------------------------------------------------------------- rejects


def _record_ref() -> Column:
    return F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def _record_raw() -> Column:
    return F.make_valid_utf8(F.col("value").cast("string"))


def quarantine_bad_events(feed: DataFrame, wire: DataFrame) -> DataFrame:
    """Every feed line and URL or joined record that cannot become a URL row, with a reason code."""
    bad_feed = keep_rows(decoded_feed(feed), F.col("reason").isNotNull()).select(
        F.lit("feed").alias("source"),
        F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string")).alias("ref"),
        F.col("line").alias("raw"),
        "reason",
    )
    bad_url = keep_rows(decoded_url_records(wire), F.col("reason").isNotNull()).select(
        F.col("topic").alias("source"), _record_ref().alias("ref"), _record_raw().alias("raw"), "reason"
    )
    bad_joined = keep_rows(joined_message_records(wire), F.col("reason").isNotNull()).select(
        F.col("topic").alias("source"), _record_ref().alias("ref"), _record_raw().alias("raw"), "reason"
    )
    return bad_feed.unionByName(bad_url).unionByName(bad_joined)


def reject_reason_counts(feed: DataFrame, wire: DataFrame) -> DataFrame:
    """Rejected and total rows per source ('feed' or topic) that has any reject."""
    rejects = quarantine_bad_events(feed, wire).groupBy("source").agg(F.count(F.lit(1)).alias("rejected"))
    totals = feed.select(F.lit("feed").alias("source")).unionByName(wire.select(F.col("topic").alias("source")))
    totals = totals.groupBy("source").agg(F.count(F.lit(1)).alias("total"))
    return rejects.join(totals, "source").select(
        "source", "rejected", "total", (F.col("rejected") / F.col("total")).cast("double").alias("share")
    )


# Reject codes by what a feed producer has to mend.
_PRODUCER_FAULTS = {
    "empty": "blank",
    "bad_json": "bad_json",
    "bad_timestamp": "bad_timestamp",
    "no_data": "no_url",
    "null_url": "no_url",
    "bad_url": "no_url",
    "bad_classification": "no_classification",
}


def rejects_by_file(feed: DataFrame) -> DataFrame:
    """Rejected lines per feed file and producer fault, with their share of the file's lines."""
    content = E.strip_outer_space(E.unwrap_json_string(E.strip_outer_space(F.col("line"))).getField("repaired"))
    fault = F.lit("bad_event")
    for code, name in _PRODUCER_FAULTS.items():
        fault = F.when(F.col("reason") == code, F.lit(name)).otherwise(fault)
    # A JSON string with nothing in it is as blank as an empty line.
    fault = F.when((F.col("reason") == "bad_json") & (content == ""), F.lit("blank")).otherwise(fault)
    lines = decoded_feed(feed).select("file_name", F.when(F.col("reason").isNotNull(), fault).alias("reason"))
    counts = materialize(lines.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("rejected")))
    totals = counts.groupBy("file_name").agg(F.sum("rejected").alias("lines"))
    return counts.where(F.col("reason").isNotNull()).join(totals, "file_name").select(
        "file_name", "reason", "rejected", "lines", (F.col("rejected") / F.col("lines")).cast("double").alias("share")
    )


# ---------------------------------------------------------------- other topics


def _message_events(wire: DataFrame) -> DataFrame:
    return keep_rows(decoded_records(wire.where(F.col("topic") == MESSAGE_TOPIC)), F.col("reason").isNull())


def _list_length(body: Column, path: str) -> Column:
    items = F.try_variant_get(body, path, "array<variant>")
    return F.when(items.isNull(), F.lit(0)).otherwise(F.size(items))


def message_urls(wire: DataFrame, keep_time: bool = False) -> DataFrame:
    """The distinct bad URLs that each accepted Message-topic event carries, one row each."""
    extra = ["timestamp"] if keep_time else []
    d = F.col("ev.data_v")
    items = F.try_variant_get(d, "$.badUrls", "array<variant>")
    texts = F.transform(
        F.filter(items, lambda i: F.schema_of_variant(i) == "STRING"), lambda i: F.variant_get(i, "$", "string")
    )
    return _message_events(wire).select(
        *RECORD_KEY,
        *extra,
        F.explode(F.array_distinct(texts)).alias("url"),
        F.try_variant_get(d, "$.originalMessageId", "string").alias("messageId"),
        _list_length(d, "$.hashedRecipients").alias("recipients"),
    )


def decode_message_bodies(wire: DataFrame) -> DataFrame:
    """Summary of each accepted Message-topic event: id, size and list lengths."""
    df = _message_events(wire)
    d = F.col("ev.data_v")
    parts = F.try_variant_get(d, "$.messageParts", "array<variant>")
    no_charset = F.size(F.filter(parts, lambda p: F.try_variant_get(p, "$.charset", "variant").isNull()))
    return df.select(
        *RECORD_KEY,
        F.try_variant_get(d, "$.originalMessageId", "string").alias("originalMessageId"),
        F.try_variant_get(d, "$.messageSize", "bigint").alias("messageSize"),
        _list_length(d, "$.messageParts").alias("parts"),
        _list_length(d, "$.hashedRecipients").alias("recipients"),
        _list_length(d, "$.badUrls").alias("bad_urls"),
        F.when(parts.isNull(), F.lit(0)).otherwise(no_charset).alias("parts_no_charset"),
    )


def decode_attachment_events(wire: DataFrame) -> DataFrame:
    """Accepted AttachmentFeed events with the attachment body fields."""
    df = keep_rows(decoded_records(wire.where(F.col("topic") == ATTACHMENT_TOPIC)), F.col("reason").isNull())
    d = F.col("ev.data_v")
    return df.select(
        *RECORD_KEY,
        F.try_variant_get(d, "$.id", "string").alias("sha256"),
        F.try_variant_get(d, "$.action", "string").alias("action"),
        F.try_variant_get(d, "$.source", "string").alias("source"),
        F.try_variant_get(d, "$.classification[0]", "string").alias("classification"),
    )


# ---------------------------------------------------------------- reference SQL
# The same rules in DuckDB SQL, over tables registered as views under their names.
# They state the results independently of the Spark code and back its tests.

# Every bus record with its envelope verdict: topic, partition, offset, timestamp, ok, event.
UNWRAPPED_RECORDS_SQL = r"""
WITH env AS (
  SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS vs FROM wire_records
), pl AS (
  SELECT *, CASE WHEN vs IS NOT NULL AND json_valid(vs) AND json_type(vs) = 'OBJECT'
                      AND json_type(vs, '$.payload') = 'VARCHAR' THEN vs ->> '$.payload' END AS p
  FROM env
), dec AS (
  SELECT *, CASE WHEN p IS NOT NULL AND regexp_full_match(p, '[A-Za-z0-9+/]*={0,2}') AND length(p) % 4 = 0
                 THEN try(decode(from_base64(p))) END AS ev
  FROM pl
)
SELECT topic, "partition", "offset", "timestamp", ev IS NOT NULL AS ok, ev AS event FROM dec
"""

UNWRAP_ENVELOPES_SQL = f"""
SELECT topic, "partition", "offset", ok, event FROM ({UNWRAPPED_RECORDS_SQL})
"""

EXTRACT_URL_THREATS_SQL = r"""
WITH base AS (
  SELECT file_name, line_no, trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS t
  FROM feed_lines
), unwrapped AS (
  SELECT file_name, line_no,
         CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'VARCHAR' ELSE false END THEN t ->> '$' ELSE t END AS doc
  FROM base
), events AS (
  SELECT file_name, line_no, doc FROM unwrapped
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
    AND list_has_all(['type', 'uuid', 'host', 'timestamp', 'data'], json_keys(doc))
    AND coalesce(json_type(doc, '$.type'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(doc, '$.uuid'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(doc, '$.host'), 'NULL') IN ('VARCHAR', 'NULL')
    AND CASE coalesce(json_type(doc, '$.timestamp'), 'NULL')
          WHEN 'NULL' THEN true
          WHEN 'VARCHAR' THEN regexp_full_match(doc ->> '$.timestamp',
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?')
               AND try_cast(doc ->> '$.timestamp' AS TIMESTAMPTZ) IS NOT NULL
          WHEN 'BIGINT' THEN true WHEN 'UBIGINT' THEN true WHEN 'DOUBLE' THEN true
          ELSE false END
    AND json_type(doc, '$.data') = 'OBJECT'
)
SELECT file_name, line_no,
       CASE WHEN json_type(doc, '$.data.url') IS NULL THEN '' ELSE doc ->> '$.data.url' END AS url,
       doc ->> '$.data.classification[0]' AS classification
FROM events
WHERE coalesce(json_type(doc, '$.data.url'), 'VARCHAR') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(doc, '$.data.classification') = 'ARRAY'
  AND json_type(doc, '$.data.classification[0]') = 'VARCHAR'
"""

REPAIR_DOUBLE_ENCODED_SQL = r"""
WITH base AS (
  SELECT file_name, line_no, line, trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS t
  FROM feed_lines
)
SELECT file_name, line_no,
       wrapped,
       CASE WHEN wrapped THEN t ->> '$' ELSE line END AS repaired
FROM (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'VARCHAR' ELSE false END AS wrapped FROM base)
"""


def _accepted_events_sql(texts: str, keys: str) -> str:
    """DuckDB: rows of ``texts`` (columns ``keys`` and ``text``) whose text passes the event rules, as ``doc``."""
    return rf"""
WITH base AS (
  SELECT {keys}, trim(text, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS t FROM ({texts})
), unwrapped AS (
  SELECT {keys},
         CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'VARCHAR' ELSE false END THEN t ->> '$' ELSE t END AS doc
  FROM base
)
SELECT {keys}, doc FROM unwrapped
WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
  AND list_has_all(['type', 'uuid', 'host', 'timestamp', 'data'], json_keys(doc))
  AND coalesce(json_type(doc, '$.type'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(doc, '$.uuid'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(doc, '$.host'), 'NULL') IN ('VARCHAR', 'NULL')
  AND CASE coalesce(json_type(doc, '$.timestamp'), 'NULL')
        WHEN 'NULL' THEN true
        WHEN 'VARCHAR' THEN regexp_full_match(doc ->> '$.timestamp',
               '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?(Z|[+-]\d{{2}}:?\d{{2}})?')
             AND try_cast(doc ->> '$.timestamp' AS TIMESTAMPTZ) IS NOT NULL
        WHEN 'BIGINT' THEN true WHEN 'UBIGINT' THEN true WHEN 'DOUBLE' THEN true
        ELSE false END
  AND coalesce(json_type(doc, '$.data'), 'NULL') IN ('OBJECT', 'NULL')
"""


def _topic_events_sql(topic: str) -> str:
    texts = f"SELECT topic, \"partition\", \"offset\", event AS text FROM ({UNWRAPPED_RECORDS_SQL}) WHERE ok AND topic = '{topic}'"
    return _accepted_events_sql(texts, 'topic, "partition", "offset"')


DECODE_MESSAGE_BODIES_SQL = f"""
SELECT topic, "partition", "offset",
       doc ->> '$.data.originalMessageId' AS originalMessageId,
       try_cast(doc ->> '$.data.messageSize' AS BIGINT) AS messageSize,
       CAST(coalesce(json_array_length(doc, '$.data.messageParts'), 0) AS INTEGER) AS parts,
       CAST(coalesce(json_array_length(doc, '$.data.hashedRecipients'), 0) AS INTEGER) AS recipients,
       CAST(coalesce(json_array_length(doc, '$.data.badUrls'), 0) AS INTEGER) AS bad_urls,
       CAST(coalesce(len(list_filter(json_extract(doc, '$.data.messageParts[*]'),
                                     lambda p: json_type(p, '$.charset') IS NULL)), 0) AS INTEGER) AS parts_no_charset
FROM ({_topic_events_sql(MESSAGE_TOPIC)})
"""

DECODE_ATTACHMENT_EVENTS_SQL = f"""
SELECT topic, "partition", "offset",
       doc ->> '$.data.id' AS sha256,
       doc ->> '$.data.action' AS action,
       doc ->> '$.data.source' AS source,
       doc ->> '$.data.classification[0]' AS classification
FROM ({_topic_events_sql(ATTACHMENT_TOPIC)})
"""


def _event_rules_sql(doc: str) -> str:
    """DuckDB predicate: JSON text ``doc`` is an event object that passes the event rules."""
    return rf"""(CASE WHEN json_valid({doc}) AND json_type({doc}) = 'OBJECT' THEN
  list_has_all(['type', 'uuid', 'host', 'timestamp', 'data'], json_keys({doc}))
  AND coalesce(json_type({doc}, '$.type'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type({doc}, '$.uuid'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type({doc}, '$.host'), 'NULL') IN ('VARCHAR', 'NULL')
  AND CASE coalesce(json_type({doc}, '$.timestamp'), 'NULL')
        WHEN 'NULL' THEN true
        WHEN 'VARCHAR' THEN regexp_full_match({doc} ->> '$.timestamp',
               '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?(Z|[+-]\d{{2}}:?\d{{2}})?')
             AND try_cast({doc} ->> '$.timestamp' AS TIMESTAMPTZ) IS NOT NULL
        WHEN 'BIGINT' THEN true WHEN 'UBIGINT' THEN true WHEN 'DOUBLE' THEN true
        ELSE false END
  AND coalesce(json_type({doc}, '$.data'), 'NULL') IN ('OBJECT', 'NULL')
ELSE false END)"""


def _member_text(member: str) -> str:
    """The member's event as text, a JSON string event unwrapped once."""
    ev = f"json_extract({member}, '$.event')"
    return f"(CASE WHEN json_type({ev}) = 'VARCHAR' THEN {ev} ->> '$' ELSE CAST({ev} AS VARCHAR) END)"


EXTRACT_URL_MESSAGES_SQL = f"""
WITH joined AS (
  SELECT topic, "partition", "offset", json_extract(doc, '$.data.events[*]') AS members
  FROM ({_topic_events_sql(JOINED_TOPIC)})
  WHERE json_type(doc, '$.data.events') = 'ARRAY'
), typed AS (
  SELECT topic, "partition", "offset",
         list_filter(members, lambda m: m ->> '$.type' = 'UrlFeed') AS urls,
         list_filter(members, lambda m: m ->> '$.type' = 'Message') AS messages
  FROM joined
  WHERE len(list_filter(members, lambda m: coalesce(json_type(m, '$.type'), '') <> 'VARCHAR')) = 0
), sides AS (
  SELECT topic, "partition", "offset",
         {_member_text("urls[-1]")} AS ue, {_member_text("messages[-1]")} AS me
  FROM typed WHERE len(urls) > 0 AND len(messages) > 0
), checked AS (
  SELECT topic, "partition", "offset",
         CASE WHEN ue ->> '$.type' = 'UrlFeed' THEN ue ELSE me END AS us,
         CASE WHEN ue ->> '$.type' = 'UrlFeed' THEN me ELSE ue END AS ms
  FROM sides WHERE {_event_rules_sql("ue")} AND {_event_rules_sql("me")}
)
SELECT topic, "partition", "offset",
       CASE WHEN json_type(us, '$.data.url') IS NULL THEN '' ELSE us ->> '$.data.url' END AS url,
       us ->> '$.data.classification[0]' AS classification,
       CASE WHEN json_type(ms, '$.data.originalMessageId') IS NULL THEN '' ELSE ms ->> '$.data.originalMessageId' END AS messageId
FROM checked
WHERE json_type(us, '$.data') = 'OBJECT' AND json_type(ms, '$.data') = 'OBJECT'
  AND coalesce(json_type(us, '$.data.url'), 'VARCHAR') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(us, '$.data.classification') = 'ARRAY'
  AND json_type(us, '$.data.classification[0]') = 'VARCHAR'
  AND coalesce(json_type(ms, '$.data.originalMessageId'), 'VARCHAR') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
"""


# Accepted URL-topic records with url and classification, by the same rules as the feed.
URL_TOPIC_ROWS_SQL = f"""
SELECT topic, "partition", "offset", "timestamp",
       CASE WHEN json_type(doc, '$.data.url') IS NULL THEN '' ELSE doc ->> '$.data.url' END AS url,
       doc ->> '$.data.classification[0]' AS classification
FROM ({_topic_events_sql(URL_TOPIC)}) e
JOIN (SELECT topic, "partition", "offset", "timestamp" FROM wire_records) w USING (topic, "partition", "offset")
WHERE json_type(doc, '$.data') = 'OBJECT'
  AND coalesce(json_type(doc, '$.data.url'), 'VARCHAR') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(doc, '$.data.classification') = 'ARRAY'
  AND json_type(doc, '$.data.classification[0]') = 'VARCHAR'
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH totals AS (
  SELECT 'feed' AS source, count(*) AS total FROM feed_lines
  UNION ALL SELECT topic AS source, count(*) AS total FROM wire_records GROUP BY topic
), accepted AS (
  SELECT 'feed' AS source, count(*) AS kept FROM ({EXTRACT_URL_THREATS_SQL})
  UNION ALL SELECT '{URL_TOPIC}' AS source, count(*) AS kept FROM ({URL_TOPIC_ROWS_SQL})
  UNION ALL SELECT '{JOINED_TOPIC}' AS source, count(*) AS kept FROM ({EXTRACT_URL_MESSAGES_SQL})
)
SELECT source, total - kept AS rejected, total, CAST(total - kept AS DOUBLE) / total AS share
FROM totals JOIN accepted USING (source)
WHERE total - kept > 0
"""
