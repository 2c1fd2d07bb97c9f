"""Plain-Python statements of the decoding and URL rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import base64
import binascii
import json
import re
from datetime import datetime, timedelta

HEADER = {"type", "uuid", "host", "timestamp", "data"}
SPACE = " \t\n\r\x0b\x0c"
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:?\d{2})?$")
B64 = re.compile(r"^[A-Za-z0-9+/]*={0,2}$")


class Reject(Exception):
    pass


def _no_constants(name):
    raise ValueError(name)


def loads(text):
    return json.loads(text, parse_constant=_no_constants)


def parse_time(value):
    if value is None:
        return None
    if isinstance(value, bool):
        raise Reject("timestamp")
    if isinstance(value, (int, float)):
        return datetime(1970, 1, 1) + timedelta(milliseconds=int(value))
    if not isinstance(value, str):
        raise Reject("timestamp")
    m = ISO.match(value)
    if not m:
        raise Reject("timestamp")
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    try:
        local = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), micros)
    except ValueError as exc:
        raise Reject("timestamp") from exc
    offset = timedelta(0)
    if zone and zone != "Z":
        z = zone.replace(":", "")
        offset = timedelta(hours=int(z[1:3]), minutes=int(z[3:5])) * (1 if z[0] == "+" else -1)
    return local - offset


def decode(text):
    """The event dict of a feed line or payload, or raise Reject."""
    if text is None:
        raise Reject("empty")
    t = text.strip(SPACE)
    if t == "":
        raise Reject("empty")
    try:
        v = loads(t)
        if isinstance(v, str):
            v = loads(v)
    except ValueError as exc:
        raise Reject("json") from exc
    return check_event(v)


def check_event(v):
    if not isinstance(v, dict):
        raise Reject("not_object")
    if set(v) - HEADER:
        raise Reject("unknown_key")
    for key in ("type", "uuid", "host"):
        if v.get(key) is not None and not isinstance(v[key], str):
            raise Reject("header")
    when = parse_time(v.get("timestamp"))
    data = v.get("data")
    if data is not None and not isinstance(data, dict):
        raise Reject("data")
    return {"type": v.get("type"), "uuid": v.get("uuid"), "host": v.get("host"), "event_time": when, "data": data}


def url_and_label(data):
    if data is None:
        raise Reject("no_data")
    if "url" not in data:
        url = ""
    else:
        u = data["url"]
        if isinstance(u, bool) or u is None:
            raise Reject("url")
        if isinstance(u, str):
            url = u
        elif isinstance(u, int):
            url = str(u)
        else:
            raise Reject("url")
    labels = data.get("classification")
    if not isinstance(labels, list) or not labels or not isinstance(labels[0], str):
        raise Reject("classification")
    return url, labels[0]


def unwrap(value):
    """Payload text of an envelope (bytes), or raise Reject."""
    if value is None:
        raise Reject("null")
    try:
        text = bytes(value).decode("utf-8")
        env = loads(text)
    except (UnicodeDecodeError, ValueError) as exc:
        raise Reject("envelope") from exc
    if not isinstance(env, dict) or not isinstance(env.get("payload"), str):
        raise Reject("payload")
    p = env["payload"]
    if not B64.match(p) or len(p) % 4:
        raise Reject("base64")
    try:
        return base64.b64decode(p, validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError) as exc:
        raise Reject("base64") from exc


def split_joined(payload):
    """(url_event, message_event) dicts (or None) of a joined event, or raise Reject."""
    ev = decode(payload)
    data = ev["data"] or {}
    members = data.get("events")
    if not isinstance(members, list):
        raise Reject("members")
    if not all(isinstance(m, dict) and isinstance(m.get("type"), str) for m in members):
        raise Reject("members")
    sides = {}
    for kind in ("UrlFeed", "Message"):
        chosen = [m for m in members if m["type"] == kind]
        if not chosen:
            sides[kind] = None
            continue
        event = chosen[-1].get("event")
        if isinstance(event, str):
            try:
                event = loads(event)
            except ValueError as exc:
                raise Reject("member") from exc
        check_event(event)
        sides[kind] = event
    return sides["UrlFeed"], sides["Message"]


def url_message(payload):
    ue, me = split_joined(payload)
    if ue is None or me is None:
        raise Reject("side")
    if ue.get("type") != "UrlFeed":
        ue, me = me, ue
    url, label = url_and_label(ue.get("data"))
    mdata = me.get("data")
    if mdata is None:
        raise Reject("no_data")
    if "originalMessageId" not in mdata:
        mid = ""
    else:
        m = mdata["originalMessageId"]
        if m is None or isinstance(m, (dict, list)):
            raise Reject("message_id")
        mid = m if isinstance(m, str) else json.dumps(m)
    return url, label, mid


HOST_CHARS = re.compile(r"^[A-Za-z0-9_.-]*")


def clean_host(part):
    if "@" in part:
        part = part.split("@", 1)[1]
    return HOST_CHARS.match(part).group(0).lower()


def hostname_path(url):
    s = re.sub(r"^(?i:https?://)", "", url, count=1)
    host = clean_host(s.split("/", 1)[0])
    if "/" in s:
        rest = s[s.index("/"):]
        path = re.match(r"^[^?#]*", rest).group(0)
    else:
        path = "/"
    return host, path


def tidy(url):
    if not url:
        return ""
    s = url.split("://", 1)[1] if "://" in url else url
    if s.endswith("/"):
        s = s[:-1]
    if "/" in s:
        host, path = s.split("/", 1)
        path = "/" + path
    else:
        host, path = s, ""
    return clean_host(host) + path


VALID = re.compile(r"^(?:[a-z0-9](?:[a-z0-9_-]{0,61}[a-z0-9])?\.)*[a-z](?:[a-z0-9_-]{0,61}[a-z0-9])?$")


def registrable_domain(host, rules):
    n = host[:-1] if host.endswith(".") else host
    labels = n.split(".")
    exact = {r for r in rules if not r.startswith(("!", "*."))}
    wild = {r[2:] for r in rules if r.startswith("*.")}
    exc = {r[1:] for r in rules if r.startswith("!")}
    depth = 0
    for d in range(1, len(labels) + 1):
        if ".".join(labels[-d:]) in exact:
            depth = max(depth, d)
        if d < len(labels) and ".".join(labels[-d:]) in wild:
            depth = max(depth, d + 1)
    exceptions = [e for e in range(1, len(labels) + 1) if ".".join(labels[-e:]) in exc]
    if exceptions:
        depth = max(exceptions) - 1
    if len(n) <= 253 and VALID.match(n) and depth >= 1 and len(labels) > depth:
        return ".".join(labels[-(depth + 1):])
    return host


def string_hash(s):
    """Scala's MurmurHash3.stringHash over UTF-16 code units."""
    units = list(s.encode("utf-16-be"))
    words = [(units[i] << 8) | units[i + 1] for i in range(0, len(units), 2)]

    def mul(a, b):
        return (a * b) & 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    def scramble(k):
        return mul(rotl(mul(k, 0xCC9E2D51), 15), 0x1B873593)

    h = 0xF7CA7FD2
    i = 0
    while i + 1 < len(words):
        h = (mul(rotl(h ^ scramble(((words[i] << 16) + words[i + 1]) & 0xFFFFFFFF), 13), 5) + 0xE6546B64) & 0xFFFFFFFF
        i += 2
    if i < len(words):
        h ^= scramble(words[i])
    h ^= len(words)
    h ^= h >> 16
    h = mul(h, 0x85EBCA6B)
    h ^= h >> 13
    h = mul(h, 0xC2B2AE35)
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h
