"""URL splitting, exact-match keys, registrable domains and the string hash."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests import reference_rules as ref
from threatlens.functions.murmur import hash_texts, string_hash
from threatlens.functions.urls import tidy_url, url_hostname, url_path
from threatlens.operators.domains import SuffixRules, resolve_domains
from threatlens.plans import queries as Q
from threatlens.sources import tables as TB

# Made-up URLs on reserved example names: url, hostname, path, tidy key.
URL_CASES = [
    ("http://example.com/a", "example.com", "/a", "example.com/a"),
    ("www.example.com", "www.example.com", "/", "www.example.com"),
    ("HTTPS://WWW.Example.COM/A/b/?q=1#f", "www.example.com", "/A/b/", "www.example.com/A/b/?q=1#f"),
    ("http://user:pw@a.example.co.uk:8080/x/", "a.example.co.uk", "/x/", "a.example.co.uk/x"),
    ("http://example.com/a//", "example.com", "/a//", "example.com/a/"),
    ("http://example.com/a#f?q", "example.com", "/a", "example.com/a#f?q"),
    ("http://example.com?q=1", "example.com", "/", "example.com"),
    ("http://example.com?next=/a", "example.com", "/a", "example.com/a"),
    ("http://example.com?u=x@example.org", "example.org", "/", "example.org"),
    ("ftp://files.example.org/a", "ftp", "//files.example.org/a", "files.example.org/a"),
    ("example.com/r?u=http://example.org/x", "example.com", "/r", "example.org/x"),
    ("mailto:bob@Example.org", "example.org", "/", "example.org"),
    ("http://a@b@example.com/", "b", "/", "b"),
    ("http://192.0.2.1:80/x", "192.0.2.1", "/x", "192.0.2.1/x"),
    ("http://[::1]/x", "", "/x", "/x"),
    ("http://bücher.example.com/", "b", "/", "b"),
    ("http://www.example.com./", "www.example.com.", "/", "www.example.com."),
    ("http://example.com/a/../%41", "example.com", "/a/../%41", "example.com/a/../%41"),
    ("//example.com/a", "", "//example.com/a", "//example.com/a"),
    ("http://", "", "/", ""),
    ("", "", "/", ""),
    (" http://example.com/\t", "", "//example.com/\t", "example.com/\t"),
]

RULES = [
    "com", "net", "org", "uk", "co.uk", "ck", "*.ck", "!www.ck", "io", "github.io", "example.com",
    "kawa", "*.kawa", "!city.kawa", "test", "co.test",
]
# host, registrable domain.
DOMAIN_CASES = [
    ("www.example.com", "www.example.com"),
    ("a.www.example.com", "www.example.com"),
    ("a.b.example.co.uk", "example.co.uk"),
    ("a.b.github.io", "b.github.io"),
    ("a.b.c.ck", "b.c.ck"),
    ("a.www.ck", "www.ck"),
    ("a.b.city.kawa", "city.kawa"),
    ("x.y.kawa", "x.y.kawa"),
    ("w.x.y.kawa", "x.y.kawa"),
    ("www.shop.org.", "shop.org"),
    ("a_b.shop.org", "shop.org"),
    ("1.shop.org", "shop.org"),
    ("co.uk", "co.uk"),
    ("co.uk.", "co.uk."),
    ("localhost", "localhost"),
    ("a.b.invalidtld", "a.b.invalidtld"),
    ("10.0.0.1", "10.0.0.1"),
    ("_a.shop.org", "_a.shop.org"),
    ("a..shop.org", "a..shop.org"),
    ("", ""),
]


def test_url_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in URL_CASES], "url string")
    got = {
        r.url: (r.h, r.p, r.t)
        for r in df.select("url", url_hostname(F.col("url")).alias("h"), url_path(F.col("url")).alias("p"), tidy_url(F.col("url")).alias("t")).collect()
    }
    for url, host, path, key in URL_CASES:
        assert got[url] == (host, path, key), url
        assert ref.hostname_path(url) == (host, path)
        assert ref.tidy(url) == key


def test_domain_cases(spark):
    rules = SuffixRules(spark.createDataFrame([(r, "ICANN") for r in RULES], "rule string, section string"))
    hosts = spark.createDataFrame([(h,) for h, _ in DOMAIN_CASES], "hostname string")
    got = {r.hostname: r.domainname for r in resolve_domains(hosts, "hostname", rules).collect()}
    for host, want in DOMAIN_CASES:
        assert got[host] == want, host
        assert ref.registrable_domain(host, RULES) == want, host


def test_normalize_urls_matches_rules(spark, tables):
    rule_list = [r.rule for r in TB.read_suffix_rules(spark, tables).collect()]
    got = Q.normalize_urls(spark, tables).collect()
    urls = {r.url for r in Q.extract_url_threats(spark, tables).collect()}
    assert {r.url for r in got} == urls
    for r in got:
        host, path = ref.hostname_path(r.url)
        assert (r.hostname, r.path) == (host, path), r.url
        assert r.domainname == ref.registrable_domain(host, rule_list), r.url
        assert r.topLevelPrivateDomain == r.domainname and r.isMalformed is False and r.fullUrl == r.url
    collapsed = {r.url: r for r in Q.collapse_subdomains(spark, tables).collect()}
    assert all(collapsed[r.url].hostname == r.domainname for r in got)


def test_tidy_groups(spark, tables):
    rows = Q.extract_url_threats(spark, tables).collect()
    keys: dict[str, set] = {}
    reports: dict[str, int] = {}
    for r in rows:
        k = ref.tidy(r.url)
        keys.setdefault(k, set()).add(r.url)
        reports[k] = reports.get(k, 0) + 1
    want = {k: (len(v), reports[k]) for k, v in keys.items() if len(v) >= 2}
    got = {r.tidy: (r.variants, r.reports) for r in Q.group_urls_by_tidy_key(spark, tables).collect()}
    assert got == want


HASH_CASES = {
    "": 377927480, "/": 1264898746, "a": -1454233464, "ab": -1952917201, "abc": -112296174,
    "phish": 724032401, "malware": 515190329, "spam": -968642263, "example.com": -1050240798,
    "www.example.com": -1974707360, "/a/b": -1503309860, "é": -479416003, "a😀b": -115914832,
}


def test_hash_vectors(spark):
    df = spark.createDataFrame([(s,) for s in HASH_CASES], "s string")
    got = {r.s: r.h for r in df.select("s", string_hash("`s`").alias("h")).collect()}
    assert got == HASH_CASES
    assert all(ref.string_hash(s) == h for s, h in HASH_CASES.items())


def test_hash_matches_scala_library(spark):
    rnd = random.Random(7)
    alphabet = "abcXYZ09/.:?=&%é中😀 \t"
    strings = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 60))) for _ in range(400)]
    jvm = spark.sparkContext._jvm
    scala = getattr(getattr(jvm.scala.util.hashing, "MurmurHash3$"), "MODULE$")
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = {r.s: r.h for r in df.select("s", string_hash("`s`").alias("h")).collect()}
    for s in strings:
        assert got[s] == scala.stringHash(s) == ref.string_hash(s), s


def test_hash_of_mixed_lengths_and_nulls(spark):
    strings = [None, "x" * 5001, "", "ab", None, "é" * 40, "a😀b"]
    df = spark.createDataFrame(list(enumerate(strings)), "i int, s string").coalesce(1)
    got = {r.i: r.h for r in df.select("i", string_hash("`s`").alias("h")).collect()}
    assert got == {i: None if s is None else ref.string_hash(s) for i, s in enumerate(strings)}
    assert hash_texts(["ab", "", "abc"]).tolist() == [HASH_CASES["ab"], HASH_CASES[""], HASH_CASES["abc"]]


def test_hash_url_features(spark, tables):
    rows = {(r.file_name, r.line_no): r for r in Q.hash_url_features(spark, tables).collect()}
    rule_list = [r.rule for r in TB.read_suffix_rules(spark, tables).collect()]
    assert len(rows) == Q.extract_url_threats(spark, tables).count()
    for r in rows.values():
        host, path = ref.hostname_path(r.url)
        domain = ref.registrable_domain(host, rule_list)
        assert (r.domainHash, r.hostnameHash, r.pathHash, r.classificationHash) == (
            ref.string_hash(domain), ref.string_hash(host), ref.string_hash(path), ref.string_hash(r.classification),
        )


def test_record_ids(spark, tables):
    for r in Q.build_url_records(spark, tables).collect():
        assert r.id == ref.string_hash(r.url)
    for r in Q.build_url_message_records(spark, tables).collect():
        assert r.id == ref.string_hash(r.url + r.messageId)


def test_index_and_one_hot(spark, tables):
    rows = Q.extract_url_threats(spark, tables).collect()

    def ranks(values):
        counts: dict[str, int] = {}
        for v in values:
            counts[v] = counts.get(v, 0) + 1
        order = sorted(counts, key=lambda v: (-counts[v], v.encode("utf-8")))
        return {v: i for i, v in enumerate(order)}

    url_rank = ranks(r.url for r in rows)
    label_rank = ranks(r.classification for r in rows)
    indexed = {(r.file_name, r.line_no): r for r in Q.index_categories(spark, tables).collect()}
    for r in rows:
        got = indexed[(r.file_name, r.line_no)]
        assert (got.urlIndex, got.classificationIndex) == (url_rank[r.url], label_rank[r.classification])
    encoded = {(r.file_name, r.line_no): r for r in Q.assemble_one_hot_features(spark, tables).collect()}
    for key, got in indexed.items():
        hot = []
        if got.classificationIndex < len(label_rank) - 1:
            hot.append(int(got.classificationIndex))
        if got.urlIndex < len(url_rank) - 1:
            hot.append(len(label_rank) - 1 + int(got.urlIndex))
        assert encoded[key].hot == hot
        assert encoded[key].features_size == len(label_rank) + len(url_rank) - 2


def test_feature_vectors_are_hashes(spark, tables):
    hashed = {(r.file_name, r.line_no): r for r in Q.hash_url_features(spark, tables).collect()}
    for r in Q.assemble_hashed_features(spark, tables).collect():
        h = hashed[(r.file_name, r.line_no)]
        assert r.features == [float(h.classificationHash), float(h.domainHash), float(h.hostnameHash), float(h.pathHash)]


def test_hosts_stay_without_rules(spark):
    rules = SuffixRules(spark.createDataFrame([], "rule string, section string"))
    hosts = spark.createDataFrame([("www.a.test",), ("",), ("b",)], "hostname string")
    assert all(r.domainname == r.hostname for r in resolve_domains(hosts, "hostname", rules).collect())
