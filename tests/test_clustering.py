"""Clustering invariants, fixed-centre assignment and cluster reports."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests import reference_rules as ref
from threatlens.operators import clustering as C
from threatlens.operators.domains import SuffixRules
from threatlens.plans import jobs as J
from threatlens.plans import queries as Q
from threatlens.sources import tables as TB

VEC = ("classificationHash", "domainHash", "hostnameHash", "pathHash")


def _vectors(rows):
    return {(r.file_name, r.line_no): tuple(getattr(r, c) for c in VEC) for r in rows}


def test_fixed_centres_are_nearest(spark, tables):
    hashed = Q.hash_url_features(spark, tables).collect()
    vectors = _vectors(hashed)
    centres = []
    for key in sorted(vectors):
        if vectors[key] not in centres:
            centres.append(vectors[key])
        if len(centres) == 20:
            break
    assigned = {(r.file_name, r.line_no): r.cluster for r in Q.assign_clusters(spark, tables).collect()}
    assert set(assigned) == set(vectors)
    sizes = Counter()
    cost = defaultdict(int)
    for key, v in vectors.items():
        dists = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
        best = min(range(len(centres)), key=lambda i: (dists[i], i))
        assert assigned[key] == best
        sizes[best] += 1
        cost[best] += dists[best]
    assert {r.cluster: r["count"] for r in Q.cluster_sizes(spark, tables).collect()} == dict(sizes)
    got_cost = {r.cluster: (r.rows, int(r.cost)) for r in Q.cluster_cost(spark, tables).collect()}
    assert got_cost == {c: (sizes[c], cost[c]) for c in sizes}


def _check_labels(rows, vectors, k=20):
    labels = [r.cluster for r in rows]
    assert all(0 <= c < k for c in labels)
    by_vector = defaultdict(set)
    for r in rows:
        by_vector[vectors[(r.file_name, r.line_no)]].add(r.cluster)
    assert all(len(s) == 1 for s in by_vector.values())
    assert len(set(labels)) <= min(k, len(by_vector))


def test_fit_hashed_clusters_invariants(spark, tables):
    vectors = _vectors(Q.hash_url_features(spark, tables).collect())
    rows = Q.fit_hashed_clusters(spark, tables).collect()
    assert len(rows) == len(vectors)
    _check_labels(rows, vectors)


def test_fit_one_hot_clusters_invariants(spark, tables):
    rows = Q.fit_one_hot_clusters(spark, tables).collect()
    vectors = {(r.file_name, r.line_no): (r.url, r.classification) for r in rows}
    assert len(rows) == Q.extract_url_threats(spark, tables).count()
    _check_labels(rows, vectors)


def test_kmeans_labels_are_nearest_fitted_centre(spark):
    rng = np.random.default_rng(3)
    # Made-up feature rows: three well separated groups of hash-like vectors.
    groups = [np.array([1e9, 0, 0, 0]), np.array([0, -1e9, 0, 0]), np.array([0, 0, 1e9, 1e9])]
    rows = []
    for g, centre in enumerate(groups):
        for i in range(40):
            v = centre + rng.integers(-1000, 1000, 4)
            rows.append((f"g{g}", i, *[int(x) for x in v]))
    df = spark.createDataFrame(rows, "file_name string, line_no long, classificationHash long, domainHash long, hostnameHash long, pathHash long")
    labelled = C.cluster_hashed(df, k=3, max_iter=20).collect()
    by_group = defaultdict(set)
    for r in labelled:
        by_group[r.file_name].add(r.cluster)
    assert all(len(s) == 1 for s in by_group.values())
    assert len({next(iter(s)) for s in by_group.values()}) == 3


def test_small_batch_gives_one_cluster_per_vector(spark):
    # Made-up rows: fewer distinct vectors than clusters.
    rows = [("f", i, i % 3, 0, 0, 0) for i in range(7)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, classificationHash long, domainHash long, hostnameHash long, pathHash long")
    labelled = C.cluster_hashed(df, k=20).collect()
    per_vector = defaultdict(set)
    for r in labelled:
        per_vector[r.classificationHash].add(r.cluster)
    assert all(len(s) == 1 for s in per_vector.values())
    assert len({next(iter(s)) for s in per_vector.values()}) == 3


def test_labels_do_not_depend_on_layout(spark):
    # Made-up rows: the same ones in two orders and partitionings, some repeated.
    rows = [("f", i, i * 7919 % 101, i % 13, i % 7, i % 5) for i in range(400)]
    schema = "file_name string, line_no long, classificationHash long, domainHash long, hostnameHash long, pathHash long"
    one = C.cluster_hashed(spark.createDataFrame(rows, schema).coalesce(1), k=5)
    other = C.cluster_hashed(spark.createDataFrame(rows[::-1], schema).repartition(7), k=5)
    assert {r.line_no: r.cluster for r in one.collect()} == {r.line_no: r.cluster for r in other.collect()}
    single = C.cluster_hashed(spark.createDataFrame(rows[:1], schema))
    assert [r.cluster for r in single.collect()] == [0]


def test_cluster_reports(spark, tables):
    rule_list = [r.rule for r in TB.read_suffix_rules(spark, tables).collect()]
    rows = {(r.file_name, r.line_no): r for r in Q.extract_url_threats(spark, tables).collect()}
    cluster = {(r.file_name, r.line_no): r.cluster for r in Q.assign_clusters(spark, tables).collect()}
    domain = {k: ref.registrable_domain(ref.hostname_path(r.url)[0], rule_list) for k, r in rows.items()}

    mix = Counter((cluster[k], r.classification) for k, r in rows.items())
    totals = Counter(cluster.values())
    got_mix = {(r.cluster, r.classification): (r.rows, r.share) for r in Q.cluster_label_mix(spark, tables).collect()}
    assert set(got_mix) == set(mix)
    for key, n in mix.items():
        assert got_mix[key][0] == n and abs(got_mix[key][1] - n / totals[key[0]]) < 1e-12

    per_cluster = defaultdict(Counter)
    for k in rows:
        per_cluster[cluster[k]][domain[k]] += 1
    want_profile = {}
    for c, counts in per_cluster.items():
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5]
        for rank, (d, n) in enumerate(ordered, 1):
            want_profile[(c, rank)] = (d, n)
    got_profile = {(r.cluster, r.rank): (r.domainname, r.rows) for r in Q.cluster_domain_profile(spark, tables).collect()}
    assert got_profile == want_profile

    spread = defaultdict(lambda: [0, set(), set()])
    for k, r in rows.items():
        s = spread[domain[k]]
        s[0] += 1
        s[1].add(r.url)
        s[2].add(cluster[k])
    got_spread = {r.domainname: (r.rows, r.distinct_urls, r.clusters) for r in Q.domain_cluster_spread(spark, tables).collect()}
    assert got_spread == {d: (s[0], len(s[1]), len(s[2])) for d, s in spread.items()}

    preview = Q.preview_clusters(spark, tables).collect()
    first = sorted(rows)[:100]
    assert [(r.file_name, r.line_no) for r in sorted(preview, key=lambda r: (r.file_name, r.line_no))] == first


def test_sparse_one_hot_fit(spark, tables):
    """The sparse Lloyd fit: valid labels, and at convergence every point sits at its nearest centre."""
    from threatlens.operators import features as FE

    rows = Q.extract_url_threats(spark, tables)
    indexed = FE.index_categories(rows, ("file_name", "line_no"))
    labelled = C.cluster_one_hot(indexed, k=20, max_iter=50).collect()
    assert len(labelled) == rows.count()
    vectors = {(r.file_name, r.line_no): (r.urlIndex, r.classificationIndex) for r in labelled}
    _check_labels(labelled, vectors)

    url_size = int(max(r.urlIndex for r in labelled))
    class_size = int(max(r.classificationIndex for r in labelled))
    members = defaultdict(list)
    for r in labelled:
        members[r.cluster].append((int(r.urlIndex), int(r.classificationIndex)))

    def vec(u, c):
        x = np.zeros(class_size + url_size)
        if c < class_size:
            x[c] = 1
        if u < url_size:
            x[class_size + u] = 1
        return x

    centres = {j: np.mean([vec(u, c) for u, c in pts], axis=0) for j, pts in members.items()}
    order = sorted(centres)
    for r in labelled[:300]:
        x = vec(int(r.urlIndex), int(r.classificationIndex))
        dists = [float(np.sum((x - centres[j]) ** 2)) for j in order]
        assert dists[order.index(r.cluster)] <= min(dists) + 1e-9


def test_feed_jobs_label_every_accepted_line(spark, tables):
    urls = {(r.file_name, r.line_no): (r.url, r.classification) for r in Q.extract_url_threats(spark, tables).collect()}
    hashes = {(r.file_name, r.line_no): tuple(getattr(r, c) for c in VEC) for r in Q.hash_url_features(spark, tables).collect()}
    hashed = Q.cluster_feed_hashed(spark, tables).collect()
    assert {(r.file_name, r.line_no): (r.url, r.classification) for r in hashed} == urls
    assert {(r.file_name, r.line_no): tuple(getattr(r, c) for c in VEC) for r in hashed} == hashes
    _check_labels(hashed, hashes)

    index = {(r.file_name, r.line_no): (r.urlIndex, r.classificationIndex) for r in Q.index_categories(spark, tables).collect()}
    one_hot = Q.cluster_feed_one_hot(spark, tables).collect()
    assert {(r.file_name, r.line_no): (r.url, r.classification) for r in one_hot} == urls
    assert {(r.file_name, r.line_no): (r.urlIndex, r.classificationIndex) for r in one_hot} == index
    _check_labels(one_hot, index)


def test_stability_counts_pairs(spark):
    # Made-up clusters of four intervals; the third shares nothing with its neighbours.
    choose = np.random.default_rng(5)
    found = {day: {(f"u{n}", "x"): int(choose.integers(4)) for n in range(30) if choose.random() < 0.8} for day in (1, 2, 7)}
    found[4] = {("other", "x"): 0}
    rows = [(day, *item, cluster) for day, items in found.items() for item, cluster in items.items()]
    got = C.cluster_stability(spark.createDataFrame(rows, "interval int, url string, classification string, cluster int")).collect()
    want = {}
    for before, day in ((1, 2), (2, 4), (4, 7)):
        shared = sorted(found[before].keys() & found[day].keys())
        pairs = [(a, b) for i, a in enumerate(shared) for b in shared[:i]]
        old = {p for p in pairs if found[before][p[0]] == found[before][p[1]]}
        new = {p for p in pairs if found[day][p[0]] == found[day][p[1]]}
        want[day] = (before, len(shared), len(old), len(new), len(old & new), len(old & new) / len(old | new) if old | new else None)
    columns = ("previous", "shared", "together_before", "together_now", "together_both", "stability")
    assert {r.interval: tuple(r[c] for c in columns) for r in got} == want


def test_intervals_are_clustered_on_their_own(spark):
    # Made-up hashes; repeated rows add weight to an item and don't repeat it.
    rows = [(day, f"u{n}", "x", n % 5 * 10**6, day, 0, 0) for day in (1, 2) for n in range(40) for _ in range(1 + n % 3)]
    schema = "interval int, url string, classification string, classificationHash long, domainHash long, hostnameHash long, pathHash long"
    got = C.cluster_intervals(spark.createDataFrame(rows, schema), k=5).collect()
    assert len(got) == 80
    for day in (1, 2):
        assert len({(r.url, r.cluster) for r in got if r.interval == day}) == 40
        assert len({(int(r.url[1:]) % 5, r.cluster) for r in got if r.interval == day}) == 5
    assert C.cluster_intervals(spark.createDataFrame([], schema)).count() == 0


def test_a_fit_does_not_depend_on_the_number_of_shuffle_partitions(spark):
    columns = [F.xxhash64("id", F.lit(n)).bitwiseAND(F.lit((1 << 31) - 1)).alias(c) for n, c in enumerate(VEC)]
    hashed = spark.range(400).select(*columns)
    before, centres = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            centres.append([c.tolist() for c in C.fit_hashed(hashed).clusterCenters()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert centres[0] == centres[1]


def test_labelled_feed_keeps_its_features(spark, tmp_path):
    """Labels, preview and report read the features; none of them splits and hashes the URLs again."""
    line = '{"type": "UrlFeed", "data": {"url": "http://a%d.test/x", "classification": ["spam"]}}'
    feed = spark.createDataFrame([("f", i, line % i) for i in range(5)], "file_name string, line_no long, line string")
    rules = SuffixRules(spark.createDataFrame([("test", "icann")], "rule string, section string"))
    rows = J.cluster_feed_hashed(feed, rules, str(tmp_path), k=2, show=False).rows
    assert rows.count() == 5
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan and "Join" not in plan
