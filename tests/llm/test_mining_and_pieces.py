"""SentencePiece encoding, phrase mining and vector clusters against the library and brute force.  All data are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from threatlens.llm import sentence_pieces, vector_blocks


def test_pieces_match_the_library(spark):
    choose = random.Random(11)
    parts = ["a", "b", " ", "  ", "▁", "\n", "the", "é", "\t", "\U0001f642", "\0", "<s>", "<0x0A>", "ing", " th", "　"]
    texts = [None, "", " ", "   ", "x" * 50_000, "word " * 20_000]
    texts += ["".join(choose.choices(parts, k=choose.randint(1, 12))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("decoded", F.lit(1))
    model = sentence_pieces.read_model()
    library = SentencePieceProcessor(model_proto=model)
    encoded = sentence_pieces.encode_pieces(docs.repartition(3), model)
    assert encoded.columns == ["doc_id", "text", "decoded", "piece_ids"]
    for row in sentence_pieces.decode_pieces(encoded, model).collect():
        assert list(row.piece_ids) == library.encode(row.text or "")
        assert row.decoded == (library.decode(library.encode(row.text)) if row.text else "")
    assert sentence_pieces.encode_pieces(docs.limit(0), model).count() == 0


def test_pieces_are_right_after_the_table_starts_afresh(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_CHARS", 5)
    table = sentence_pieces.ChunkTable(sentence_pieces.read_model())
    for text in ("some words", "other words", "some words"):
        [(count, ids, offsets)] = table.encode(pa.array([text, "", text]))
        own = table.model.encode(text)
        assert (count, ids.tolist(), offsets.tolist()) == (3, own + own, [0, len(own), len(own), 2 * len(own)])


def collocations_by_loops(rows, support: int, longest: int) -> dict:
    count, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for clause in re.split("[.,;:!?\n-\r]", lowered):
            found = [w for w in re.split("[ \t]+", clause) if w]
            totals[lang] += len(found)
            count.update((lang, *found[i : i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    frequent = {p: a for p, a in count.items() if a >= support and len(p) > 2}
    inner = {
        (p[0], *p[i : i + k])
        for p, a in frequent.items()
        for k in range(2, len(p) - 1)
        for i in range(1, len(p) - k + 1)
        if a >= count[(p[0], *p[i : i + k])]
    }
    scores = {}
    for phrase, a in frequent.items():
        if phrase not in inner:
            lang, *found = phrase
            cuts = []
            for k in range(1, len(found)):
                left, right = count[(lang, *found[:k])], count[(lang, *found[k:])]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            scores[lang, " ".join(found)] = (a, left, right, totals[lang], score)
    return scores


def test_vector_clusters_match_loops(spark, tmp_path):
    choose = random.Random(13)
    rows = [(n, [choose.uniform(-2, 2) for _ in range(64)]) for n in range(300)] + [(900 + n, [0.5] * 64) for n in range(20)]
    odd = [(1001, None), (1002, []), (1003, [1.0] * 63), (1004, [None] + [1.0] * 63), (1005, [float("nan")] * 64), (1006, [float("-inf")] * 64)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(str(tmp_path / "embeddings.parquet")).collect()}
    points = {n: [int(64 * x // 1) for x in stored[n]] for n, _ in rows}
    centroids = [points[n] for n in sorted(points, key=lambda n: hashlib.sha256(f"1:{n}".encode()).hexdigest())[:16]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(3):
        members = {}
        for point in points.values():
            members.setdefault(nearest(point)[1], []).append(point)
        centroids = [[sum(x) // len(members[j]) for x in zip(*members[j], strict=True)] if j in members else c for j, c in enumerate(centroids)]
    want = {n: nearest(p) for n, p in points.items()}
    inertia = Counter()
    for distance, cluster in want.values():
        inertia[cluster] += distance
    got = vector_blocks.embedding_clusters(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == want
    for row in got:
        assert (row.cluster_inertia, row.inertia) == (inertia[row.cluster], sum(inertia.values()))
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()


def test_odd_vector_tables(spark):
    """Repeated rows are points of their own, empty clusters stay, and a narrow last block counts."""
    rows = spark.createDataFrame([(1, [0, 0, 0]), (1, [0, 0, 0]), (2, [0, 0, 9])], "id long, v array<long>")
    labelled, centroids = vector_blocks.cluster_vectors(rows, "id", "v", [[0, 0, 0], [0, 0, 0], [0, 0, 8]], rounds=1, width=2)
    assert sorted(map(tuple, labelled.select("id", "cluster", "distance").collect())) == [(1, 0, 0), (1, 0, 0), (2, 2, 0)]
    assert centroids == [[0, 0, 0], [0, 0, 0], [0, 0, 9]]
    assert vector_blocks.cluster_vectors(rows.limit(0), "id", "v", [])[0].count() == 0
