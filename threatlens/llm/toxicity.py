"""Toxic passages and document scores.

Every word carries a log-odds score: how much likelier it is in toxic documents
than in others.  Rare words borrow from the words that begin like them, through
Dirichlet priors.  The maximum-scoring segments of a document are its toxic
passages; one linear scan finds them all.  How high a passage must score to mean
something follows from extreme-value statistics: by chance alone, a text of ``m``
words has ``m * exp(-scale * s)`` passages that score ``s`` or more, up to a
constant.  A logistic curve turns the evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.llm.arrays import RangeHasher, TextSlice, batch_of, find_words, map_batches, mix, text_slices
from threatlens.session import new_work_dir
from threatlens.sources.tables import table_path

#: Word beginnings (in bytes) that lend their odds to rarer words; 0 is the whole word.
BEGINNINGS = (4, 6, 0)
#: A word or beginning counts from this many training documents on.
LEAST_DOCUMENTS = 4
#: Weight of the prior, in documents.
PRIOR = 4.0
#: Taken off every word's score, so that passages end soon after their last toxic word.
DRIFT = 0.4
#: The logistic curve is fitted to documents grouped by evidence, in steps of one over this.
EVIDENCE_STEPS = 1000

#: Words are runs of ASCII letters and non-ASCII characters.
_NOT_LETTERS = np.array([not (chr(b).isalpha() and b < 128 or b >= 128) for b in range(256)])
_FEATURES = pa.schema([("feature", pa.int64()), ("toxic", pa.int64()), ("other", pa.int64())])


@dataclass
class ToxicityModel:
    """Word scores, the scale of chance scores, and the logistic curve."""

    features: np.ndarray
    shares: np.ndarray
    base: float
    scale: float = 1.0
    bias: float = 0.0
    slope: float = 1.0

    def word_scores(self, keys: list[np.ndarray]) -> np.ndarray:
        share = np.full(len(keys[0]), self.base)
        for level in keys:
            if len(self.features):
                at = np.minimum(np.searchsorted(self.features, level), len(self.features) - 1)
                share = np.where(self.features[at] == level, self.shares[at], share)
        return np.log(share / (1 - share)) - np.log(self.base / (1 - self.base)) - DRIFT

    def evidence(self, passages: list[tuple[int, int, float]], words: int) -> float:
        """Log of how much the passages exceed what chance gives in a text of this length."""
        chance = np.log(words + 1.0)
        return float(sum(max(self.scale * score - chance, 0.0) for _, _, score in passages))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.bias + self.slope * np.log1p(evidence))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximum-scoring segments as (first, end, score), in one pass.

    No segment can be extended or joined with another without losing score.
    Words of equal sign are taken together first, so the pass is over runs.
    """
    positive = scores > 0
    if not positive.any():
        return []
    edges = np.flatnonzero(np.append(True, positive[1:] != positive[:-1]))
    sums = np.add.reduceat(scores, edges)
    ends = np.append(edges[1:], len(scores))
    total, found = 0.0, []
    for begin, end, value in zip(edges.tolist(), ends.tolist(), sums.tolist(), strict=True):
        before, total = total, total + value
        if value <= 0:
            continue
        first, low, high = begin, before, total
        while True:
            place = len(found) - 1
            while place >= 0 and found[place][2] >= low:
                place = found[place][4]
            if place < 0 or found[place][3] >= high:
                found.append((first, end, low, high, place))
                break
            first, low = found[place][0], found[place][2]
            del found[place:]
    return [(first, end, high - low) for first, end, low, high, _ in found]


def _word_keys(text: TextSlice) -> tuple[object, list[np.ndarray]]:
    text = text.lowered()
    words = find_words(text, _NOT_LETTERS)
    hasher = RangeHasher(text.data)
    keys = []
    for length in BEGINNINGS:
        ends = np.minimum(words.starts + length, words.ends) if length else words.ends
        keys.append(mix(hasher(words.starts, ends) + np.uint64(length)).view(np.int64))
    return words, keys


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each word and beginning occurs."""
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for text in text_slices(batch.column(0)):
            words, keys = _word_keys(text)
            docs = np.tile(words.documents(), len(keys))
            features = np.concatenate(keys)
            _, once = np.unique(features.view(np.uint64) ^ mix(docs.astype(np.uint64)), return_index=True)
            found, codes = np.unique(features[once], return_inverse=True)
            marked = np.bincount(codes, toxic[text.first + docs[once]], len(found)).astype(np.int64)
            yield batch_of(_FEATURES, found, marked, np.bincount(codes, minlength=len(found)) - marked)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    All of them count.  Null ids, texts and labels are left out.  Without any
    labelled text every document scores one half.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "toxicity")
    rows = _labelled_texts(docs, labels)
    rows.write.parquet(f"{work}/labelled")
    rows = spark.read.schema(rows.schema).parquet(f"{work}/labelled")
    counts = rows.transform(map_batches, _count_features, "feature long, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    table = counts.where(F.col("toxic") + F.col("other") >= LEAST_DOCUMENTS).toPandas()
    toxic, number = rows.agg(F.sum("toxic"), F.count("*")).first()
    if not number or not toxic or toxic == number:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.5, slope=0.0, bias=0.0 if not number else 4.0 * (1 if toxic else -1))
    base = toxic / number
    table = table.sort_values("feature")
    shares = (table["toxic"] + PRIOR * base) / (table["toxic"] + table["other"] + PRIOR)
    model = ToxicityModel(table["feature"].to_numpy(), shares.to_numpy(), base)
    seen = rows.transform(map_batches, partial(_best_passages, model=model), "score double, words long, toxic int")
    seen.write.parquet(f"{work}/scores")
    _calibrate(model, spark.read.schema(seen.schema).parquet(f"{work}/scores"))
    return model


def _labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of the labelled documents.

    The labels grow with the documents, so they are never broadcast.  Each task holds its
    share of them in memory and the texts stream past, which need not be sorted.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("__id"), "toxic")
    texts = docs.select("doc_id", "text").where("text is not null")
    return texts.join(labels.hint("shuffle_hash"), F.col("doc_id") == F.col("__id")).select("text", "toxic")


def _best_passages(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("score", pa.float64()), ("words", pa.int64()), ("toxic", pa.int32())])
    for batch in batches:
        for text in text_slices(batch.column(0)):
            found = list(_passages(text, model))
            best = [max((p[2] for p in passages), default=0.0) for passages, _, _ in found]
            yield batch_of(schema, best, [n for _, n, _ in found], batch.column(1).slice(text.first, len(text)))


def _calibrate(model: ToxicityModel, seen: DataFrame) -> None:
    """Fit the scale to the best passages of other documents, then the logistic curve to all."""
    # Rounded scores have few different values, so the quantiles need little memory.
    quarters = F.percentile(F.round("score", 4), F.array(F.lit(0.25), F.lit(0.75)))
    low, high = seen.where("toxic = 0").agg(quarters).first()[0]
    # In an extreme-value distribution the middle half of the values spans 1.5725 / scale.
    model.scale = float(np.clip(1.5725 / max(high - low, 1e-3), 0.25, 4.0))
    evidence = F.log1p(F.greatest(model.scale * F.col("score") - F.log(F.col("words") + 1.0), F.lit(0.0)))
    groups = seen.select(evidence.alias("x"), "toxic").groupBy(F.floor(F.col("x") * EVIDENCE_STEPS), "toxic")
    groups = groups.agg(F.avg("x").alias("x"), F.count("*").alias("n")).toPandas()  # evidence is a logarithm, so they are few
    x, toxic, number = (groups[name].to_numpy() for name in ("x", "toxic", "n"))
    features = np.stack([np.ones(len(x)), x], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (number * (toxic - p)) - 0.01 * weights
        curve = (features * (number * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    model.bias, model.slope = float(weights[0]), float(max(weights[1], 0.0))


def _passages(text: TextSlice, model: ToxicityModel) -> Iterator[tuple[list, int, np.ndarray]]:
    """For each document: its segments in words, its number of words, and the byte edges of the segments."""
    words, keys = _word_keys(text)
    scores = model.word_scores(keys)
    docs = words.documents()
    again = (keys[-1][1:] == keys[-1][:-1]) & (docs[1:] == docs[:-1])
    scores[1:][again] = -DRIFT  # a word said again at once adds no evidence
    for row, (begin, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        found = maximal_segments(scores[begin:end]) if end > begin else []
        places = [(int(words.starts[begin + a] - text.offsets[row]), int(words.ends[begin + b - 1] - text.offsets[row])) for a, b, _ in found]
        yield found, end - begin, places


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``passages``, the significant ones, as byte ranges with their scores.

    The columns replace others of these names; all rows and other columns stay.
    Null and empty texts get the score of a text without any toxic word.
    """
    kept = docs.drop("toxicity", "passages")
    passage = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())])
    schema = T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("passages", T.ArrayType(passage))])
    return kept.transform(map_batches, partial(_score_batches, model=model, place=kept.columns.index("text")), schema)


def _score_batches(batches: Iterator[pa.RecordBatch], model: ToxicityModel, place: int) -> Iterator[pa.RecordBatch]:
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    for batch in batches:
        for text in text_slices(batch.column(place)):
            evidence, passages = [], []
            for found, words, places in _passages(text, model):
                chance = np.log(words + 1.0)
                evidence.append(model.evidence(found, words))
                passages.append([{"start": a, "end": b, "score": s} for (a, b), (_, _, s) in zip(places, found, strict=True) if model.scale * s > chance])
            rows = batch.slice(text.first, len(text))
            scores = model.probability(np.array(evidence))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores), pa.array(passages, passage)], names=[*batch.schema.names, "toxicity", "passages"])


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep the documents that score below ``threshold``; columns stay as they are."""
    clean = partial(_clean_rows, model=fit_toxicity(docs, labels), place=docs.columns.index("text"), threshold=threshold)
    return docs.transform(map_batches, clean, docs.schema)


def _clean_rows(batches: Iterator[pa.RecordBatch], model: ToxicityModel, place: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for scored in _score_batches(batches, model, place):
        *columns, toxicity, _ = scored.columns
        rows = pa.RecordBatch.from_arrays(columns, names=scored.schema.names[:-2])
        yield rows.filter(pc.less(toxicity, threshold))


def in_fold(folds: int, fold: int) -> Column:
    """True for documents whose id, written as text, has this CRC-32 remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the labels of four folds of five."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels")).where(~in_fold(5, 0))
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
