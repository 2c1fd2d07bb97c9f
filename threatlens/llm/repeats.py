"""Removal of long byte passages that also start earlier in the corpus.

Every byte covered by a string of ``length`` bytes that starts earlier as well
(in a document with a smaller id, or further left in the same one) is removed.
Sorting all suffixes of a corpus would move many times its size, so the index
is sparse and the suffixes are found in two steps:

* In each window of ``length`` bytes the short string with the smallest hash is
  its *anchor*.  Equal windows have equal anchors, so only windows around an
  anchor that occurs more than once can repeat.
* Those windows go to the partition of their anchor, which keeps a logarithmic
  family of suffix arrays.  A new batch gets a suffix array of its own, is
  scanned against the levels there are, and becomes a level; levels of like size
  merge.  Suffixes are ordered by a 64-bit fingerprint of their first ``length``
  bytes: equal strings lie side by side, which is all that the scan looks for.

A text that occurs whole in several documents is indexed once.

A document is told by its id and text: rows that repeat both are one document and
lose the same bytes.  Texts that share an id count as parts of one document, each
at a place of its own (``PLACE_BITS``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.llm.arrays import RangeHasher, TextSlice, batch_of, map_batches, mix, text_slices
from threatlens.operators.common import materialize
from threatlens.sources.tables import table_path

#: Bytes of an anchor string.
ANCHOR_BYTES = 24
#: An anchor in more texts than this is common; its windows are spread by their own fingerprints.
COMMON_TEXTS = 4096
#: Lower bits of a place: the offset in a text.  Those above tell texts of the same id apart.
PLACE_BITS = 40

_TEXTS = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("place", pa.int64()), ("n_bytes", pa.int64())])
_ANCHORS = pa.schema([("anchor", pa.int64()), ("salt", pa.int64()), ("text_id", pa.int64()), ("repeated", pa.bool_())])
#: ``windows`` windows from byte ``start``: with their bytes, or one with its fingerprint, or (no content) known repeats.
_PIECES = pa.schema([("route", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()), ("content", pa.binary())])
_RUNS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64())])
_TYPES = {pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean"}


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Runs of windows of ``length`` bytes that also start earlier.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Returns ``doc_id``, ``start``
    (byte offset of the first window) and ``windows`` (their number); runs of a
    document may touch or overlap.  If texts share an id, it is not told whose
    runs they are; ``cut_repeats`` tells.  Null, empty and shorter texts have none, and
    rows without an id neither have nor cause any.
    """
    return _find_runs(docs, length).withColumn("start", F.col("start").bitwiseAND((1 << PLACE_BITS) - 1))


def _find_runs(docs: DataFrame, length: int) -> DataFrame:
    """The same, with places (see ``PLACE_BITS``) for offsets."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    texts = materialize(docs.transform(map_batches, partial(_describe, length=length), _ddl(_TEXTS)))
    firsts = texts.groupBy("text_id").agg(F.min("doc_id").alias("first"))

    anchors = docs.select("text").transform(map_batches, partial(_anchors, length=length), _ddl(_ANCHORS))
    met = F.count("*").over(Window.partitionBy("anchor", "salt"))
    repeated = materialize(anchors.withColumn("met", met).where("repeated or met > 1").select("anchor", "text_id"))
    common = repeated.groupBy("anchor").count().where(F.col("count") > COMMON_TEXTS).select("anchor", F.lit(True).alias("common"))
    wanted = repeated.join(common, "anchor", "left").groupBy("text_id").agg(
        F.collect_list("anchor").alias("anchors"), F.collect_list(F.when(F.col("common"), F.col("anchor"))).alias("common")
    )
    wanted = wanted.join(firsts, "text_id").select(F.col("first").alias("doc_id"), "anchors", "common")
    pieces = wanted.join(docs, "doc_id").select("doc_id", "text", "anchors", "common")
    pieces = pieces.transform(map_batches, partial(_pieces, length=length), _ddl(_PIECES))
    runs = pieces.repartition("route").transform(map_batches, partial(_scan_family, length=length), _ddl(_RUNS))
    copies = texts.join(firsts, "text_id").where("doc_id <> first")
    return runs.union(copies.select("doc_id", "place", F.col("n_bytes") - length + 1))


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Add what is left of each text without its repeated passages.

    New columns: ``removed``, the byte ranges that went (``start``, ``end``; in
    order, not touching), and ``kept``, the other bytes in a row.  They replace
    columns of these names; all other columns and all rows stay.
    """
    runs = _find_runs(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("__runs"))
    docs, runs = docs.drop("removed", "kept"), runs.withColumnRenamed("doc_id", "__id")
    # Documents with an id are read as in _find_runs, so that Spark shuffles their texts only once.
    joined = docs.where("doc_id is not null").join(runs, F.col("doc_id") == F.col("__id"), "left").drop("__id")
    joined = joined.unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    fields = [f for f in joined.schema.fields if f.name != "__runs"]
    schema = T.StructType([*fields, T.StructField("removed", T.ArrayType(span)), T.StructField("kept", T.BinaryType())])
    return joined.transform(map_batches, partial(_cut, length=length), schema)


def drop_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Take repeated passages out of ``text``; other columns stay as they are.

    Of a character that was cut in two, both parts go.  Documents of which nothing
    is left are dropped; texts that were null or empty before stay.
    """
    own = {name: f"__own_{name}" for name in ("removed", "kept") if name in docs.columns}
    cut = cut_repeats(docs.withColumnsRenamed(own), length)
    text = F.when(F.size("removed") > 0, _whole_characters("kept")).otherwise(F.col("text"))
    left = cut.withColumn("text", text).where("size(removed) = 0 or text <> ''")
    return left.select(*(F.col(own.get(name, name)).alias(name) for name in docs.columns))


@F.pandas_udf(T.StringType())
def _whole_characters(column: pd.Series) -> pd.Series:
    return column.map(lambda kept: kept.decode("utf-8", "ignore"))


def repeated_passages(spark, folder: str) -> DataFrame:
    """What ``documents`` lose when every passage of 100 bytes stays only where it comes first."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return cut_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(removed, 0L, (total, span) -> total + span.end - span.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_TYPES[f.type]}" for f in schema)


def _text_ids(text: TextSlice, hasher: RangeHasher) -> np.ndarray:
    sizes = np.diff(text.offsets).astype(np.uint64)
    return mix(hasher(text.offsets[:-1], text.offsets[1:]) + mix(sizes)).view(np.int64)


def _first_place(text: bytes | memoryview | np.ndarray) -> int:
    return (zlib.crc32(text) & 0x3FFFFF) << PLACE_BITS


def _first_places(text: TextSlice) -> np.ndarray:
    return np.array([_first_place(text.data[a:b]) for a, b in zip(text.offsets[:-1], text.offsets[1:], strict=True)], dtype=np.int64)


def _describe(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in text_slices(batch.column(1)):
            sizes = np.diff(text.offsets)
            long = sizes >= length
            ids = _text_ids(text, RangeHasher(text.data))
            doc_ids = batch.column(0).slice(text.first, len(text)).to_numpy()
            yield batch_of(_TEXTS, doc_ids[long], ids[long], _first_places(text)[long], sizes[long])


def _anchor_runs(text: TextSlice, hasher: RangeHasher, length: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its hash, the first and last window it serves, and its document's index."""
    size = len(text.data) - ANCHOR_BYTES + 1
    if size < 1 or not np.any(np.diff(text.offsets) >= length):
        nothing = np.zeros(0, dtype=np.int64)
        return nothing, nothing, nothing, nothing
    at = np.arange(size)
    hashes = hasher(at, at + ANCHOR_BYTES)
    # Smallest hash first, then the leftmost place: 28 bits of hash over 36 bits of position.
    least = (hashes >> np.uint64(36) << np.uint64(36)) | at.astype(np.uint64)
    covered, reach = 1, length - ANCHOR_BYTES + 1
    while covered < reach:
        step = min(covered, reach - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    docs = np.repeat(np.arange(len(text)), np.maximum(np.diff(text.offsets) - length + 1, 0))
    rank = np.arange(len(docs)) - np.searchsorted(docs, docs)
    windows = text.offsets[docs] + rank
    places = (least[windows] & np.uint64((1 << 36) - 1)).astype(np.int64)
    new = np.ones(len(places), dtype=bool)
    new[1:] = (places[1:] != places[:-1]) | (docs[1:] != docs[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places)) - 1
    return hashes[places[first]].view(np.int64), windows[first], windows[last], docs[first]


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each text's anchors.  Those met again within a slice are known to repeat and need not meet others."""
    for batch in batches:
        for text in text_slices(batch.column(0)):
            hasher = RangeHasher(text.data)
            anchor, _, _, docs = _anchor_runs(text, hasher, length)
            texts = _text_ids(text, hasher)[docs]
            order = np.lexsort((texts, anchor))
            anchor, texts, docs = anchor[order], texts[order], docs[order]
            same = anchor[1:] == anchor[:-1]
            same_text = same & (texts[1:] == texts[:-1])
            new = np.append(True, ~same_text)[: len(anchor)]
            lead = np.append(True, ~same)[: len(anchor)]
            # Within one text an anchor repeats at two places; two copies of a text do not count.
            within = np.append(False, same_text & (docs[1:] == docs[:-1]))[: len(anchor)]
            pair = np.cumsum(new) - 1
            owner = np.cumsum(lead) - 1
            repeats = np.bincount(pair, within, int(new.sum())) > 0
            several = np.bincount(owner[new], minlength=int(lead.sum())) > 1
            salt = np.where(lead, 0, texts | 1)
            yield batch_of(_ANCHORS, anchor[new], salt[new], texts[new], several[owner[new]] | repeats)


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)])
    content = data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(content.tobytes())])


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The windows of repeated anchors, by the anchor they have to meet others at.

    A piece that this task has sent from an earlier place is not sent again: all
    its windows are known to repeat.
    """
    sent = SuffixFamily()
    for batch in batches:
        for text in text_slices(batch.column(1)):
            rows = batch.slice(text.first, len(text))
            ids = rows.column(0).to_numpy()
            hasher = RangeHasher(text.data)
            anchor, first, last, docs = _anchor_runs(text, hasher, length)
            repeated = np.isin(anchor, rows.column(2).flatten().to_numpy())
            anchor, first, last, docs = anchor[repeated], first[repeated], last[repeated], docs[repeated]
            owners, starts, counts = ids[docs], first - text.offsets[docs] + _first_places(text)[docs], last - first + 1
            marks = mix(hasher(first, last + length) ^ mix(counts.astype(np.uint64)))
            sent.add(marks, owners, starts)
            first_owners, first_starts = sent.first(marks)
            fresh = (first_owners == owners) & (first_starts == starts)
            yield _known(owners[~fresh], starts[~fresh], counts[~fresh])
            common = np.isin(anchor, rows.column(3).flatten().to_numpy()) & fresh
            plain = fresh & ~common
            content = _gather(text.data, first[plain], counts[plain] + length - 1)
            yield batch_of(_PIECES, anchor[plain], owners[plain], starts[plain], counts[plain], content)
            if common.any():
                sizes = counts[common]
                steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                windows = np.repeat(first[common], sizes) + steps
                single = SuffixFamily()
                repeats = single.add(hasher(windows, windows + length), np.repeat(owners[common], sizes), np.repeat(starts[common], sizes) + steps)
                marks, found, places = single.levels[0]
                content = _gather(marks.view(np.uint8), np.arange(len(marks)) * 8, np.full(len(marks), 8))
                yield batch_of(_PIECES, marks.view(np.int64), found, places, np.ones(len(marks), np.int64), content)
                yield _known(*_runs(*repeats))


def _known(docs: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    """Rows for windows that are known to repeat; their route only spreads them."""
    new = np.ones(len(docs), dtype=bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + windows[:-1])
    if len(docs):
        docs, starts, windows = docs[new], starts[new], np.add.reduceat(windows, np.flatnonzero(new))
    return batch_of(_PIECES, docs + starts, docs, starts, windows, pa.nulls(len(starts), pa.binary()))


def _runs(docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join single windows that follow each other in a document."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    new = np.ones(len(docs), dtype=bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return docs[first], starts[first], np.diff(np.append(first, len(docs)))


class SuffixFamily:
    """Suffix arrays of sizes that grow by powers, each with the first place of every string in it."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, marks: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index a batch of suffixes; return the document and start of all that turn out not to be first.

        A suffix that comes again from the same document and start is no repeat.
        """
        order = np.lexsort((starts, docs, marks))
        marks, docs, starts = marks[order], docs[order], starts[order]
        again = np.zeros(len(marks), dtype=bool)
        again[1:] = marks[1:] == marks[:-1]
        moved = again.copy()
        moved[1:] &= (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1])
        later = [(docs[moved], starts[moved])]
        marks, docs, starts = marks[~again], docs[~again], starts[~again]
        for level, level_docs, level_starts in self.levels:
            if not len(level):
                continue
            at = np.minimum(np.searchsorted(level, marks), len(level) - 1)
            known = level[at] == marks
            at, new_docs, new_starts = at[known], docs[known], starts[known]
            old_docs, old_starts = level_docs[at], level_starts[at]
            before = (new_docs < old_docs) | ((new_docs == old_docs) & (new_starts < old_starts))
            moved = (new_docs != old_docs) | (new_starts != old_starts)
            later.append((np.where(before, old_docs, new_docs)[moved], np.where(before, old_starts, new_starts)[moved]))
            level_docs[at[before]], level_starts[at[before]] = new_docs[before], new_starts[before]
            marks, docs, starts = marks[~known], docs[~known], starts[~known]
        if len(marks) or not self.levels:
            self.levels.append((marks, docs, starts))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            merged = [np.concatenate(columns) for columns in zip(self.levels.pop(), self.levels.pop(), strict=True)]
            order = np.argsort(merged[0], kind="stable")
            self.levels.append(tuple(column[order] for column in merged))
        return np.concatenate([d for d, _ in later]), np.concatenate([s for _, s in later])

    def first(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first known document and start of indexed suffixes."""
        docs, starts = np.zeros(len(marks), dtype=np.int64), np.zeros(len(marks), dtype=np.int64)
        for level, level_docs, level_starts in self.levels:
            if len(level):
                at = np.minimum(np.searchsorted(level, marks), len(level) - 1)
                known = level[at] == marks
                docs[known], starts[known] = level_docs[at[known]], level_starts[at[known]]
        return docs, starts


def _scan_family(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    family = SuffixFamily()
    for batch in batches:
        known = batch.filter(pc.is_null(batch.column(4)))
        yield batch_of(_RUNS, *known.columns[1:4])
        batch = batch.filter(pc.is_valid(batch.column(4)))
        _, docs, starts, counts = (column.to_numpy() for column in batch.columns[:4])
        sizes = pc.binary_length(batch.column(4)).to_numpy()
        for text in text_slices(batch.column(4).cast(pa.large_binary()).view(pa.large_string()), 1 << 20):
            rows = slice(text.first, text.first + len(text))
            marked = sizes[rows] == 8
            marks = text.data[np.repeat(marked, sizes[rows])].view(np.uint64)
            begin, number = text.offsets[:-1][~marked], counts[rows][~marked]
            steps = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
            windows = np.repeat(begin, number) + steps
            found = family.add(
                np.concatenate([marks, RangeHasher(text.data)(windows, windows + length)]),
                np.concatenate([docs[rows][marked], np.repeat(docs[rows][~marked], number)]),
                np.concatenate([starts[rows][marked], np.repeat(starts[rows][~marked], number) + steps]),
            )
            yield batch_of(_RUNS, *_runs(*found))


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        runs, texts = batch.column(names.index("__runs")), batch.column(names.index("text"))
        spans, kept = [], []
        for run, text in zip(runs, texts, strict=True):
            content = memoryview(text.as_buffer()) if text.is_valid else b""
            starts, counts = (run.values.field(i).to_numpy() for i in (0, 1)) if run.is_valid else (np.zeros(0, np.int64),) * 2
            if len(starts):
                starts = starts - _first_place(content)
                own = (starts >= 0) & (starts < 1 << PLACE_BITS)
                starts, counts = starts[own], counts[own]
            if not len(starts):
                spans.append([])
                kept.append(bytes(content))
                continue
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], np.minimum((starts + counts)[order] + length - 1, len(content))
            reached = np.maximum.accumulate(ends)
            new = np.append(True, starts[1:] > reached[:-1])
            first, last = starts[new], reached[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
            spans.append([{"start": a, "end": b} for a, b in zip(first.tolist(), last.tolist(), strict=True) if a < b])
            edges = [0, *np.stack([first, last], axis=1).ravel().tolist(), len(content)]
            kept.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        columns = [c for c, n in zip(batch.columns, names, strict=True) if n != "__runs"]
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(spans, span), pa.array(kept, pa.binary())], names=[*(n for n in names if n != "__runs"), "removed", "kept"]
        )
