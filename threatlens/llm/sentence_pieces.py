"""SentencePiece encoding and decoding with a table of distinct chunks.

Such a model marks every space and may merge a marker with the word after it, but
never across the end of a word.  So a text falls into chunks, each a run of markers
and the word that follows, that are segmented independently.  A task segments each
distinct chunk once, with the public library, and joins the ids back by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from threatlens.llm.arrays import map_batches, text_slices
from threatlens.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
#: Characters of distinct chunks that a task remembers before it starts afresh.
REMEMBERED_CHARS = 1 << 24
#: Text that is cut into chunks together; a longer document makes a slice of its own.
SLICE_BYTES = 1 << 21
#: Token ids that are decoded together; a longer document is decoded on its own.
IDS_AT_ONCE = 1 << 18


def read_model(path: str | None = None) -> bytes:
    """The content of a model file: by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class ChunkTable:
    """The ids of every chunk seen so far."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("the model has pieces that go on after a word's end")
        if self.model.normalize(" a  b ") != " a  b ".join([MARKER, ""]).replace(" ", MARKER):
            raise ValueError("the model changes white space, so its chunks depend on each other")
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.chars = 0
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(0, dtype=np.int64)
        self.counts = np.zeros(0, dtype=np.int64)

    def _segment(self, chunk: str) -> list[int]:
        """Ids of a chunk; the library puts the first marker before a text by itself, unless the text is empty."""
        return self.model.encode(chunk[1:]) if len(chunk) > 1 else [self.model.piece_to_id(MARKER)]

    def _learn(self, chunks: list[str]) -> None:
        if not chunks:
            return
        found = list(map(self._segment, chunks))
        counts = np.fromiter(map(len, found), np.int64, len(found))
        self.places.update(zip(chunks, range(len(self.places), len(self.places) + len(chunks)), strict=True))
        self.chars += sum(map(len, chunks))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum()))])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each run of texts: their number, their ids in a row and where each text's ids begin."""
        texts = pc.replace_substring(texts, MARKER, " ")
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        for text in text_slices(marked, SLICE_BYTES):
            if self.chars > REMEMBERED_CHARS:
                self._forget()
            spaces = text.data == ord(" ")
            begins = spaces.copy()
            begins[1:] &= ~spaces[:-1]
            begins[text.offsets[:-1][np.diff(text.offsets) > 0]] = True
            edges = np.append(np.flatnonzero(begins), len(text.data))
            buffers = [None, pa.py_buffer(edges), pa.py_buffer(text.data)]
            chunks = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers).dictionary_encode()
            distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
            self._learn([c for c in distinct if c not in self.places])
            places = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[chunks.indices.to_numpy()]
            counts = self.counts[places]
            ends = np.concatenate([[0], np.cumsum(counts)])
            ids = self.ids[np.repeat(self.starts[places] - ends[:-1], counts) + np.arange(ends[-1])]
            yield len(text), ids, ends[np.searchsorted(edges[:-1], text.offsets)]


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the piece ids of column ``text`` as an array column ``ids``, replacing a column of that name.

    Whole texts are encoded, without begin or end ids.  A null or empty text has no
    ids.  All other columns stay as they are.
    """
    kept = docs.drop(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])
    return map_batches(kept, partial(_encode_batches, model=model, place=kept.columns.index(text), name=ids), schema)


def decode_pieces(docs: DataFrame, model: bytes, ids: str = "piece_ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that column ``ids`` stands for; no ids or null give an empty text."""
    kept = docs.drop(decoded)
    schema = T.StructType([*kept.schema.fields, T.StructField(decoded, T.StringType(), False)])
    return map_batches(kept, partial(_decode_batches, model=model, place=kept.columns.index(ids), name=decoded), schema)


def piece_round_trip(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Digests of the piece ids of every document and of the text they decode to."""
    model = read_model(model_path)
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, model).drop("text"), model)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def _encode_batches(batches: Iterator[pa.RecordBatch], model: bytes, place: int, name: str) -> Iterator[pa.RecordBatch]:
    table = ChunkTable(model)
    for batch in batches:
        first = 0
        for count, ids, offsets in table.encode(pc.fill_null(batch.column(place), "")):
            rows = batch.slice(first, count)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*batch.schema.names, name])
            first += count


def _decode_batches(batches: Iterator[pa.RecordBatch], model: bytes, place: int, name: str) -> Iterator[pa.RecordBatch]:
    decode = SentencePieceProcessor(model_proto=model).decode
    for batch in batches:
        column = batch.column(place)
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(column), 0).to_pylist()])
        values = column.flatten()
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + IDS_AT_ONCE, "right")) - 1)
            ids = values.slice(ends[first], ends[last] - ends[first]).to_numpy().tolist()
            bounds = (ends[first : last + 1] - ends[first]).tolist()
            texts = [decode(ids[a:b]) if b > a else "" for a, b in pairwise(bounds)]
            rows = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, name])
            first = last
