"""Byte-level BPE encoding and decoding with a public rank file.

A text is cut by the split pattern, and each piece is merged on its own: the
adjacent pair with the lowest rank goes first, the leftmost one on ties.  A
segment tree over the byte positions of a piece keeps that pair at its root, so
a merge costs a few updates on the way up from the live neighbours.  Trees of
many pieces are held side by side in numpy arrays and take their next merge
together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.llm.arrays import map_batches, text_slices
from threatlens.sources.tables import table_path

#: The split pattern that belongs to the rank files; white space as Unicode defines it.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Distinct pieces that a task remembers before it starts afresh.
REMEMBERED_PIECES = 1 << 19
#: Positions of pieces that are merged side by side.
POSITIONS_AT_ONCE = 1 << 17

_NEVER = np.int64(1) << np.int64(62)


def read_rank_file(path: str | None = None) -> bytes:
    """The content of a rank file: by default the multilingual one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """A vocabulary of byte strings with merge ranks, as read from a rank file."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = read_ranks(rank_file)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()] + [-1], dtype=np.int64)
        self.pair_keys = np.append(self.pair_keys, np.iinfo(np.int64).max)

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of two adjacent tokens joined, or -1; a negative token has no pairs."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where((left >= 0) & (right >= 0) & (self.pair_keys[at] == keys), self.pair_ranks[at], -1)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and the number of ids of each."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = np.ones(len(pieces), dtype=np.int64)
        merged = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
        width, shortest = 4, 0
        while shortest < lengths.max(initial=0):
            members = np.flatnonzero((whole < 0) & (lengths > shortest) & (lengths <= width))
            step = max(1, POSITIONS_AT_ONCE // width)
            for begin in range(0, len(members), step):
                chosen = members[begin : begin + step]
                ids, counts[chosen] = self._merge([pieces[i] for i in chosen.tolist()], width)
                merged.append((chosen, ids))
            width, shortest = 2 * width, width
        ends = np.cumsum(counts)
        out = np.empty(int(counts.sum()), dtype=np.int32)
        for chosen, ids in merged:
            sizes = counts[chosen]
            out[np.repeat(ends[chosen] - np.cumsum(sizes), sizes) + np.arange(len(ids))] = ids
        return out, counts

    def _merge(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of at most ``width`` bytes (a power of two) until no pair has a rank.

        Node 1 of each tree is its root and node ``width + i`` the leaf of the
        pair that starts at byte ``i``.  A leaf holds ``rank * width + i``, so the
        smallest value is the leftmost pair of the lowest rank.
        """
        rows = len(pieces)
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(rows, width)
        lengths = np.array([len(p) for p in pieces])
        tokens = np.full((rows, width + 1), -1, dtype=np.int64)
        tokens[:, :width] = np.where(np.arange(width) < lengths[:, None], self.byte_ids[padded], -1)
        following = np.tile(np.minimum(np.arange(1, width + 2), width), (rows, 1))
        previous = np.tile(np.arange(-1, width), (rows, 1))
        places = np.arange(width)
        ranks = self._pair_rank(tokens[:, :-1], tokens[:, 1:])
        tree = np.full((rows, 2 * width), _NEVER, dtype=np.int64)
        tree[:, width:] = np.where(ranks >= 0, ranks * width + places, _NEVER)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half

        live = np.flatnonzero(tree[:, 1] < _NEVER)
        while len(live):
            best = tree[live, 1]
            at = best % width
            gone = following[live, at]
            after = following[live, gone]
            before = previous[live, at]
            tokens[live, at] = best // width
            tokens[live, gone] = -1
            following[live, at] = after
            previous[live, after] = at
            right = self._pair_rank(tokens[live, at], tokens[live, after])
            left = np.where(before >= 0, self._pair_rank(tokens[live, before], tokens[live, at]), -1)
            self._update(tree, live, gone, np.full(len(live), _NEVER), width)
            self._update(tree, live, at, np.where(right >= 0, right * width + at, _NEVER), width)
            has = before >= 0
            self._update(tree, live[has], before[has], np.where(left >= 0, left * width + before, _NEVER)[has], width)
            live = live[tree[live, 1] < _NEVER]
        kept = tokens >= 0
        return tokens[kept], kept.sum(axis=1)

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, places: np.ndarray, values: np.ndarray, width: int) -> None:
        """Set one leaf in each of ``rows`` and the minima above it."""
        node = places + width
        tree[rows, node] = values
        while width > 1:
            values = np.minimum(values, tree[rows, node ^ 1])
            node = node >> 1
            tree[rows, node] = values
            width >>= 1


class TextEncoder:
    """Encodes texts piece by piece and remembers the pieces it has seen."""

    def __init__(self, model: ByteBpe) -> None:
        self.model = model
        self.split = regex.compile(PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(0, dtype=np.int64)
        self.counts = np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of ids of each."""
        if len(self.codes) > REMEMBERED_PIECES:
            self._forget()
        pieces = [self.split(text) for text in texts]
        new = list(set().union(*pieces) - self.codes.keys())
        if new:
            ids, counts = self.model.encode_pieces([p.encode() for p in new])
            self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids])
        codes = np.concatenate([np.fromiter(map(self.codes.__getitem__, p), np.int64, len(p)) for p in pieces])
        counts = self.counts[codes]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[codes] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        sizes = np.concatenate([[0], ends])[np.cumsum([0, *map(len, pieces)])]
        return ids, np.diff(sizes)


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of column ``text`` as an array column ``ids``, replacing a column of that name.

    Whole texts are encoded, without special tokens.  A null or empty text has
    no ids.  All other columns stay as they are.
    """
    kept = docs.drop(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])
    return kept.transform(map_batches, partial(_encode_batches, rank_file=rank_file, place=kept.columns.index(text), name=ids), schema)


def decode_ids(docs: DataFrame, rank_file: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that column ``ids`` stands for as a binary column; no ids or null give an empty value."""
    kept = docs.drop(decoded)
    schema = T.StructType([*kept.schema.fields, T.StructField(decoded, T.BinaryType(), False)])
    return kept.transform(map_batches, partial(_decode_batches, rank_file=rank_file, place=kept.columns.index(ids), name=decoded), schema)


def bpe_round_trip(spark, folder: str, rank_path: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    ranks = read_rank_file(rank_path)
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _encode_batches(batches: Iterator[pa.RecordBatch], rank_file: bytes, place: int, name: str) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(ByteBpe(rank_file))
    for batch in batches:
        column = pc.fill_null(batch.column(place), "")
        for text in text_slices(column):
            ids, counts = encoder.encode(column.slice(text.first, len(text)).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids, pa.int32()))
            rows = batch.slice(text.first, len(text))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*batch.schema.names, name])


def _decode_batches(batches: Iterator[pa.RecordBatch], rank_file: bytes, place: int, name: str) -> Iterator[pa.RecordBatch]:
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
    table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    data = np.frombuffer(b"".join(table), dtype=np.uint8)
    lengths = np.array([len(t) for t in table], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    for batch in batches:
        for row in range(0, len(batch), 256):
            rows = batch.slice(row, 256)
            column = rows.column(place)
            ids = column.flatten().to_numpy()
            sizes = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())])
            counts = lengths[ids]
            ends = np.concatenate([[0], np.cumsum(counts)])
            out = data[np.repeat(starts[ids] - ends[:-1], counts) + np.arange(ends[-1])]
            offsets = pa.py_buffer(ends[sizes].astype(np.int32).tobytes())
            texts = pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(out.tobytes())])
            yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=[*batch.schema.names, name])
