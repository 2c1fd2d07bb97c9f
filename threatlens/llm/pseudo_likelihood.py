"""Document scores from a masked language model.

A small network predicts every character (a UTF-8 byte) from its neighbours on
both sides, with the character itself masked.  The sum of the log-probabilities
it gives to the characters that are there is the document's pseudo-likelihood;
text unlike the corpus scores low.  A byte is predicted in two steps, its upper half
and then its lower half given the upper one, which takes 32 outputs instead of 256.

The network sees a window of bytes, so all that the corpus can teach it is how
often each window occurs.  Spark counts the windows of all documents; the network
is trained on these counts, split over the cluster: in each round every partition
trains a copy, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.llm.arrays import TextSlice, batch_of, map_batches, text_slices
from threatlens.operators.common import materialize
from threatlens.sources.tables import table_path

#: Neighbours on each side; a window of up to eight bytes fits a long.
REACH = 3
EMBEDDING, HIDDEN = 12, 64
ROUNDS, RATE, BATCH = 4, 0.05, 4096
#: Texts are cut into chunks of whole documents of about this size when their windows are counted.
COUNTED_BYTES = 2 << 20
#: Distinct windows that a task holds at once.
HELD_WINDOWS = 1 << 21
#: The scores of up to 2 to the power of this many windows are remembered in a task.
HELD_BITS = 22
#: Parts that the windows are trained in side by side, at least, and the most windows in one.
PARTS, PART_WINDOWS = 24, 2_000_000

_WINDOWS = pa.schema([("window", pa.int64()), ("number", pa.int64())])
_WIDTH = 2 * REACH + 1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

Network = dict[str, np.ndarray]


def new_network(seed: int = 7) -> Network:
    random = np.random.default_rng(seed)
    shapes = {"embed": (256, EMBEDDING), "inner": (2 * REACH * EMBEDDING, HIDDEN), "inner_bias": (HIDDEN,), "given": (16, HIDDEN)}
    shapes |= {"upper": (HIDDEN, 16), "upper_bias": (16,), "lower": (HIDDEN, 16), "lower_bias": (16,)}
    return {k: (random.normal(0, 1 / np.sqrt(s[0]) if k != "embed" else 0.3, s) * (len(s) > 1)).astype(np.float32) for k, s in shapes.items()}


def text_windows(text: TextSlice) -> np.ndarray:
    """The window around every byte, packed into a long; beyond the ends of a document there are zero bytes."""
    docs = np.repeat(np.arange(len(text)), np.diff(text.offsets))
    # Zero bytes before, between and after the documents keep windows apart.
    places = np.arange(len(text.data)) + REACH * (docs + 1)
    spaced = np.zeros(len(text.data) + REACH * (len(text) + 1), dtype=np.int64)
    spaced[places] = text.data
    packed = np.zeros(len(spaced) - 2 * REACH, dtype=np.int64)
    for shift in range(_WIDTH):
        packed = packed << 8 | spaced[shift : shift + len(packed)]
    return packed[places - REACH]


def _split(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours and the middle byte of packed windows."""
    bytes_ = (windows[:, None] >> (8 * np.arange(_WIDTH - 1, -1, -1))) & 255
    return np.delete(bytes_, REACH, axis=1), bytes_[:, REACH]


def _log_shares(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _forward(network: Network, neighbours: np.ndarray, upper: np.ndarray) -> tuple[np.ndarray, ...]:
    """The inputs, and for each half of the byte the hidden layer and the log-probabilities of its 16 values."""
    seen = network["embed"][neighbours].reshape(len(neighbours), -1)
    inner = seen @ network["inner"] + network["inner_bias"]
    first, second = np.tanh(inner), np.tanh(inner + network["given"][upper])
    halves = first @ network["upper"] + network["upper_bias"], second @ network["lower"] + network["lower_bias"]
    return seen, first, _log_shares(halves[0]), second, _log_shares(halves[1])


def log_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """The log-probability of each window's middle byte, given the others."""
    out = np.empty(len(windows), dtype=np.float32)
    for begin in range(0, len(windows), BATCH):
        neighbours, middle = _split(windows[begin : begin + BATCH])
        _, _, upper, _, lower = _forward(network, neighbours, middle >> 4)
        rows = np.arange(len(middle))
        out[begin : begin + BATCH] = upper[rows, middle >> 4] + lower[rows, middle & 15]
    return out


def _sum_by(groups: np.ndarray, rows: np.ndarray, number: int) -> np.ndarray:
    """The sum of the rows of each group."""
    width = rows.shape[1]
    cells = groups[:, None] * width + np.arange(width)
    return np.bincount(cells.ravel(), rows.ravel(), number * width).reshape(number, width).astype(np.float32)


def train(network: Network, windows: np.ndarray, numbers: np.ndarray, seed: int) -> Network:
    """One pass over weighted windows with Adagrad; returns new weights."""
    network = {k: v.copy() for k, v in network.items()}
    squares = {k: np.full_like(v, 1e-3) for k, v in network.items()}
    order = np.random.default_rng(seed).permutation(len(windows))
    for begin in range(0, len(order), BATCH // 8):
        rows = order[begin : begin + BATCH // 8]
        neighbours, middle = _split(windows[rows])
        # A square root keeps a few very common windows from drowning the others.
        weight = np.sqrt(numbers[rows]).astype(np.float32)
        weight /= weight.sum()
        seen, first, upper, second, lower = _forward(network, neighbours, middle >> 4)
        wrong_upper, wrong_lower = np.exp(upper), np.exp(lower)
        wrong_upper[np.arange(len(rows)), middle >> 4] -= 1
        wrong_lower[np.arange(len(rows)), middle & 15] -= 1
        wrong_upper *= weight[:, None]
        wrong_lower *= weight[:, None]
        second_back = wrong_lower @ network["lower"].T * (1 - second**2)
        back = wrong_upper @ network["upper"].T * (1 - first**2) + second_back
        embed = _sum_by(neighbours.ravel(), (back @ network["inner"].T).reshape(-1, EMBEDDING), 256)
        given = _sum_by(middle >> 4, second_back, 16)
        slopes = {"embed": embed, "inner": seen.T @ back, "inner_bias": back.sum(0), "given": given}
        slopes |= {"upper": first.T @ wrong_upper, "upper_bias": wrong_upper.sum(0), "lower": second.T @ wrong_lower, "lower_bias": wrong_lower.sum(0)}
        for name, slope in slopes.items():
            squares[name] += slope**2
            network[name] -= RATE * slope / np.sqrt(squares[name])
    return network


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count in the task first, as the same windows come again and again."""
    held, numbers, waiting = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), []
    for batch in batches:
        for text in text_slices(batch.column(0), COUNTED_BYTES):
            waiting.append(np.unique(text_windows(text), return_counts=True))
            if sum(len(w) for w, _ in waiting) > HELD_WINDOWS // 2:
                held, numbers, waiting = *_merge([(held, numbers), *waiting]), []
            if len(held) > HELD_WINDOWS:
                yield batch_of(_WINDOWS, held, numbers)
                held, numbers = held[:0], numbers[:0]
    yield batch_of(_WINDOWS, *_merge([(held, numbers), *waiting]))


def _merge(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    windows, numbers = (np.concatenate(c) for c in zip(*counts, strict=True))
    order = np.argsort(windows, kind="stable")
    windows, numbers = windows[order], numbers[order]
    first = np.flatnonzero(np.append(True, windows[1:] != windows[:-1])[: len(windows)])
    return windows[first], np.add.reduceat(numbers, first) if len(first) else numbers


def _pack(network: Network) -> bytes:
    return b"".join(network[k].tobytes() for k in sorted(network))


def _unpack(data: bytes) -> Network:
    network, at = new_network(), 0
    for name in sorted(network):
        size = network[name].size
        network[name] = np.frombuffer(data, np.float32, size, at * 4).reshape(network[name].shape)
        at += size
    return network


def _trainer(network: Network, seed: int) -> Callable[[pa.Table], pa.Table]:
    def train_part(part: pa.Table) -> pa.Table:
        windows, numbers = part.column("window").to_numpy(), part.column("number").to_numpy()
        order = np.argsort(windows)
        trained = train(network, windows[order], numbers[order], seed)
        return pa.table({"weights": pa.array([_pack(trained)], pa.binary()), "number": pa.array([len(windows)], pa.int64())})

    return train_part


def fit_network(docs: DataFrame) -> Network:
    """Train on the windows of all texts; without any text the network stays as it began."""
    counts = docs.where("text is not null").select("text").transform(map_batches, _count_windows, "window long, number long")
    counts = counts.groupBy("window").agg(F.sum("number").alias("number"))
    counts = materialize(counts)
    parts = max(PARTS, -(-counts.count() // PART_WINDOWS))
    counts = counts.withColumn("part", F.pmod(F.xxhash64("window"), F.lit(parts)))
    network = new_network()
    for number in range(ROUNDS):
        copies = counts.groupBy("part").applyInArrow(_trainer(network, number), "weights binary, number long").collect()
        total = sum(row["number"] for row in copies)
        if total:
            trained = [(_unpack(bytes(row["weights"])), row["number"] / total) for row in copies]
            network = {k: sum(n[k] * np.float32(share) for n, share in trained) for k in network}
    return network


def score_documents(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``n_scored`` (bytes), ``log_likelihood`` (their sum) and ``mean_log_likelihood``, replacing such columns.

    Null and empty texts have no bytes, a sum of 0 and no mean.
    """
    kept = docs.drop("n_scored", "log_likelihood", "mean_log_likelihood")
    new = [T.StructField("n_scored", T.LongType()), T.StructField("log_likelihood", T.DoubleType()), T.StructField("mean_log_likelihood", T.DoubleType())]
    schema = T.StructType([*kept.schema.fields, *new])
    return kept.transform(map_batches, partial(_score, network=network, place=kept.columns.index("text")), schema)


def _score(batches: Iterator[pa.RecordBatch], network: Network, place: int) -> Iterator[pa.RecordBatch]:
    # A table with one place for each hash; a new window takes the place of the one before it.
    known, values = np.full(1 << HELD_BITS, -1, dtype=np.int64), np.zeros(1 << HELD_BITS, dtype=np.float32)
    for batch in batches:
        for text in text_slices(batch.column(place), COUNTED_BYTES):
            windows = text_windows(text)
            slots = ((windows.view(np.uint64) * _SPREAD) >> np.uint64(64 - HELD_BITS)).astype(np.int64)
            found = values[slots]
            missed = np.flatnonzero(known[slots] != windows)
            new, codes = np.unique(windows[missed], return_inverse=True)
            scores = log_probabilities(network, new)
            found[missed] = scores[codes]
            known[slots[missed]], values[slots[missed]] = windows[missed], found[missed]
            sums = np.concatenate([[0.0], np.cumsum(found, dtype=np.float64)])
            totals, sizes = np.diff(sums[text.offsets]), np.diff(text.offsets)
            means = pa.array(totals / np.maximum(sizes, 1), mask=sizes == 0)
            rows = batch.slice(text.first, len(text))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(sizes, pa.int64()), pa.array(totals, pa.float64()), means],
                names=[*batch.schema.names, "n_scored", "log_likelihood", "mean_log_likelihood"],
            )


def document_likelihoods(spark, folder: str) -> DataFrame:
    """Pseudo-likelihood of all ``documents`` under a network trained on them."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return score_documents(docs, fit_network(docs)).drop("text")
