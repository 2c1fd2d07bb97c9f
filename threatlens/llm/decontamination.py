"""Training passages that repeat benchmark items, also when they were edited.

A copy that scores high enough holds a known number of the item's words.  So it must
hold some of the item's rarest words close together, however it was edited.  Those
words are the seeds; places with enough of them are aligned with the item by
Smith-Waterman.  Replaced, added and missing words lower the score but do not hide a copy.

The documents are only scanned, never shuffled.  The items travel to the tasks,
in blocks of bounded size if there are many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.arrays import RangeHasher, TextSlice, Words, batch_of, find_words, map_batches, text_slices
from threatlens.sources.tables import table_path

#: So many seeds of an item lie within each of its copies, or all that a shorter item needs.
SEEDS_IN_COPY = 4
#: Items of fewer words cannot be told from chance.
SHORTEST_ITEM = 3
#: Alignment scores for an equal word, and costs of another or a missing one.
MATCH, MISMATCH, GAP = 1.0, 0.5, 0.5
#: Share of an item's best possible score from which a document counts as contaminated.
LEAST_SCORE = 0.5
#: An aligned copy has so many equal words at least (or all words of a shorter item).
LEAST_WORDS = 6
#: Characters of benchmark text that are sent to the tasks at once.
BLOCK_CHARS = 8_000_000

#: Letters, digits and non-ASCII characters make words; case and punctuation do not count.
_GAPS = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])
_HITS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])


#: First bytes of letters that are words of their own, as their scripts put no spaces between words
#: (kana and Chinese), and the same with the second byte (Thai, Lao, Burmese, Khmer).
_LETTER_WORDS = range(0xE3, 0xEA)
_LETTER_WORDS_BY_TWO = [(0xE0, range(0xB8, 0xBC)), (0xE1, range(0x80, 0x83)), (0xE1, range(0x9E, 0xA0))]


@dataclass
class BenchmarkItems:
    """Word hashes of some items, and their seeds sorted by hash.

    A copy of an item holds ``needed`` of its seeds.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    needed: np.ndarray
    seeds: np.ndarray
    owners: np.ndarray


def _word_hashes(text: TextSlice) -> tuple[Words, np.ndarray]:
    text = text.lowered()
    words = _split_letters(text, find_words(text, _GAPS))
    return words, RangeHasher(text.data)(words.starts, words.ends)


def _split_letters(text: TextSlice, words: Words) -> Words:
    """Cut words before and after each letter that is a word of its own."""
    lead, second = text.data, np.append(text.data[1:], 0)
    single = (lead >= _LETTER_WORDS.start) & (lead < _LETTER_WORDS.stop)
    for first, seconds in _LETTER_WORDS_BY_TWO:
        single |= (lead == first) & (second >= seconds.start) & (second < seconds.stop)
    letters = np.flatnonzero(single)
    if not len(letters):
        return words
    cuts = np.unique(np.concatenate([letters, letters + 3]))
    owner = np.searchsorted(words.starts, cuts, "right") - 1
    cuts = cuts[(cuts > words.starts[owner]) & (cuts < words.ends[owner])]
    starts, ends = (np.sort(np.concatenate([edge, cuts])) for edge in (words.starts, words.ends))
    return Words(starts, ends, np.searchsorted(starts, text.offsets))


def least_equal_words(length: int) -> int:
    """The number of its words that every copy of an item of ``length`` words holds."""
    return max(int(np.ceil(LEAST_SCORE * length)), min(LEAST_WORDS, length))


def read_items(items: DataFrame, docs: DataFrame) -> BenchmarkItems:
    """The items with their seeds, the words that are rarest in ``docs``; any choice finds all copies, rare ones fastest."""
    rows = items.where("item_id is not null and text is not null").select("item_id", "text").toArrow()
    ids, words = [], []
    for item, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
        _, hashes = _word_hashes(next(text_slices(pa.array([text]))))
        if len(hashes) >= SHORTEST_ITEM:
            ids.append(item)
            words.append(hashes)
    nothing = np.zeros(0, dtype=np.uint64)
    vocabulary = np.unique(np.concatenate([nothing, *words]))
    counted = docs.select("text").transform(map_batches, partial(_count_words, vocabulary=vocabulary), "word int, uses long")
    uses = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counted.groupBy("word").agg(F.sum("uses").alias("uses")).collect():  # at most the words of the items
        uses[row.word] = row.uses
    needed, seeds = [], []
    for hashes in words:
        least = least_equal_words(len(hashes))
        needed.append(min(SEEDS_IN_COPY, least))
        # All but ``chosen`` words may be missing from the copy's share, so it holds ``needed`` of these.
        chosen = len(hashes) - least + needed[-1]
        seeds.append(np.unique(hashes[np.argsort(uses[np.searchsorted(vocabulary, hashes)], kind="stable")[:chosen]]))
    seed, owner = np.concatenate([nothing, *seeds]), np.repeat(np.arange(len(ids)), [len(s) for s in seeds])
    order = np.argsort(seed, kind="stable")
    return BenchmarkItems(np.array(ids, dtype=np.int64), words, np.array(needed, dtype=np.int64), seed[order], owner[order])


def _count_words(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    uses = np.zeros(len(vocabulary), dtype=np.int64)
    # A table of 16 bits of the hash rules most other words out before the search.
    table = np.zeros(1 << 16, dtype=bool)
    table[vocabulary >> np.uint64(48)] = True
    for batch in batches:
        for text in text_slices(batch.column(0)):
            _, hashes = _word_hashes(text)
            hashes = hashes[table[hashes >> np.uint64(48)]]
            if len(vocabulary):
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                uses += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
    used = np.flatnonzero(uses)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(uses[used])], names=["word", "uses"])


def _candidates(words: Words, hashes: np.ndarray, items: BenchmarkItems) -> Iterator[tuple[int, int, int, int]]:
    """Document, item, and first and last word of stretches that hold the seeds of a copy close enough together.

    Other and missing words cost a copy its score, so it spans at most twice the item's words.
    """
    if not len(items.seeds) or not len(hashes):
        return
    # Most words are no seed: a table of 16 bits of the hash rules them out cheaply.
    table = np.zeros(1 << 16, dtype=bool)
    table[items.seeds >> np.uint64(48)] = True
    rows = np.flatnonzero(table[hashes >> np.uint64(48)])
    at = np.searchsorted(items.seeds, hashes[rows])
    number = np.searchsorted(items.seeds, hashes[rows], "right") - at
    places = np.repeat(at - np.cumsum(number) + number, number) + np.arange(number.sum())
    rows, owners = np.repeat(rows, number), items.owners[places]
    order = np.argsort(owners, kind="stable")
    rows, owners = rows[order], owners[order]
    docs = words.documents()[rows]
    spans = 2 * np.array([len(w) for w in items.words])
    ahead = np.arange(len(rows)) + items.needed[owners] - 1
    last = np.minimum(ahead, len(rows) - 1)
    dense = (ahead < len(rows)) & (owners[last] == owners) & (docs[last] == docs) & (rows[last] - rows < spans[owners])
    for first, final in zip(np.flatnonzero(dense).tolist(), last[dense].tolist(), strict=True):
        yield int(docs[first]), int(owners[first]), int(rows[first]), int(rows[final])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int, int]:
    """Best local alignment: its score, the first and end word in ``passage``, and the number of equal words."""
    width = len(passage)
    steps = GAP * np.arange(width + 1)
    rows = np.zeros((len(item) + 1, width + 1))
    equal = item[:, None] == passage[None, :]
    for i in range(len(item)):
        taken = rows[i, :-1] + np.where(equal[i], MATCH, -MISMATCH)
        best = np.maximum(0, rows[i] - GAP)
        best[1:] = np.maximum(best[1:], taken)
        rows[i + 1] = np.maximum.accumulate(best + steps) - steps
    i, j = np.unravel_index(np.argmax(rows), rows.shape)
    score, end, same = float(rows[i, j]), int(j), 0
    while i and j and rows[i, j] > 1e-9:
        step = MATCH if equal[i - 1, j - 1] else -MISMATCH
        if abs(rows[i, j] - rows[i - 1, j - 1] - step) < 1e-9:
            same += step == MATCH
            i, j = i - 1, j - 1
        elif abs(rows[i, j] - rows[i - 1, j] + GAP) < 1e-9:
            i -= 1
        else:
            j -= 1
    return score, int(j), end, int(same)


def _highest_score(known: np.ndarray) -> float:
    """No alignment scores more than the best stretch in which words of the item count as equal and others as added."""
    sums = np.cumsum(np.where(known, MATCH, -min(MISMATCH, GAP)))
    return float((sums - np.minimum(np.minimum.accumulate(np.append(0, sums[:-1])), 0)).max(initial=0))


def _align_batches(batches: Iterator[pa.RecordBatch], items: BenchmarkItems) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in text_slices(batch.column(1)):
            words, hashes = _word_hashes(text)
            # The upper bits of a word's hash tell cheaply, and never wrongly, that it is not in the item.
            short = hashes >> np.uint64(48)
            in_item = np.zeros(1 << 16, dtype=bool)
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            reached = (-1, -1, -1)
            for doc, owner, first, last in _candidates(words, hashes, items):
                if (doc, owner) == reached[:2] and last <= reached[2]:
                    continue
                item = items.words[owner]
                if owner != reached[1]:
                    in_item[:] = False
                    in_item[item >> np.uint64(48)] = True
                # A copy that holds these seeds lies within its span of them; later ones have their own turn.
                span = 2 * len(item)
                low = max(last - span, int(words.first[doc]))
                high = min(first + 2 * span, int(words.first[doc + 1]))
                reached = (doc, owner, first + span)
                if _highest_score(in_item[short[low:high]]) < LEAST_SCORE * MATCH * len(item):
                    continue
                score, begin, end, same = align(item, hashes[low:high])
                share = score / (MATCH * len(item))
                if share >= LEAST_SCORE and same >= min(LEAST_WORDS, len(item)) and share > best.get((doc, owner), (0.0,))[0]:
                    best[doc, owner] = share, int(words.starts[low + begin]), int(words.ends[low + end - 1])
            found = [(text.first + d, items.ids[o], s, a - text.offsets[d], b - text.offsets[d]) for (d, o), (s, a, b) in best.items()]
            columns = list(zip(*found, strict=True)) if found else [[]] * 5
            yield batch_of(_HITS, batch.column(0).take(pa.array(columns[0], pa.int64())), *(list(c) for c in columns[1:]))


def _item_blocks(benchmark: DataFrame, docs: DataFrame) -> Iterator[BenchmarkItems]:
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(-(-size // BLOCK_CHARS), 1)
    for block in range(blocks):
        yield read_items(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), docs)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain, whole or edited.

    ``docs`` has ``doc_id`` (long) and ``text``; ``benchmark`` has ``item_id``
    (long) and ``text``; other columns are ignored.  Returns a row for each
    document and item: ``score`` (1: every word in order), and the byte range
    ``start`` to ``end`` of the best copy.  Clean documents have no row.  Null
    texts contain nothing; repeated rows are reported as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    result = None
    for items in _item_blocks(benchmark, docs):
        found = docs.transform(map_batches, partial(_align_batches, items=items), "doc_id long, item_id long, score double, start long, end long")
        result = found if result is None else result.union(found)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that contain a benchmark item, with or without an id; columns stay as they are."""
    for items in _item_blocks(benchmark, docs):
        docs = docs.transform(map_batches, partial(_clean_rows, items=items, place=docs.columns.index("text")), docs.schema)
    return docs


def _clean_rows(batches: Iterator[pa.RecordBatch], items: BenchmarkItems, place: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column(place)], names=["row", "text"])
        clean = np.ones(batch.num_rows, dtype=bool)
        for hits in _align_batches(iter([rows]), items):
            clean[hits.column(0).to_numpy()] = False
        yield batch.filter(pa.array(clean))


def benchmark_contamination(spark, folder: str) -> DataFrame:
    """All copies of ``benchmark`` items in ``documents``."""
    return find_contamination(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
