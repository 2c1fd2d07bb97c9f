"""Exact Jaccard join of documents on their word shingles.

Two documents are linked when they share at least ``threshold`` percent of the
shingles that either of them has.  The work is done in four steps:

1. *Candidates.*  The hash space is cut into more parts than the shingles in
   which two linked documents of a size band can differ, so at least one part
   holds the same shingles in both.  Documents that agree on a part belong to
   one neighbourhood.  A shared passage alone does not fill a part, so common
   text joins nobody.  That needs parts of several shingles, which low thresholds
   do not leave; below ``WHOLE_PARTS`` percent, rows of minimum hashes take their
   place.  They miss a link at 80 percent once in three million times.
2. *Tiles.*  Each neighbourhood is cut into tiles of bounded size; every pair of
   its documents meets in exactly one kind of tile.
3. *Bitmaps.*  Inside a tile documents are ordered by set size and compared only
   within the band that the threshold allows.  The bits that one bitmap has and
   the other lacks bound the overlap from above.
4. *Exact check.*  Pairs that pass are settled by counting the shingles they share.

Every link is counted, in one tile only.  Tiles return each set's number of links
and as many links as connect its sets, not all pairs, so what they return grows
with the number of sets.  Documents with equal sets are one node throughout,
weighted by their number, so large groups of copies stay cheap.
Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.llm.arrays import batch_of, map_batches, mix, shingle_sets, text_slices
from threatlens.operators.common import materialize
from threatlens.operators.graph import connected_components
from threatlens.sources.tables import table_path

#: Sets that one side of a tile holds at most.
TILE_SETS = 4096
#: Each size band ends at this multiple of the one before.
BAND_GROWTH = 1.5
#: Bits of a document's bitmap in a tile, at most.
BITMAP_BITS = 1 << 14

#: The lowest threshold (percent) at which parts hold enough shingles.
WHOLE_PARTS = 88
#: Rows of minimum hashes, and hashes in each: equal rows make neighbours at lower thresholds.
HASH_ROWS, ROW_HASHES = 64, 7

_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64())])
_PARTS = pa.schema([("part", pa.int64()), ("set_id", pa.int64())])
_TILE_SETS = pa.schema([("area", pa.int64()), ("block", pa.int64()), ("blocks", pa.int64()), ("copies", pa.int64()), ("set_id", pa.int64()), ("shingles", pa.binary())])
#: Links that connect sets, and (``a`` equal to ``b``) the number of documents that a set is linked with.
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n_links", pa.int64())])


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, threshold: int = 80) -> DataFrame:
    """Group documents that are connected by links of at least ``threshold`` percent.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles``, ``component_id``, the smallest id in the
    group, and ``n_links``, the number of other rows it is linked with, for every
    row.  Words are runs of non-space characters with A-Z
    lower-cased.  A text of fewer words than a shingle counts as one shingle; a
    null, empty or blank text has none and stays alone.  Repeated rows are
    copies of each other.  A row without an id gets the id of its group.
    """
    return _grouped_sets(docs, shingle, threshold).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
        "n_links",
    )


def _grouped_sets(docs: DataFrame, shingle: int, threshold: int) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles``, ``set_id``, ``n_links``, ``group`` and the ``least`` id in its group."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = materialize(docs.transform(map_batches, partial(_describe, shingle=shingle), _ddl(_SETS)))
    links = materialize(_links(docs, sets, shingle, threshold))
    copies = sets.where("n_shingles > 0").groupBy("set_id").agg((F.count("*") - 1).alias("n_links")).where("n_links > 0")
    linked = links.where("a = b").select(F.col("a").alias("set_id"), "n_links").union(copies)
    linked = linked.groupBy(F.col("set_id").alias("node")).agg(F.sum("n_links").alias("n_links"))
    nodes = linked.join(connected_components(links.select("a", "b")), "node", "left")
    grouped = sets.join(nodes, sets.set_id == nodes.node, "left").select(
        "doc_id", "n_shingles", "set_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "set_id").alias("group")
    )
    least = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 5, threshold: int = 80) -> DataFrame:
    """Keep one row of each near-duplicate group, one with the smallest id; columns stay as they are.

    Rows that share an id are told apart by their shingles.  Of repeated rows one
    stays.  Null, empty and blank texts all stay, and so do rows without an id.
    """
    sets = materialize(_grouped_sets(docs, shingle, threshold))
    shared = materialize(sets.where("doc_id is not null").groupBy(F.col("doc_id").alias("__id")).count().where("count > 1").select("__id"))
    dropped = sets.where("n_shingles > 0 and least <> doc_id").select(F.col("doc_id").alias("__id")).union(shared)
    kept = docs.join(dropped, docs["doc_id"] == F.col("__id"), "left_anti")
    if shared.isEmpty():
        return kept
    rows = docs.join(shared, docs["doc_id"] == F.col("__id"), "left_semi")
    schema = T.StructType([*rows.schema.fields, T.StructField("__set", T.LongType()), T.StructField("__blank", T.BooleanType())])
    rows = rows.transform(map_batches, partial(_with_set_ids, shingle=shingle, place=docs.columns.index("text")), schema)
    firsts = sets.where("n_shingles > 0 and least = doc_id").select(F.col("doc_id").alias("__id"), F.col("set_id").alias("__first"), "group")
    # Texts of the smallest id can differ and still be in one group: the one with the smallest set stays.
    firsts = firsts.groupBy("group").agg(F.min("__id").alias("__id"), F.min("__first").alias("__first"))
    chosen = rows.where("not __blank").join(firsts, (F.col("doc_id") == F.col("__id")) & (F.col("__set") == F.col("__first")), "left_semi")
    return kept.union(chosen.dropDuplicates(["doc_id", "__set"]).union(rows.where("__blank")).select(*docs.columns))


def _with_set_ids(batches: Iterator[pa.RecordBatch], shingle: int, place: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in text_slices(batch.column(place)):
            sets = shingle_sets(text.lowered(), shingle)
            columns = [*batch.slice(text.first, len(text)).columns, pa.array([_set_id(s) for s in sets]), pa.array([not len(s) for s in sets])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "__set", "__blank"])


def ngram_jaccard_join(spark, folder: str) -> DataFrame:
    """Classes of ``documents`` linked by 90 percent of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents")), shingle=3, threshold=90)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in schema)


def _set_id(shingles: np.ndarray) -> int:
    """One signed 64-bit id for a set; equal sets get equal ids."""
    total = np.add.reduce(mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for text in text_slices(batch.column(1)) for s in shingle_sets(text.lowered(), shingle)]
        if sets:
            yield batch_of(_SETS, batch.column(0), [len(s) for s in sets], [_set_id(s) for s in sets])


def _links(docs: DataFrame, sets: DataFrame, shingle: int, threshold: int) -> DataFrame:
    """Links that connect all linked sets, and each set's number of links to others (see ``_LINKS``)."""
    parts = docs.select("text").transform(map_batches, partial(_signed_parts, shingle=shingle, threshold=threshold), _ddl(_PARTS))
    order = Window.partitionBy("part").orderBy("set_id")
    neighbours = parts.withColumn("before", F.lag("set_id").over(order)).where("before <> set_id")
    areas = materialize(connected_components(neighbours.select(F.col("before").alias("a"), F.col("set_id").alias("b"))))
    blocks = areas.groupBy("component").agg(F.ceil(F.count("*") / TILE_SETS).alias("blocks"))
    one_each = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    wanted = (
        areas.join(blocks, "component")
        .join(one_each, F.col("node") == F.col("set_id"))
        .select("doc_id", F.col("component").alias("area"), "blocks", F.pmod(F.xxhash64("set_id"), "blocks").alias("block"), "copies", "set_id")
    )
    members = wanted.join(docs, "doc_id").select("area", "block", "blocks", "copies", "set_id", "text")
    members = members.transform(map_batches, partial(_with_shingles, shingle=shingle), _ddl(_TILE_SETS))
    tiles = members.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        "area", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "copies", "set_id", "shingles"
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    return tiles.groupBy("area", "low", "high").applyInArrow(compare, _ddl(_LINKS))


def _band(size: int, threshold: int) -> tuple[int, int]:
    """The largest set size of the band that holds ``size``, and of the band before it."""
    before, last = 0, 1
    while last < size:
        before, last = last, max(int(last * max(BAND_GROWTH, 100 / threshold)) + 1, last + 1)
    return last, before


def _parts_of(shingles: np.ndarray, last: int, threshold: int) -> np.ndarray:
    """Hashes of the parts of a set, as cut for the band whose largest size is ``last``.

    Two linked sets of total size ``s`` differ in at most ``s * (100 - t) / (100 + t)``
    shingles.  With ``spare + 1`` parts more than that, ``spare + 1`` parts are
    equal.  Empty parts, which unrelated sets share, are needed only if there are
    more than ``spare`` of them.
    """
    differ = 2 * last * (100 - threshold) // (100 + threshold)
    spare = 0 if differ < 8 else 2 + differ // 20
    count = differ + 1 + spare
    width = (1 << 64) // count + 1
    edges = np.searchsorted(shingles, np.arange(count, dtype=np.uint64) * np.uint64(width) if count > 1 else np.zeros(1, np.uint64))
    edges = np.append(edges, len(shingles))
    sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    keys = mix((sums[edges[1:]] - sums[edges[:-1]]) ^ mix(np.arange(count, dtype=np.uint64) + np.uint64(last << 32)))
    filled = edges[1:] > edges[:-1]
    return keys if count - int(filled.sum()) > spare else keys[filled]


_random = np.random.default_rng(80)
_FLIPS = _random.integers(0, 1 << 32, HASH_ROWS * ROW_HASHES, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 31, HASH_ROWS * ROW_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _hash_rows(shingles: np.ndarray) -> np.ndarray:
    """One key for each row of minimum hashes of a set."""
    upper = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FLIPS), 0xFFFFFFFF, dtype=np.uint32)
    for begin in range(0, len(upper), 256):
        np.minimum(least, ((upper[begin : begin + 256, None] ^ _FLIPS) * _FACTORS).min(axis=0), out=least)
    keys = np.arange(HASH_ROWS, dtype=np.uint64)
    for column in least.reshape(HASH_ROWS, ROW_HASHES).T:
        keys = mix(keys) + column
    return mix(keys)


def _neighbour_keys(shingles: np.ndarray, threshold: int) -> np.ndarray:
    if threshold < WHOLE_PARTS:
        return _hash_rows(shingles)
    size = len(shingles)
    last, _ = _band(size, threshold)
    keys = [_parts_of(shingles, last, threshold)]
    if size * 100 >= (last + 1) * threshold:
        keys.append(_parts_of(shingles, _band(last + 1, threshold)[0], threshold))
    return np.concatenate(keys)


def _signed_parts(batches: Iterator[pa.RecordBatch], shingle: int, threshold: int) -> Iterator[pa.RecordBatch]:
    """Rows that bring sets with an equal part together.

    Within a slice each part is sent once.  The other sets that have it are tied
    to the first by a part of their own, so copies do not pile up on one key.
    """
    for batch in batches:
        for text in text_slices(batch.column(0)):
            keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for set_id, found in {_set_id(s): s for s in shingle_sets(text.lowered(), shingle) if len(s)}.items():
                keys.append(_neighbour_keys(found, threshold))
                owners.append(np.full(len(keys[-1]), set_id, dtype=np.int64))
            part, owner = np.concatenate(keys), np.concatenate(owners)
            order = np.lexsort((owner, part))
            part, owner = part[order], owner[order]
            new = np.ones(len(part), dtype=bool)
            new[1:] = part[1:] != part[:-1]
            first = owner[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(part) else owner
            ties = np.unique(np.stack([first[~new], owner[~new]], axis=1), axis=0)
            tie = mix(mix(ties[:, 0].view(np.uint64).copy()) + ties[:, 1].view(np.uint64))
            yield batch_of(
                _PARTS,
                np.concatenate([part[new], tie, tie]).view(np.int64),
                np.concatenate([owner[new], ties[:, 0], ties[:, 1]]),
            )


def _with_shingles(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in text_slices(batch.column(5)):
            sets = shingle_sets(text.lowered(), shingle)
            rows = batch.slice(text.first, len(text))
            found = batch_of(_TILE_SETS, *rows.columns[:5], [s.tobytes() for s in sets])
            # Another text of the same id is not the one that was asked for.
            yield found.filter(pa.array([_set_id(s) == wanted for s, wanted in zip(sets, rows.column(4).to_pylist(), strict=True)], pa.bool_()))


def _compare_tile(tile: pa.Table, threshold: int) -> pa.Table:
    """Compare all sets of a tile of one block, or those of different blocks in a tile of two."""
    ids = tile.column("set_id").to_numpy()
    _, rows = np.unique(ids, return_index=True)
    sets = [np.frombuffer(tile.column("shingles")[int(r)].as_py(), dtype=np.uint64) for r in rows]
    order = np.argsort([len(s) for s in sets], kind="stable")
    rows, sets = rows[order], [sets[i] for i in order]
    ids, blocks, copies = ids[rows], tile.column("block").to_numpy()[rows], tile.column("copies").to_numpy()[rows]
    two_blocks = tile.column("low")[0] != tile.column("high")[0]
    sizes = np.array([len(s) for s in sets], dtype=np.int64)

    # Only shingles that two sets have can count for an overlap.
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    ends = np.cumsum(sizes)
    common = [shared[c[counts[c] > 1]] for c in np.split(codes, ends[:-1])]
    bits = min(BITMAP_BITS, max(64, 1 << int(2 * (shared[-1] + 1)).bit_length()))
    bitmaps = np.zeros((len(sets), bits // 8), dtype=np.uint8)
    for row, members in enumerate(common):
        flags = np.zeros(bits, dtype=bool)
        flags[members % bits] = True
        bitmaps[row] = np.packbits(flags)
    bitmaps = bitmaps.view(np.uint64)
    held = np.array([len(m) for m in common], dtype=np.int64)

    group, linked = np.arange(len(sets)), np.zeros(len(sets), dtype=np.int64)
    found: list[tuple[int, int, int]] = []
    in_row = np.zeros(len(values), dtype=bool)
    band_ends = np.searchsorted(sizes, sizes * 100 // threshold, "right")
    for row in range(len(sets)):
        others = np.arange(row + 1, band_ends[row])
        if two_blocks:
            others = others[blocks[others] != blocks[row]]
        in_row[common[row]] = True
        for chunk in np.array_split(others, len(others) * bits // (1 << 26) + 1):
            least = threshold * (sizes[row] + sizes[chunk])
            overlap = held[row] - np.bitwise_count(bitmaps[row] & ~bitmaps[chunk]).sum(axis=1, dtype=np.int64)
            passed = overlap * (100 + threshold) >= least
            chunk, least, overlap = chunk[passed], least[passed], overlap[passed]
            if shared[-1] >= bits:  # otherwise each shingle has a bit of its own, and the bound is exact
                overlap = np.array([np.count_nonzero(in_row[common[other]]) for other in chunk.tolist()], dtype=np.int64)
            chunk = chunk[overlap * (100 + threshold) >= least]
            linked[row] += copies[chunk].sum()
            linked[chunk] += copies[row]
            groups, first = np.unique(group[chunk], return_index=True)
            new = groups != group[row]
            if new.any():
                found += [(ids[row], ids[other], 0) for other in chunk[first[new]].tolist()]
                group[np.isin(group, groups)] = group[row]
        in_row[common[row]] = False
    found += [(i, i, n) for i, n in zip(ids.tolist(), linked.tolist(), strict=True) if n]
    return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], schema=_LINKS)
