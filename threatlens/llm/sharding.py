"""Stable placement of documents on shards by a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.  The
shards take turns claiming their next free slot until the table is full, so all
get the same number of slots, give or take one.  A document belongs to the shard
that owns the slot its id hashes to.  When a shard is added or removed, nearly all
other slots keep their owner, and so do the documents.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.sources.tables import table_path

#: A prime, and far more than there are shards; the table is broadcast.
TABLE_SLOTS = 65_537
SHARDS = 64


def fill_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The owner (a position in ``shards``) of each slot; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots:
        raise ValueError(f"between 1 and {slots} shards are needed, not {len(shards)}")
    offsets = [zlib.crc32(f"offset {name}".encode()) % slots for name in shards]
    steps = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    owners, left = [-1] * slots, slots
    while left:
        for shard in range(min(len(shards), left)):
            while owners[offsets[shard]] >= 0:
                offsets[shard] = (offsets[shard] + steps[shard]) % slots
            owners[offsets[shard]] = shard
            left -= 1
    return owners


def place_on_shards(docs: DataFrame, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name) to every row, replacing such columns.

    Rows are placed by ``doc_id``: repeated ids share a shard, and rows without
    an id all go to the shard of slot 0.
    """
    spark = docs.sparkSession
    owners = ",".join(map(str, fill_table(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    table = table.select(F.col("slot").alias("__slot"), F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    slot = F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int"))
    placed = docs.drop("slot", "shard").withColumn("slot", slot)
    return placed.join(F.broadcast(table), F.col("slot") == F.col("__slot")).drop("__slot")


def write_shards(docs: DataFrame, shards: list[str], path: str) -> None:
    """Write each shard to a folder of its own under ``path``, as several files where it is large."""
    place_on_shards(docs, shards).repartition("shard", F.pmod(F.col("slot"), F.lit(16))).write.partitionBy("shard").parquet(path)


def document_shards(spark, folder: str, shards: int = SHARDS) -> DataFrame:
    """The shard of each of the ``documents``, with what it brings there."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    names = [f"shard-{number:05d}" for number in range(shards)]
    return place_on_shards(docs, names).select("doc_id", "slot", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
