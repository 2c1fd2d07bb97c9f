"""Token totals for every context length, from one exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.arrays import batch_of, map_batches, text_slices
from threatlens.llm.bpe import ByteBpe, TextEncoder, read_rank_file
from threatlens.operators.common import materialize
from threatlens.sources.tables import table_path

#: Neighbouring lengths that are summed up together first.
BLOCK_LENGTHS = 1024

_HISTOGRAM = pa.schema([("n_tokens", pa.int64()), ("n_docs", pa.int64())])


def length_histogram(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """How many documents have each encoded length; null and empty texts have length 0."""
    counted = docs.select("text").transform(map_batches, partial(_count_lengths, rank_file=rank_file), "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def _count_lengths(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(ByteBpe(rank_file))
    for batch in batches:
        column = pc.fill_null(batch.column(0), "")
        lengths = [encoder.encode(column.slice(text.first, len(text)).to_pylist())[1] for text in text_slices(column)]
        if lengths:
            yield batch_of(_HISTOGRAM, *np.unique(np.concatenate(lengths), return_counts=True))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Answers for every context limit, one row for each length that occurs.

    * ``docs_up_to``, ``tokens_up_to``: documents of at most this length, and their tokens.
    * ``quantile``: the share of documents up to this length.
    * ``docs_longer``: documents that a limit of this length cuts.
    * ``tokens_kept``: tokens left in the corpus if each document is cut to this length.

    Between two rows all but ``tokens_kept`` stay as in the lower one;
    ``tokens_kept`` grows by ``docs_longer`` with each token of the limit.  An
    empty histogram gives no rows.
    """
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK_LENGTHS)).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        *(F.coalesce(F.sum(f"block_{kind}").over(above), F.lit(0)).alias(f"{kind}_above") for kind in ("docs", "tokens")),
        *(F.sum(f"block_{kind}").over(everything).alias(f"all_{kind}") for kind in ("docs", "tokens")),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        "all_docs",
        "all_tokens",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_above")).alias("docs_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_above")).alias("tokens_longer"),
    )
    return summed.select(
        "n_tokens",
        "n_docs",
        (F.col("all_docs") - F.col("docs_longer")).alias("docs_up_to"),
        (F.col("all_tokens") - F.col("tokens_longer")).alias("tokens_up_to"),
        ((F.col("all_docs") - F.col("docs_longer")) / F.col("all_docs")).alias("quantile"),
        "docs_longer",
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_kept"),
    )


def token_totals(spark, folder: str, rank_path: str | None = None) -> DataFrame:
    """Totals for every context limit over all ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return context_totals(materialize(length_histogram(docs, read_rank_file(rank_path))))
