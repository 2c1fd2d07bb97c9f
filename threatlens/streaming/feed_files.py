"""Loads feed files, text with one JSON event per line, as they arrive in a folder.

The checkpoint remembers which files were loaded, so each run takes only new ones.
Every row carries the name of its file and its line number, however many tasks
share a large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlens.operators.common import materialize
from threatlens.plans.jobs import read_rejects, stage_feed
from threatlens.streaming.jobs import StreamRun, _finish, _start


def read_lines(reader, folder: str, file_name: Column | None = None) -> DataFrame:
    """The lines under ``folder`` with what ``number_lines`` needs to number them.

    ``reader`` is ``spark.read`` or ``spark.readStream``.  ``file_name`` names the file
    of a row; by default it is the file's path.
    """
    return reader.text(folder).select(
        (F.col("_metadata.file_path") if file_name is None else file_name).alias("file_name"),
        F.col("value").alias("line"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) with ``line_no`` from 1 in each file, empty lines counted.

    A task reads a block of a file in order.  So a line's number is its place in the
    block plus the lines of the file's earlier blocks; only one row per block is shuffled.
    """
    lines = materialize(lines.withColumn("position", F.monotonically_increasing_id()))
    blocks = lines.groupBy("block").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(
        Window.partitionBy("block.file_path").orderBy("block.file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.select("block", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, "block").select("file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line")


def load_new_feed_files(
    spark: SparkSession, folder: str, run: StreamRun, file_name: Column | None = None
) -> None:
    """Load the files that arrived since the last run: URL rows and rejects in one table for each batch."""

    def process(lines: DataFrame, batch_id: int) -> None:
        stage_feed(number_lines(lines), run.out_dir, f"feed/batch_id={batch_id}")
        if run.on_batch:
            run.on_batch(batch_id, None)

    _finish(_start(read_lines(spark.readStream, folder, file_name), process, run, "load_new_feed_files"), run)


def loaded_urls(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The URL rows of every file loaded so far."""
    staged = spark.read.parquet(run.table("feed")).where("status = 'accepted'")
    return staged.select("file_name", "line_no", "url", "classification")


def loaded_rejects(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The rejected lines of every file loaded so far (quarantine columns)."""
    return read_rejects(spark, run.table("feed"))
