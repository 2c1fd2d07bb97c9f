"""Turns raw documents into token sequences for language-model training.

Five stages run one after the other, each over everything that the one before
kept: toxic documents go, one document of each near-duplicate group stays,
passages that occurred before are cut, copies of benchmark items go, and what is
left is encoded.  Each stage's output is written to the shared folder that
``spark.checkpoint.dir`` names, so a lost executor never costs more than a stage.

    python corpus_pipeline.py FOLDER OUTPUT

reads ``documents``, ``labels`` and ``benchmark`` (``<name>.parquet``) from FOLDER
and writes the encoded documents to OUTPUT.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.bpe import encode_texts, read_rank_file
from threatlens.llm.decontamination import drop_contaminated
from threatlens.llm.ngram_join import keep_one_of_each_group
from threatlens.llm.repeats import drop_repeats
from threatlens.llm.toxicity import drop_toxic
from threatlens.session import build_session, new_work_dir
from threatlens.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(table_path(folder, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_texts(docs, read_rank_file()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark copies", remove_benchmark_copies),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one wrote."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
