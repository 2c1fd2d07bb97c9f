"""Readers for the threat tables.

Every table is a Parquet dataset named ``<name>.parquet`` under a base folder.
Readers return lazy DataFrames; filters and projections applied later reach the
Parquet scan through Catalyst (pushed filters, pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_LINES = "feed_lines"
WIRE_RECORDS = "wire_records"
THREAT_STORE = "threat_store"
SUFFIX_RULES = "suffix_rules"

# Topics of the message bus; each carries events of the type of the same name.
URL_TOPIC = "UrlFeed"
ATTACHMENT_TOPIC = "AttachmentFeed"
MESSAGE_TOPIC = "Message"
JOINED_TOPIC = "JoinedMessageUrlThreat"
MONITORED_TOPICS = (URL_TOPIC, ATTACHMENT_TOPIC, MESSAGE_TOPIC)

# Columns of a message-bus record, as the Kafka source delivers them.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

STORE_COLUMNS = ("id", "url", "classification", "cluster", "messageId", "createdAt")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Session setting: deal tables over this many partitions as they are read (unset: as stored).
READ_PARTITIONS = "spark.threatlens.readPartitions"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table as it is stored, or dealt over ``READ_PARTITIONS`` partitions.

    Decoding is CPU-bound per row, so the setting helps where a small table is one
    file.  It costs a shuffle of the table: leave it unset for large ones.
    """
    df = spark.read.parquet(table_path(base, name))
    partitions = spark.conf.get(READ_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, FEED_LINES)


def read_wire_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, WIRE_RECORDS)


def read_threat_store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, THREAT_STORE)


def read_suffix_rules(spark: SparkSession, base: str) -> DataFrame:
    """The rule list: a small reference table, read as it is stored."""
    return spark.read.parquet(table_path(base, SUFFIX_RULES))
