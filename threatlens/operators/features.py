"""URL preparation and feature engineering.

Per-row work (splitting, domain lookup, hashing) is a chain of narrow
projections and broadcast joins: it adds no shuffle to the URL table.  Only the
category index for one-hot features needs global ranks; it is computed with a
distributed sort and per-partition offsets instead of collecting a dictionary
to the driver.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.murmur import string_hash
from threatlens.functions.urls import tidy_url, url_hostname, url_path
from threatlens.operators.domains import SuffixRules, resolve_domains
from threatlens.operators.ingest import EXTRACT_URL_THREATS_SQL

HASH_COLUMNS = ("domainHash", "hostnameHash", "pathHash", "classificationHash")
# Order of the hashed feature vector.
FEATURE_ORDER = ("classificationHash", "domainHash", "hostnameHash", "pathHash")


def split_urls(df: DataFrame, rules: SuffixRules, url_col: str = "url") -> DataFrame:
    """Add hostname, path and domainname for ``url_col``."""
    parts = df.withColumn("hostname", url_hostname(F.col(url_col))).withColumn("path", url_path(F.col(url_col)))
    return resolve_domains(parts, "hostname", rules)


def normalize_urls(urls: DataFrame, rules: SuffixRules, strip_subdomains: bool = False) -> DataFrame:
    """The six normalized-URL columns for each row of ``urls`` (column ``url``).

    With ``strip_subdomains`` the host is replaced by its registrable domain.
    """
    df = split_urls(urls, rules)
    host = F.col("domainname") if strip_subdomains else F.col("hostname")
    return df.select(
        "url",
        host.alias("hostname"),
        "domainname",
        "path",
        F.col("domainname").alias("topLevelPrivateDomain"),
        F.lit(False).alias("isMalformed"),
        F.col("url").alias("fullUrl"),
    )


def distinct_urls(url_rows: DataFrame) -> DataFrame:
    return url_rows.select("url").distinct()


def tidy_urls(urls: DataFrame) -> DataFrame:
    return urls.select("url", tidy_url(F.col("url")).alias("tidy"))


def group_urls_by_tidy_key(url_rows: DataFrame) -> DataFrame:
    """Tidy keys shared by at least two distinct URLs, with distinct variants and total reports.

    Rows are first reduced to (url, reports) with a map-side partial count, so
    the hot URL costs one row per partition, not one per report.
    """
    per_url = url_rows.groupBy("url").agg(F.count(F.lit(1)).alias("reports"))
    keyed = per_url.withColumn("tidy", tidy_url(F.col("url")))
    grouped = keyed.groupBy("tidy").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("reports").alias("reports")
    )
    return grouped.where(F.col("variants") >= 2).select("tidy", "variants", "reports")


def hash_strings(normalized: DataFrame, url_rows: DataFrame) -> DataFrame:
    """The string hash of every distinct URL part and label."""
    strings = (
        normalized.select(F.col("url").alias("s"))
        .unionByName(normalized.select(F.col("hostname").alias("s")))
        .unionByName(normalized.select(F.col("domainname").alias("s")))
        .unionByName(normalized.select(F.col("path").alias("s")))
        .unionByName(url_rows.select(F.col("classification").alias("s")))
        .where(F.col("s").isNotNull())
        .distinct()
    )
    return strings.select("s", string_hash("`s`").alias("h"))


def add_hashes(df: DataFrame, rules: SuffixRules) -> DataFrame:
    """Add the four feature hashes (and the URL parts they come from) to rows with url and classification."""
    parts = split_urls(df, rules)
    return parts.withColumns(
        {
            "domainHash": string_hash("`domainname`"),
            "hostnameHash": string_hash("`hostname`"),
            "pathHash": string_hash("`path`"),
            "classificationHash": string_hash("`classification`"),
        }
    )


def hash_url_features(url_rows: DataFrame, rules: SuffixRules, key: tuple[str, ...]) -> DataFrame:
    """Hashed feature row for each URL row: domain, host, path and classification hashes."""
    df = add_hashes(url_rows, rules)
    return df.select(*key, "url", "domainHash", "hostnameHash", "pathHash", "classification", "classificationHash")


def build_url_records(url_topic_rows: DataFrame, rules: SuffixRules) -> DataFrame:
    """URL-topic rows keyed by id = hash of the raw URL, with hashed features."""
    df = add_hashes(url_topic_rows, rules).withColumn("id", string_hash("`url`"))
    return df.select(
        "topic", "partition", "offset", "id", "url", "domainHash", "hostnameHash", "pathHash",
        "classification", "classificationHash",
        *[c for c in ("timestamp",) if c in url_topic_rows.columns],
    )


def build_url_message_records(message_rows: DataFrame, rules: SuffixRules) -> DataFrame:
    """Joined URL-and-message rows keyed by id = hash of url followed by messageId."""
    df = add_hashes(message_rows, rules).withColumn("id", string_hash("concat(`url`, `messageId`)"))
    return df.select(
        "topic", "partition", "offset", "id", "url", "domainHash", "hostnameHash", "pathHash",
        "classification", "classificationHash", "messageId",
        *[c for c in ("timestamp",) if c in message_rows.columns],
    )


def hashed_feature_array(df: DataFrame) -> Column:
    return F.array(*[F.col(c).cast("double") for c in FEATURE_ORDER])


def assemble_hashed_features(hashed: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return hashed.select(*key, hashed_feature_array(hashed).alias("features"))


def hashed_vectors(hashed: DataFrame, out_col: str = "features") -> DataFrame:
    """Add the unscaled ML feature vector [classificationHash, domainHash, hostnameHash, pathHash]."""
    return hashed.withColumn(out_col, array_to_vector(hashed_feature_array(hashed)))


# ---------------------------------------------------------------- one-hot


def rank_values(df: DataFrame, col: str, checkpoint: bool = True) -> DataFrame:
    """(value, rows, idx): idx is the 0-based rank by rows descending, ties by value ascending.

    Distinct values are counted with a partial aggregation, sorted with a
    range-partitioned sort, and numbered as partition offset + position: the
    only data that reaches the driver is one count per sort partition.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    ordered = counts.orderBy(F.col("rows").desc(), F.col(col).asc()).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    if checkpoint:
        # Fix the sort output so that positions and partition sizes agree.
        ordered = ordered.checkpoint(eager=True)
    ordered = ordered.withColumn("__part", F.shiftright(F.col("__mid"), 33)).withColumn(
        "__pos", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("n")).orderBy("__part").collect()
    offsets, running = [], 0
    for row in sizes:
        offsets.append((int(row["__part"]), running))
        running += int(row["n"])
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "__part long, __offset long")
    ranked = ordered.join(F.broadcast(offset_df), "__part")
    return ranked.select(col, "rows", (F.col("__offset") + F.col("__pos")).alias("idx"))


def _join_index(rows: DataFrame, index: DataFrame, col: str, out: str) -> DataFrame:
    return rows.join(index.select(col, F.col("idx").cast("double").alias(out)), col, "left")


def index_categories(url_rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """urlIndex and classificationIndex of each row (frequency rank, ties by value)."""
    url_index = rank_values(url_rows, "url")
    label_index = rank_values(url_rows, "classification")
    df = _join_index(url_rows, url_index, "url", "urlIndex")
    df = _join_index(df, label_index, "classification", "classificationIndex")
    return df.select(*key, "url", "classification", "urlIndex", "classificationIndex")


def one_hot_encode(indexed: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Hot positions of the URL and classification one-hot vectors (the last category is all zeros)."""
    sizes = indexed.agg(
        F.max("urlIndex").alias("u"), F.max("classificationIndex").alias("c")
    ).first()
    url_size = int(sizes["u"]) if sizes["u"] is not None else 0
    cls_size = int(sizes["c"]) if sizes["c"] is not None else 0
    return indexed.select(
        *key,
        F.lit(url_size).alias("urlVecSize"),
        F.when(F.col("urlIndex") < url_size, F.col("urlIndex").cast("int")).alias("urlHot"),
        F.lit(cls_size).alias("classificationVecSize"),
        F.when(F.col("classificationIndex") < cls_size, F.col("classificationIndex").cast("int")).alias(
            "classificationHot"
        ),
    )


def assemble_one_hot_features(encoded: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Size and ascending hot positions of [classificationVec, urlVec]."""
    hot = F.filter(
        F.array(F.col("classificationHot"), F.col("classificationVecSize") + F.col("urlHot")),
        lambda x: x.isNotNull(),
    )
    return encoded.select(
        *key,
        (F.col("classificationVecSize") + F.col("urlVecSize")).alias("features_size"),
        hot.alias("hot"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the exact-match key, over tables registered as views under their names.


def _tidy_sql(url: str) -> str:
    no_scheme = f"CASE WHEN strpos({url}, '://') > 0 THEN substr({url}, strpos({url}, '://') + 3) ELSE {url} END"
    trimmed = f"(CASE WHEN suffix(ns, '/') THEN left(ns, length(ns) - 1) ELSE ns END)"
    host = "lower(regexp_extract(regexp_replace(split_part(tr, '/', 1), '^[^@]*@', ''), '^[A-Za-z0-9_.-]*'))"
    path = "CASE WHEN strpos(tr, '/') > 0 THEN substr(tr, strpos(tr, '/')) ELSE '' END"
    return (
        f"(SELECT CASE WHEN {url} = '' THEN '' ELSE {host} || {path} END"
        f" FROM (SELECT {trimmed} AS tr FROM (SELECT {no_scheme} AS ns)))"
    )


TIDY_URLS_SQL = (
    f"SELECT url, {_tidy_sql('url')} AS tidy FROM (SELECT DISTINCT url FROM ({EXTRACT_URL_THREATS_SQL}))"
)

GROUP_URLS_BY_TIDY_KEY_SQL = f"""
SELECT tidy, count(DISTINCT url) AS variants, count(*) AS reports
FROM (SELECT url, {_tidy_sql('url')} AS tidy FROM ({EXTRACT_URL_THREATS_SQL}))
GROUP BY tidy HAVING count(DISTINCT url) >= 2
"""
