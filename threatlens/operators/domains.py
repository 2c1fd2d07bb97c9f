"""Registrable domains under a public-suffix rule list, as broadcast lookups.

Rule syntax: ``co.test`` is an exact suffix, ``*.kawa`` a wildcard (any label
under ``kawa`` is a suffix), ``!city.kawa`` an exception (``city.kawa`` is not a
suffix although the wildcard says so).  Both list sections count.

For a host with labels ``n`` (one trailing dot removed), the suffix depth L is
the largest d such that the last d labels are an exact rule, or the last d - 1
labels are a wildcard base and the host has at least d labels.  An exception
matching the last e labels sets L to e - 1.  The registrable domain is the last
L + 1 labels when the name is valid, L >= 1 and the host has more than L
labels; otherwise the host is returned unchanged.

The rule list is a reference table (about ten thousand rules for the public
list).  It is turned into one cached lookup row per suffix and joined once per
suffix depth.  The cache is filled first, so Spark knows its size in bytes and
broadcasts it below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Valid host name: labels of 1-63 characters from [a-z0-9_-], not starting or
# ending with '-' or '_'; the last label does not start with a digit.
_LABEL = r"[a-z0-9](?:[a-z0-9_-]{0,61}[a-z0-9])?"
_LAST_LABEL = r"[a-z](?:[a-z0-9_-]{0,61}[a-z0-9])?"
_VALID_HOST = rf"^(?:{_LABEL}\.)*{_LAST_LABEL}\z"


class SuffixRules:
    """A prepared rule list: one lookup row per suffix and the deepest depth to probe."""

    def __init__(self, rules: DataFrame):
        rule = F.col("rule")
        kind = (
            F.when(rule.startswith("!"), F.lit("exception"))
            .when(rule.startswith("*."), F.lit("wildcard"))
            .otherwise(F.lit("exact"))
        )
        base = F.regexp_replace(rule, r"^(!|\*\.)", "")
        parsed = rules.select(base.alias("suffix"), kind.alias("kind"))
        # One row per suffix, cached once and joined at every depth.
        self.lookup = parsed.groupBy("suffix").agg(
            F.max(F.col("kind") == "exact").alias("exact"),
            F.max(F.col("kind") == "wildcard").alias("wildcard"),
            F.max(F.col("kind") == "exception").alias("exception"),
        ).coalesce(1).persist()
        # A wildcard base of depth d makes suffixes of depth d + 1.
        # Reading every column fills the cache.
        labels = F.size(F.split(F.col("suffix"), r"\."))
        self.depth = int(self.lookup.agg(F.max(labels)).first()[0] or 0) + 1

    def _side(self, d: int) -> DataFrame:
        return self.lookup.select(
            F.col("suffix").alias(f"__s{d}"),
            F.col("exact").alias(f"__exact{d}"),
            F.col("wildcard").alias(f"__wild{d}"),
            F.col("exception").alias(f"__exc{d}"),
        )


def resolve_domains(df: DataFrame, host_col: str, rules: SuffixRules, out_col: str = "domainname") -> DataFrame:
    """Add ``out_col``, the registrable domain of ``host_col`` (the host itself when none applies)."""
    host = F.col(host_col)
    name = F.regexp_replace(host, r"\.\z", "")
    work = df.withColumn("__n", name).withColumn("__labels", F.size(F.split(F.col("__n"), r"\.", -1)))
    for d in range(1, rules.depth + 1):
        key = F.when(F.col("__labels") >= d, F.substring_index(F.col("__n"), ".", -d))
        work = work.withColumn(f"__k{d}", key)
        work = work.join(rules._side(d), F.col(f"__k{d}") == F.col(f"__s{d}"), "left")
    candidates: list[Column] = []
    # ``greatest`` needs two values, also where the rule list is empty.
    exceptions: list[Column] = [F.lit(None).cast("int")]
    for d in range(1, rules.depth + 1):
        candidates.append(F.when(F.col(f"__exact{d}"), F.lit(d)))
        candidates.append(F.when(F.col(f"__wild{d}") & (F.col("__labels") >= d + 1), F.lit(d + 1)))
        exceptions.append(F.when(F.col(f"__exc{d}"), F.lit(d - 1)))
    longest = F.coalesce(F.greatest(*candidates), F.lit(0))
    by_exception = F.greatest(*exceptions)
    work = work.withColumn("__L", F.coalesce(by_exception, longest))
    valid = (F.length(F.col("__n")) <= 253) & F.col("__n").rlike(_VALID_HOST)
    usable = valid & (F.col("__L") >= 1) & (F.col("__labels") > F.col("__L"))
    domain = F.when(
        usable,
        F.array_join(F.slice(F.split(F.col("__n"), r"\."), -(F.col("__L") + 1), F.col("__L") + 1), "."),
    ).otherwise(host)
    work = work.withColumn(out_col, domain)
    helper = [c for c in work.columns if c.startswith("__") and c not in df.columns]
    return work.drop(*helper)
