"""Document fingerprints by consistent weighted sampling.

A text's terms are its word shingles, weighted by how often they occur.  Each
slot of the fingerprint draws one (term, weight level) pair by gamma-distributed
numbers that depend only on the term and the slot.  Two texts draw the same pair
with a probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.  The share of equal slots
therefore estimates that similarity.

Everything here is a DataFrame expression.  The sampling of a slot is one
``min`` over packed integers, so it is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.sources.tables import table_path

#: Slots of a fingerprint; the estimate's standard error is at most ``0.5 / sqrt(SLOTS)``.
SLOTS = 64
#: Words of a term.
SHINGLE_WORDS = 5
#: Neighbouring documents that are brought together, and the most blocks there are (they are broadcast).
BLOCK_DOCUMENTS = 500
MAX_BLOCKS = 1 << 18


def weighted_terms(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The distinct word shingles of a text as an array of (``term`` hash, ``weight``).

    A text of fewer words has its word sequence as its only term, an empty one
    the empty word, so there is always at least one.
    """
    hashes = F.transform(F.split(F.trim(text), r"\s+"), lambda word: F.xxhash64(word))
    shingles = _let(
        hashes,
        lambda h: F.when(F.size(h) < words, F.array(F.xxhash64(h))).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0))), lambda i: F.xxhash64(*(h[i + n] for n in range(words))))
        ),
    )
    # In the sorted array, the distance between the last places of two terms is the weight of the second.
    last_places = lambda s: F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == F.size(s) - 1) | (s[i] != F.get(s, i + 1)))
    return _let(
        F.sort_array(shingles),
        lambda s: _let(
            last_places(s),
            lambda ends: F.transform(
                ends, lambda end, k: F.struct(s[end].alias("term"), (end - F.coalesce(F.get(ends, k - 1), F.lit(-1))).alias("weight"))
            ),
        ),
    )


def _let(value: Column, body) -> Column:
    """Compute ``value`` once per row and use it in ``body`` under a name."""
    return F.transform(F.array(value), body)[0]


def _bid(number: int) -> Column:
    """A term's bid for a slot: the sampling value on top, and 16 bits that name the drawn pair.

    The method draws r, c ~ Gamma(2, 1) and b ~ U(0, 1) for each term, takes the
    level t = floor(ln(w) / r + b), and lets the smallest c * exp(-r * (t - b + 1))
    win.  A gamma variable is the sum of two exponential ones, and its first
    part's share is uniform.  So with uniform v, p and q: c = -ln(v) - ln(p),
    z = -ln(ln(v) / (ln(v) + ln(p))), r = z - ln(q) and b = 1 - z / r, which turns
    the value into -ln(v) * exp(-r * t).  For w = 1 the level is 0 and the largest
    v wins without any logarithm.  ``v`` is the upper 47 bits of a hash.
    """
    mark = F.xxhash64("term", F.lit(number))
    other = F.xxhash64("term", F.lit(-1 - number))
    plain = F.shiftrightunsigned(mark, 17)
    v = F.log((plain + F.lit(0.5)) * F.lit(2.0**-47))
    p = F.log((F.shiftrightunsigned(other, 32) + F.lit(0.5)) * F.lit(2.0**-32))
    q = F.log((other.bitwiseAND(F.lit(0xFFFFFFFF)) + F.lit(0.5)) * F.lit(2.0**-32))
    r = -F.log(v / (v + p)) - q
    level = F.floor((F.log("weight") - q) / r)
    raised = F.least((F.exp(v * F.exp(-r * level)) * F.lit(2.0**47)).cast("long"), F.lit((1 << 47) - 1))
    name = (F.shiftrightunsigned(mark, 1) + F.when(F.col("weight") > 1, level).otherwise(F.lit(0)) * F.lit(40503)).bitwiseAND(F.lit(0xFFFF))
    return F.shiftleft(F.when(F.col("weight") > 1, raised).otherwise(plain), 16) + name


def sample_slots(terms: DataFrame, *keys: str) -> DataFrame:
    """Draw the fingerprint of each key from rows of (keys, ``term``, ``weight``) into an array ``slots``."""
    drawn = terms.groupBy(*keys).agg(*(F.max(_bid(n)).alias(f"slot{n}") for n in range(SLOTS)))
    return drawn.select(*keys, F.array(*(F.col(f"slot{n}").bitwiseAND(F.lit(0xFFFF)).cast("int") for n in range(SLOTS))).alias("slots"))


def likeness(a: str, b: str) -> Column:
    """The share of slots in which two fingerprints agree."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / F.lit(float(SLOTS))


def as_text(slots: str) -> Column:
    """A fingerprint as hexadecimal text, four digits a slot."""
    return F.array_join(F.transform(slots, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def _blocks(docs: DataFrame) -> tuple[Column, DataFrame]:
    """Cut the id range into blocks of neighbours: a block's number, and the document that follows each block.

    Going down the ids, the document after a block is the first of the next
    block that has any; after the last comes the very first.
    """
    count, low, high = docs.agg(F.count("doc_id"), F.min("doc_id"), F.max("doc_id")).first()
    low, high = low or 0, high or 0
    width = max((high - low + 1) * BLOCK_DOCUMENTS // max(count, 1), -(-(high - low + 1) // MAX_BLOCKS), 1)
    number = F.coalesce(F.floor((F.col("doc_id").cast("decimal(20,0)") - F.lit(low)) / F.lit(width)).cast("long"), F.lit(-1))
    tops = docs.groupBy(number.alias("block")).agg(F.max("doc_id").alias("top"))
    follower = F.coalesce(F.lag("top").over(Window.orderBy("block")), F.lit(high))
    return number, tops.select(F.col("block").alias("after"), follower.alias("follower"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, to see how far the fingerprint follows an edit.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  In
    the edited form the second half of the characters (rounded down) is replaced
    by as many from the start of the next document, going down the ids and from
    the last one back to the first.  Null text counts as empty.  Rows without an
    id form the end of the order; repeated ids follow each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    number, followers = _blocks(docs)
    borrowed = docs.join(F.broadcast(followers), F.col("doc_id") == F.col("follower"))
    rows = docs.select(number.alias("block"), F.lit(0).alias("guest"), "doc_id", "text").union(
        borrowed.select("after", F.lit(1), "doc_id", "text")
    )
    order = Window.partitionBy("block").orderBy("guest", F.desc("doc_id"))
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = rows.select(
        "block",
        F.row_number().over(order).alias("place"),
        "guest",
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        "text",
        F.concat(
            F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce(F.lead("text").over(order), F.lit("")), F.lit(1), half)
        ).alias("edited"),
    )
    keys = ("block", "place", "guest", "doc_id", "n_chars", "edited_sha256")
    forms = F.explode(F.array(F.struct(F.lit(0).alias("form"), F.col("text").alias("content")), F.struct(F.lit(1).alias("form"), F.col("edited").alias("content"))))
    contents = pairs.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).select(*keys, forms.alias("f"))
    terms = contents.select(*keys, "f.form", F.explode(weighted_terms(F.col("f.content"))).alias("t"))
    slots = sample_slots(terms.select(*keys, "form", "t.term", "t.weight"), *keys, "form")
    both = slots.groupBy(*keys).agg(
        F.max(F.when(F.col("form") == 0, F.col("slots"))).alias("own"), F.max(F.when(F.col("form") == 1, F.col("slots"))).alias("changed")
    )
    after = both.withColumn("next", F.lead("own").over(Window.partitionBy("block").orderBy("place"))).where("guest = 0")
    return after.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text("own").alias("fingerprint"),
        as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        F.coalesce(likeness("own", "next"), F.lit(0.0)).alias("near_next"),
    )


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited forms."""
    return fingerprint_edits(spark.read.parquet(table_path(folder, "documents")))
