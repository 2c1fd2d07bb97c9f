"""32-bit MurmurHash3 of a string over its UTF-16 code units.

Documents are keyed and features built with the string hash of the Scala
standard library (``MurmurHash3.stringHash``).  That is the public
MurmurHash3 x86_32 mixing applied to pairs of UTF-16 code units packed as
``(first << 16) + second``, with the string seed below.  Spark's own ``hash()``
is a different Murmur3 variant over UTF-8 bytes, so it cannot be reused.

The hash of a column is computed for a whole Arrow batch at once: each step mixes the
next pair of code units of every string that still has one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Constants of MurmurHash3 x86_32 and the seed used for strings.
STRING_SEED = 0xF7CA7FD2
C1 = 0xCC9E2D51
C2 = 0x1B873593
MIX_ADD = 0xE6546B64
FMIX1 = 0x85EBCA6B
FMIX2 = 0xC2B2AE35


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def hash_texts(texts: list[str]) -> np.ndarray:
    """The signed 32-bit string hash of every text."""
    coded = [text.encode("utf-16-be") for text in texts]
    units = np.array([len(c) // 2 for c in coded], dtype=np.int64)
    words = np.frombuffer(b"".join(c if len(c) % 4 == 0 else c + b"\0\0" for c in coded), dtype=">u4").astype(np.uint32)
    # The longest come first, so those that still have pairs are a beginning of the array.
    order = np.argsort(-units, kind="stable")
    sizes = (units + 1) // 2
    starts, units = (np.cumsum(sizes) - sizes)[order], units[order]
    pairs, odd = units // 2, units % 2 == 1
    last = starts[odd] + pairs[odd]
    words[last] >>= np.uint32(16)
    words = _rotl(words * np.uint32(C1), 15) * np.uint32(C2)

    state = np.full(len(texts), STRING_SEED, dtype=np.uint32)
    for step in range(pairs.max(initial=0)):
        active = np.searchsorted(-pairs, -step)
        state[:active] = _rotl(state[:active] ^ words[starts[:active] + step], 13) * np.uint32(5) + np.uint32(MIX_ADD)
    state[odd] ^= words[last]

    state ^= units.astype(np.uint32)
    state = (state ^ (state >> np.uint32(16))) * np.uint32(FMIX1)
    state = (state ^ (state >> np.uint32(13))) * np.uint32(FMIX2)
    hashes = np.empty(len(texts), dtype=np.int32)
    hashes[order] = (state ^ (state >> np.uint32(16))).view(np.int32)
    return hashes


@F.arrow_udf(T.LongType())
def _hash_column(values: pa.Array) -> pa.Array:
    # Bytes that are no valid UTF-8 count as the replacement character.
    texts = [(v or b"").decode("utf-8", "replace") for v in values.cast(pa.large_binary()).to_pylist()]
    return pa.array(hash_texts(texts).astype(np.int64), mask=values.is_null().to_numpy(zero_copy_only=False))


def string_hash(sql: str) -> Column:
    """The string hash of a column or SQL expression given as text, e.g. ``"url"`` or ``"concat(url, messageId)"``; null stays null."""
    return _hash_column(F.expr(sql))
