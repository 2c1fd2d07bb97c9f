"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language has
a zstandard dictionary of raw sample text; every document is compressed with all
of them, and the smallest result names its language.  When the runner-up is
nearly as small the answer counts as uncertain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.llm.arrays import map_batches
from threatlens.llm.toxicity import in_fold
from threatlens.sources.tables import table_path

#: Sample text of a language, in bytes: documents of a middling length, chosen by a hash of their id.
DICTIONARY_BYTES = 256_000
SAMPLE_LENGTHS = (200, 8_000)
SAMPLES = 400
#: Texts are compressed in pieces of so many bytes, so that the dictionary counts in long ones too.
PIECE_BYTES = 4_096
LEVEL = 6
#: An answer is uncertain if the runner-up is larger by less than this share.
NARROW_MARGIN = 0.01
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SIGNS = bytes(b for b in range(128) if not chr(b).isalpha() and not chr(b).isspace())


def _plain(text: str) -> bytes:
    """Lower-case text without ASCII digits and signs, which say nothing about the language."""
    return text.lower().encode().translate(_SPACES, _SIGNS)


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text of each value of ``lang``, at most ``DICTIONARY_BYTES`` of it.

    Rows without a language or text are left out.  A language whose texts all
    lie outside ``SAMPLE_LENGTHS`` is sampled from the starts of what there is.
    """
    rows = labelled.where("lang is not null and text is not null and length(trim(text)) > 0")
    fits = F.octet_length("text").between(*SAMPLE_LENGTHS)
    order = Window.partitionBy("lang").orderBy(fits.desc(), F.xxhash64("doc_id"), "doc_id")
    chosen = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SAMPLES)
    samples: dict[str, bytes] = {}
    for row in chosen.select("lang", "rank", F.left("text", F.lit(SAMPLE_LENGTHS[1])).alias("text")).orderBy("lang", "rank").collect():
        known = samples.get(row["lang"], b"")
        if len(known) < DICTIONARY_BYTES:
            samples[row["lang"]] = (known + b" " + _plain(row["text"]))[:DICTIONARY_BYTES]
    return samples


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_certain`` to each row, replacing such columns.

    The score is the best language's share of the probability when each byte
    saved counts as a factor of two.  Null texts and texts without a letter, and
    all texts if no language was learnt, get ``und`` with a score of 0.
    """
    kept = docs.drop("lang_pred", "lang_score", "lang_certain")
    new = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()), T.StructField("lang_certain", T.BooleanType())]
    schema = T.StructType([*kept.schema.fields, *new])
    return kept.transform(map_batches, partial(_identify, samples=samples, place=kept.columns.index("text")), schema)


def _identify(batches: Iterator[pa.RecordBatch], samples: dict[str, bytes], place: int) -> Iterator[pa.RecordBatch]:
    names = sorted(samples)
    packers = []
    for name in names:
        dictionary = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        packers.append(zstandard.ZstdCompressor(dict_data=dictionary, level=LEVEL, write_content_size=False, write_dict_id=False).compress)
    for batch in batches:
        best, scores, certain = [], [], []
        for text in pc.fill_null(batch.column(place), ""):
            text = text.as_py()
            if not names or not _LETTER.search(text):
                best.append(UNKNOWN)
                scores.append(0.0)
                certain.append(False)
                continue
            content = _plain(text)
            pieces = [content[at : at + PIECE_BYTES] for at in range(0, len(content), PIECE_BYTES)]
            sizes = np.array([sum(len(pack(piece)) for piece in pieces) for pack in packers], dtype=float)
            order = np.argsort(sizes, kind="stable")
            best.append(names[order[0]])
            scores.append(float(1 / np.exp2(sizes.min() - sizes).sum()))
            certain.append(len(names) == 1 or sizes[order[1]] >= sizes[order[0]] * (1 + NARROW_MARGIN))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(best, pa.string()), pa.array(scores, pa.float64()), pa.array(certain, pa.bool_())],
            names=[*batch.schema.names, "lang_pred", "lang_score", "lang_certain"],
        )


def document_languages(spark, folder: str) -> DataFrame:
    """The language of all ``documents``, learnt from three folds of four."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    samples = learn_languages(docs.where(~in_fold(4, 2)))
    return identify_languages(docs.select("doc_id", "text"), samples).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_certain"
    )
