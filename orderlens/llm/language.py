"""Language identification by compression.

A language is a zstandard raw-content dictionary of sample text.  A text is
compressed with each dictionary in turn, block by block, and the language whose
dictionary gives the smallest total wins.  A text with a narrow lead over the
runner-up is compressed again more thoroughly.  If the lead stays narrow, the
text resembles none of the languages in particular: it is rejected.

Defined cases: a text that is missing or has no letter (digits and other numerals
are none) is ``und`` with score 0 and rejected; labels that are missing are not learned from; without any
language to compare with, a text is ``und`` with score 0 and not rejected.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from orderlens.llm.texts import per_slice

#: Bounds of the training sample, for each language: texts are dealt into groups by hash, and each group gives a few.
SAMPLE_GROUPS = 50
TEXTS_PER_GROUP = 10
SAMPLE_CHARS = 300
BLOCK_BYTES = 4096
#: Compression levels: the usual one, and that of the second look at a narrow lead.
LEVELS = (3, 9)
NARROW = 0.005
UNDETERMINED = "und"
OTHER = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """What is compressed of a text: its words in lower case, without digits and punctuation."""
    return OTHER.sub(" ", text).lower().encode()


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """Dictionary content for each ``lang`` from ``text``.

    Takes at most ``SAMPLE_GROUPS * TEXTS_PER_GROUP`` texts of a language, spread
    by hash over all of them, and ``SAMPLE_CHARS`` characters from anywhere in
    each: a bounded sample, whatever the table's size.  Copies of one text are in
    one group, so they can't crowd out the others.
    """
    room = F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0))
    start = (F.pmod(F.xxhash64(F.lit("start"), "text"), room + 1) + 1).cast("int")
    drawn = Window.partitionBy("lang", "group").orderBy("hash", "text")
    sample = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("hash"))
        .withColumn("group", F.pmod("hash", F.lit(SAMPLE_GROUPS)))
        .withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= TEXTS_PER_GROUP)
        .select("lang", "group", "place", F.substr("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
    )
    found: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "group", "place").collect():
        found.setdefault(row.lang, []).append(row.text)
    return {lang: letters(" ".join(texts)) for lang, texts in found.items()}


class CompressionClassifier:
    """Compares a text's compressed sizes; one instance serves one task."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self._packers = [{lang: self._packer(dictionaries[lang], level) for lang in sorted(dictionaries)} for level in LEVELS]

    @staticmethod
    def _packer(content: bytes, level: int) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=level)
        return zstandard.ZstdCompressor(
            level=level, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False
        )

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score (0 to 1) and whether the text is rejected."""
        if not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, True
        if not self._packers[0]:
            return UNDETERMINED, 0.0, False
        data = letters(text)
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        for packers in self._packers:
            sizes = sorted((sum(len(p.compress(b)) for b in blocks), lang) for lang, p in packers.items())
            if len(sizes) == 1:
                return sizes[0][1], 1.0, False
            lead = 1 - sizes[0][0] / sizes[1][0]
            if lead >= NARROW:
                break
        return sizes[0][1], lead, lead < NARROW


def identify(documents: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``rejected`` to rows with a ``text``, judged by the whole text alone.

    Columns that already have one of these names are replaced.
    """
    added = ("lang_pred", "score", "rejected")
    kept = documents.drop(*added)
    held: list[CompressionClassifier] = []

    def judge(rows: pa.RecordBatch) -> pa.RecordBatch:
        if not held:
            held.append(CompressionClassifier(dictionaries))
        found = [held[0].predict(text) for text in rows["text"].to_pylist()]
        columns = zip(*found, strict=True) if found else ((), (), ())
        new = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()), strict=True)]
        return pa.RecordBatch.from_arrays([*rows.columns, *new], [*rows.schema.names, *added])

    kinds = (StringType(), DoubleType(), BooleanType())
    schema = StructType([*kept.schema.fields, *(StructField(n, k) for n, k in zip(added, kinds, strict=True))])
    return kept.mapInArrow(per_slice("text", judge), schema)
