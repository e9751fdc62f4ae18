"""SimHash fingerprints of whole texts, and the search for fingerprints within a Hamming radius.

Every pair of neighbouring words is a term; its 128-bit hash votes for or against each bit, as
often as the term occurs. Texts that share most terms agree in most bits, so the share of
equal bits measures their likeness, about one half for unrelated texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import hash_strings, lower_ascii, mix, slices, split_words

BITS = 128
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
#: For each byte value, its eight bits as eight one-byte counters in a word.
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def simhash(terms: np.ndarray) -> np.ndarray:
    """The fingerprint of a text as 16 bytes, from its terms' 64-bit hashes; zero without terms."""
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(terms), 255 * 64):
        block = terms[at : at + 255 * 64]
        counters = _COUNTERS[np.column_stack((block, mix(block ^ _STEP))).view(np.uint8)]
        sums = np.add.reduceat(counters, np.arange(0, len(block), 255), axis=0)  # 255 votes fit a counter
        votes += sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return np.packbits(votes * 2 > len(terms))


def fingerprint_texts(texts: pa.Array) -> np.ndarray:
    """The fingerprints of texts, 16 bytes a row. A text with one word has that word as its term."""
    words = split_words(lower_ascii(texts))
    hashes = hash_strings(words.distinct)[words.codes]
    pairs = mix(hashes[:-1] * _STEP + hashes[1:])
    rows = [
        simhash(pairs[a : b - 1] if b - a > 1 else hashes[a:b])
        for a, b in zip(words.starts, words.starts[1:], strict=False)
    ]
    return np.array(rows, dtype=np.uint8).reshape(-1, BITS // 8)


def fingerprints(documents: DataFrame, columns: tuple[str, ...] = ("text",), key: str = "doc_id") -> DataFrame:
    """``key`` and, for every text column c, its fingerprint ``c_bits`` as binary.

    A null text is empty. Equal texts have equal fingerprints; A-Z count as lower case.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, columns[0]):
                made = [part.column(key)]
                for name in columns:
                    texts = part.column(name).cast(pa.large_string()).fill_null("")
                    made.append(pa.array([row.tobytes() for row in fingerprint_texts(texts)], pa.binary()))
                yield pa.record_batch(made, names=[key, *(f"{name}_bits" for name in columns)])

    kind = dict(documents.dtypes)[key]
    schema = ", ".join([f"`{key}` {kind}", *(f"`{name}_bits` binary" for name in columns)])
    return documents.select(key, *columns).mapInArrow(add, schema)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints, 0 to 1."""

    def half(bits: Column, start: int) -> Column:
        digits = [F.conv(F.hex(F.substring(bits, start + at, 4)), 16, 10).cast("long") for at in (0, 4)]
        return F.shiftleft(digits[0], 32).bitwiseOR(digits[1])

    differing = sum(F.bit_count(half(a, at).bitwiseXOR(half(b, at))) for at in (1, 9))
    return 1 - differing / BITS


def search(fingerprinted: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs of a query and a fingerprint that differ in at most ``radius`` bits: query, id, likeness.

    Both inputs hold (id, bits). The bits are cut into ``blocks``; at most ``radius`` of them can
    differ, so there is a table for every choice of the others, which then must be equal. Equal
    fingerprints are looked up once, whatever the number of texts that have them.
    """
    if blocks <= radius:
        raise ValueError("there must be more blocks than bits that may differ")
    cuts = [round(k * BITS / 4 / blocks) for k in range(blocks + 1)]  # in hex digits
    parts = [F.substring(F.hex("bits"), a + 1, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
    tables = [
        F.concat(F.lit(f"{number}:"), *(parts[k] for k in chosen))
        for number, chosen in enumerate(combinations(range(blocks), blocks - radius))
    ]
    indexed = fingerprinted.select("bits").distinct().select("bits", F.explode(F.array(*tables)).alias("place"))
    asked = queries.select("bits").distinct().select("bits", F.explode(F.array(*tables)).alias("place"))
    near = asked.withColumnRenamed("bits", "asked").join(indexed, "place").select("asked", "bits").distinct()
    near = near.withColumn("likeness", likeness(F.col("asked"), F.col("bits")))
    near = near.where(F.round((1 - F.col("likeness")) * BITS) <= radius)
    named = queries.select(F.col("id").alias("query"), F.col("bits").alias("asked"))
    return named.join(near, "asked").join(fingerprinted.select("id", "bits"), "bits").select("query", "id", "likeness")
