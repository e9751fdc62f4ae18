"""Drawing the documents that look most like a target text collection, by importance resampling.

Features are runs of words, hashed into a fixed number of buckets by CRC-32. A bucket's gain is the
log ratio of its share in the target and in the corpus; a document's weight is the sum of gains over its
features, and noise from its id (Gumbel) turns the highest scores into a random draw by weight.

The vocabulary has a head and a tail. The most frequent words go to the tasks with their CRC state, from
which longer runs go on, and the most frequent pairs with their bucket; every other feature gets its CRC
directly. Both ways give the same bucket, so totals are exact whatever the size of the head.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.order import number_rows
from strata.llm.words import Words, encode_parts, slices
from strata.session import require_checkpoint_root

#: For each byte: itself if it belongs to a word (digits, letters, everything beyond ASCII), A-Z in lower case, else a space.
_WORD_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


@dataclass(frozen=True)
class Settings:
    """``longest`` is the number of words in the longest feature, ``head`` that of words, and of pairs, sent to the tasks."""

    longest: int = 1
    buckets: int = 10_000
    head: int = 20_000
    least_words: int = 20
    percent: int = 10
    seed: int = 2024


@dataclass
class Head:
    """Frequent words in ascending order with their CRC states, and frequent pairs of their places with their buckets."""

    words: pa.Array = field(default_factory=lambda: pa.array([], pa.large_string()))
    states: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))
    pair_buckets: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))


def letter_words(texts: pa.Array) -> Words:
    """The words of each text: runs of digits, letters and characters beyond ASCII, A-Z as lower case."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])  # offsets from 0
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(_WORD_BYTES))
    return encode_parts(pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(texts), offsets, plain)))


def feature_buckets(words: Words, head: Head, settings: Settings) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length of run, from one word on: where the runs of all texts start, and their buckets."""
    place = pc.fill_null(pc.index_in(words.distinct, head.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = [word.encode() for word in words.distinct.to_pylist()]
    states = np.array([head.states[k] if k >= 0 else crc32(word) for k, word in zip(place.tolist(), encoded, strict=True)], dtype=np.int64)
    ends = np.repeat(words.starts[1:], np.diff(words.starts))
    at = np.arange(len(words.codes))
    runs, found = words.codes.astype(np.int64), [(at, states[words.codes] % settings.buckets)]
    for length in range(2, settings.longest + 1):
        fits = at + length <= ends[at]
        at = at[fits]
        both, runs = np.unique(runs[fits] * len(encoded) + words.codes[at + length - 1], return_inverse=True)
        before, last = both // max(1, len(encoded)), both % max(1, len(encoded))
        known = np.full(len(both), -1, dtype=np.int64)
        if length == 2 and len(head.pairs):
            pair = np.where((place[before] >= 0) & (place[last] >= 0), place[before] * len(head.words) + place[last], -1)
            index = np.minimum(np.searchsorted(head.pairs, pair), len(head.pairs) - 1)
            known = np.where(head.pairs[index] == pair, head.pair_buckets[index], -1)
        if length < settings.longest:
            known[:] = -1  # longer runs go on from the state, which a bucket doesn't tell
        todo = np.flatnonzero(known < 0)
        states_now = np.zeros(len(both), dtype=np.int64)
        states_now[todo] = [crc32(b" " + encoded[w], s) for w, s in zip(last[todo].tolist(), states[before[todo]].tolist(), strict=True)]
        states = states_now
        found.append((at, np.where(known < 0, states % settings.buckets, known)[runs]))
    return found


def frequent(texts: DataFrame, settings: Settings) -> Head:
    """The head of the vocabulary of ``texts`` (text), counted over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = letter_words(part.column("text"))
                n = np.bincount(words.codes, minlength=len(words.distinct))
                yield pa.record_batch([words.distinct.cast(pa.string()).filter(pa.array(n > 0)), pa.array(n[n > 0])], names=["word", "n"])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = letter_words(part.column("text"))
                place = pc.fill_null(pc.index_in(words.distinct, head.words), -1).to_numpy(zero_copy_only=False)[words.codes].astype(np.int64)
                inside = np.ones(max(0, len(place) - 1), dtype=bool)
                inside[words.starts[1:-1][(words.starts[1:-1] > 0) & (words.starts[1:-1] < len(place))] - 1] = False
                a, b = place[:-1][inside], place[1:][inside]
                pair, n = np.unique((a * len(head.words) + b)[(a >= 0) & (b >= 0)], return_counts=True)
                yield pa.record_batch([pa.array(pair), pa.array(n)], names=["pair", "n"])

    def most(counts: DataFrame, name: str) -> list:
        top = counts.groupBy(name).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), name).limit(settings.head)
        return sorted(row[0] for row in top.select(name).collect())

    words = most(texts.select("text").mapInArrow(count, "word string, n long"), "word")
    head = Head(pa.array(words, pa.large_string()), np.array([crc32(word.encode()) for word in words], dtype=np.int64))
    if settings.longest == 2 and words:
        head.pairs = np.array(most(texts.select("text").mapInArrow(count_pairs, "pair long, n long"), "pair"), dtype=np.int64)
        buckets = [crc32(f"{words[p // len(words)]} {words[p % len(words)]}".encode()) % settings.buckets for p in head.pairs.tolist()]
        head.pair_buckets = np.array(buckets, dtype=np.int64)
    return head


def bucket_totals(texts: DataFrame, head: Head, settings: Settings) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket; a task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(settings.buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                for _, buckets in feature_buckets(letter_words(part.column("text")), head, settings):
                    total += np.bincount(buckets, minlength=settings.buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(settings.buckets, dtype=np.int64)
    for row in rows:
        totals[row["bucket"]] = row["n"]
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: a thousand times the log ratio of smoothed shares, rounded down."""
    buckets = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def draw(documents: DataFrame, target: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Every document's doc_id, n_features, weight, score, and ``rank`` if it is drawn to match ``target`` (text).

    Of the N documents (doc_id, text) with at least ``least_words`` words, ``percent`` % are drawn: the highest
    scores, ties to the smaller doc_id. A null or empty text has no features and weight 0. A null doc_id draws its
    noise from an empty one and comes first among ties; equal rows are told apart and may both be drawn. Without
    documents there are no rows; with an empty target only the smoothing counts. Other columns are ignored.
    """
    settings = settings or Settings()
    require_checkpoint_root(documents.sparkSession)
    head = frequent(documents, settings)
    gain = gains(bucket_totals(documents, head, settings), bucket_totals(target, head, settings))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = letter_words(part.column("text"))
                features, weight = np.zeros(len(part), dtype=np.int64), np.zeros(len(part), dtype=np.int64)
                for at, buckets in feature_buckets(words, head, settings):
                    ends = np.searchsorted(at, words.starts)
                    features += np.diff(ends)
                    weight += np.diff(np.append(0, np.cumsum(gain[buckets]))[ends])
                columns = [part.column("doc_id"), pa.array(np.diff(words.starts)), pa.array(features), pa.array(weight)]
                yield pa.record_batch(columns, names=["doc_id", "n_words", "n_features", "weight"])

    weighed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long"
    )
    name = F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    # texts with too few words stand behind all others, so that their places don't count
    able = F.col("n_words") >= settings.least_words
    placed = number_rows(scored, [able.desc(), F.desc("score"), F.asc_nulls_first("doc_id")]).checkpoint()
    drawn = placed.where(able).count() * settings.percent // 100
    rank = F.when(able & (F.col("place") < drawn), F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
