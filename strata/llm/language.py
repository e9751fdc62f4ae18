"""Language identification by a small convolutional network over bytes, trained in numpy.

Filters of several widths slide over a window of bytes; the largest response of each filter in
the window feeds a softmax over the languages. With one-hot bytes a filter is a table with one
row for each byte value and place, so a convolution is a sum of looked-up rows.

The network learns from windows of a bounded sample of labelled texts. A text is judged by all
its windows: their probabilities, weighted by length, are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices

LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class Settings:
    """Size of the network and of its training: windows are ``window`` bytes long, and about
    ``sample`` texts of each language give ``per_text`` windows each."""

    window: int = 256
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 12
    sample: int = 1000
    per_text: int = 2
    epochs: int = 12
    batch: int = 128
    rate: float = 0.01
    seed: int = 8


class ByteNetwork:
    """Multi-width byte filters, max pooling over the window, softmax."""

    def __init__(self, languages: list[str], settings: Settings):
        rng = np.random.default_rng(settings.seed)
        self.languages, self.settings = languages, settings
        features = settings.filters * len(settings.widths)
        self.filters = [rng.normal(0, 0.1, (w, 256, settings.filters)).astype(np.float32) for w in settings.widths]
        self.dense = rng.normal(0, 0.1, (features, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def responses(self, windows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """What a width's filters say at every place: windows x places x filters."""
        places = windows.shape[1] - len(table) + 1
        total = np.take(table[0], windows[:, :places], axis=0)
        for at in range(1, len(table)):
            total += np.take(table[at], windows[:, at : at + places], axis=0)
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Softmax over the languages."""
        scores = features @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language for each window, some windows at a time."""
        parts = []
        for at in range(0, len(windows), 64):
            some = windows[at : at + 64]
            pooled = [self.responses(some, table).max(axis=1) for table in self.filters]
            parts.append(self.probabilities(np.concatenate(pooled, axis=1)))
        return np.concatenate(parts) if parts else np.empty((0, len(self.languages)), dtype=np.float32)

    def train(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Adam on the cross entropy; only the place of a filter's largest response learns."""
        settings, rng = self.settings, np.random.default_rng(self.settings.seed)
        weights = [*self.filters, self.dense, self.bias]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step = 0
        for _ in range(settings.epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), settings.batch):
                some = order[at : at + settings.batch]
                x, rows = windows[some], np.arange(len(some))
                found = [self.responses(x, table) for table in self.filters]
                best = [r.argmax(axis=1) for r in found]
                features = np.concatenate([r.max(axis=1) for r in found], axis=1)
                error = self.probabilities(features)
                error[rows, labels[some]] -= 1
                error /= len(some)
                back = error @ self.dense.T
                slopes = []
                for k, (table, places) in enumerate(zip(self.filters, best, strict=True)):
                    slope = np.zeros_like(table)
                    part = back[:, k * settings.filters : (k + 1) * settings.filters]
                    for offset in range(len(table)):
                        seen = x[rows[:, None], places + offset]
                        np.add.at(slope[offset], (seen, np.arange(settings.filters)[None, :]), part)
                    slopes.append(slope)
                slopes += [features.T @ error, error.sum(axis=0)]
                step += 1
                for weight, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    scale = np.sqrt(square / (1 - 0.999**step)) + 1e-8
                    weight -= (settings.rate * mean / (1 - 0.9**step) / scale).astype(np.float32)


def cut_windows(text: bytes, size: int) -> np.ndarray:
    """All bytes of a text in windows of ``size``; the last one begins earlier to be full, a short text is repeated."""
    if len(text) < size:
        text = text * (-(-size // max(1, len(text)))) if text else b" " * size
        return np.frombuffer(text[:size], dtype=np.uint8)[None]
    raw = np.frombuffer(text, dtype=np.uint8)
    full = raw[: len(raw) // size * size].reshape(-1, size)
    return full if len(raw) % size == 0 else np.concatenate((full, raw[None, -size:]))


def fit(labelled: DataFrame, settings: Settings | None = None) -> ByteNetwork:
    """A network trained on ``labelled`` (text, lang); rows without either are left out.

    Of each language about ``settings.sample`` texts are drawn by a hash of the text, and windows
    at places spread over the text; only these come to the driver. Without labelled text the
    network knows no language and finds ``und`` everywhere.
    """
    settings = settings or Settings()
    rows = labelled.where("text <> '' AND lang IS NOT NULL").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return ByteNetwork(["und"], settings)
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, settings.sample / count))).otherwise(share)
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    length = F.char_length("text")
    windows = [
        F.substr("text", (1 + F.greatest(length - settings.window, F.lit(0)) * k / settings.per_text).cast("int"), F.lit(settings.window))
        for k in range(settings.per_text)
    ]
    sample = drawn.select("lang", F.explode(F.array(*windows)).alias("text")).distinct().orderBy("lang", "text").collect()
    languages = sorted({r["lang"] for r in sample})
    network = ByteNetwork(languages, settings)
    texts = np.concatenate([cut_windows(r["text"].encode(), settings.window)[:1] for r in sample])
    network.train(texts, np.array([languages.index(r["lang"]) for r in sample]))
    return network


def judge_texts(texts: list[str], network: ByteNetwork) -> tuple[list[str], list[float]]:
    """Language and score of each whole text; ``und`` with score 0 for one without a letter."""
    windows = [cut_windows(text.encode(), network.settings.window) for text in texts]
    chances = network.predict(np.concatenate(windows))
    starts = np.cumsum([0, *map(len, windows)])
    names, scores = [], []
    for text, a, b in zip(texts, starts, starts[1:], strict=False):
        mean = chances[a:b].mean(axis=0)
        known = network.languages != ["und"] and LETTER.search(text) is not None
        names.append(network.languages[int(mean.argmax())] if known else "und")
        scores.append(min(1.0, float(mean.max())) if known else 0.0)
    return names, scores


def identify(documents: DataFrame, network: ByteNetwork, key: str = "doc_id") -> DataFrame:
    """``key``, lang_pred and score (0 to 1) for the whole text of every row.

    ``und`` with score 0 if the text is null or has no letter. Other columns take no part.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                names, scores = judge_texts(part.column("text").to_pylist(), network)
                columns = [part.column(key), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.record_batch(columns, names=[key, "lang_pred", "score"])

    kind = dict(documents.dtypes)[key]
    return documents.select(key, "text").mapInArrow(judge, f"`{key}` {kind}, lang_pred string, score double")


def keep_identified(documents: DataFrame, network: ByteNetwork, least: float = 0.3) -> DataFrame:
    """The rows of ``documents``, unchanged, whose language is known with a score of ``least``.

    A network that learned no language, for want of labelled text, cannot tell: then every row
    whose text has a letter stays.
    """
    if network.languages == ["und"]:
        return documents.where(F.col("text").rlike(r"\p{L}"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                score
                for part in slices(batch.select(["text"]), limit=1 << 20)
                for score in judge_texts(part.column("text").to_pylist(), network)[1]
            ]
            yield batch.filter(pa.array([score >= least for score in scores], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def fold(key: Column, folds: int) -> Column:
    """A number from 0 to ``folds`` - 1 for each key, by the CRC-32 of the key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def held_out_languages(documents: DataFrame, folds: int = 3, test_fold: int = 1) -> DataFrame:
    """doc_id, held_out, lang_pred, score: every document judged by a network that saw only the other folds."""
    network = fit(documents.where(fold(F.col("doc_id"), folds) != test_fold))
    return identify(documents, network).select(
        "doc_id", (fold(F.col("doc_id"), folds) == test_fold).alias("held_out"), "lang_pred", "score"
    )
