"""Importance resampling against plain counts, on small rows made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from strata.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, longest: int) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def drawn_plainly(documents: list[tuple], target: list[str | None], settings: resampling.Settings) -> Counter:
    def buckets(texts):
        return Counter(crc32(f.encode()) % settings.buckets for text in texts for f in features(text, settings.longest))

    ours, theirs = buckets(text for _, text in documents), buckets(target)
    totals = sum(ours.values()) + settings.buckets, sum(theirs.values()) + settings.buckets
    rows, able = [], []
    for doc, text in documents:
        own = features(text, settings.longest)
        places = [crc32(f.encode()) % settings.buckets for f in own]
        weight = sum(math.floor(1000 * math.log((theirs[b] + 1) * totals[0] / ((ours[b] + 1) * totals[1]))) for b in places)
        h = int(sha256(f"{settings.seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, len(own), weight, score, None])
        if len(features(text, 1)) >= settings.least_words:
            able.append(rows[-1])
    able.sort(key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[: len(able) * settings.percent // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize(("longest", "head"), [(1, 20_000), (1, 5), (2, 30), (3, 10)])
def test_draw_equals_plain_counts(spark, longest, head):
    rng = np.random.default_rng(8)
    vocabulary = [*["The", "of", "and"] * 20, *(f"w{k}" for k in range(200)), "é", "中文", "x_y", "don't", "\x00", "A1\x7fb", "\u2003"]
    documents = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 90)))) for i in range(150)]
    documents += [(None, documents[0][1]), (None, None), (200, ""), (201, documents[3][1]), (201, documents[3][1]), (202, "longword" * 20_000)]
    target = [" ".join(rng.choice(vocabulary[:90], 50)) for _ in range(20)] + [None, ""]
    settings = resampling.Settings(longest=longest, head=head, buckets=500, percent=30)
    table = spark.createDataFrame([(*row, "x", 1) for row in documents], "doc_id long, text string, n_words string, place long").repartition(3)
    found = resampling.draw(table, spark.createDataFrame([(t,) for t in target], "text string"), settings)
    assert Counter(map(tuple, found.collect())) == drawn_plainly(documents, target, settings)


def test_draw_from_nothing_and_for_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c " * 10)], "doc_id long, text string")
    assert resampling.draw(empty, some).count() == 0
    assert [row.n_features for row in resampling.draw(some, empty).collect()] == [30]
