"""Documents linked by the Jaccard similarity of their word n-grams, found by PartEnum signatures.

The domain of the n-gram hashes is partitioned by its leading bits, each part again until a set has at
most seven n-grams in it (at a similarity of 0.8). Two sets with that similarity differ, over the whole
domain, in at most a quarter as many n-grams as they share; so one half of any part where this holds keeps
to it too, and going down there leads to a part that both sets have, with at most one difference. Of each
part all subsets of its n-grams that leave out at most one are enumerated: one of them is common to both
sets and becomes the signature that they share.

Sets are taken in bands of equal size. Sets of less than 180 n-grams are signed over the whole domain, so no
link between them can be missed. Larger bands use the same share of the domain for all their sets, which
leaves 72 to 180 n-grams each: a pair at the threshold then has at least a dozen common parts of which one
must do, which fails about once in a million pairs, and less the more alike they are. A set close to
the upper end of its band is signed for the next band, too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from strata.llm.shingle_links import group_documents
from strata.llm.words import mix
from strata.session import in_files

PARTS = 9  # that a set fills at least if it is signed over a share of the domain
RATIO = 2.5  # between the sizes of two bands


def size_band(size: int, least: int) -> int:
    """The band of a set; each begins at ``RATIO`` times the size of the one before, the first with 1."""
    return max(0, int(np.floor(np.log(size / least) / np.log(RATIO) + 1e-9)))


def parts(features: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each part begins, and how many of the sorted ``features`` it holds: ``most`` at most, its parent holds more."""
    if len(features) <= most:
        return np.zeros(min(1, len(features)), dtype=np.int64), np.array([len(features)][: len(features)], dtype=np.int64)
    apart = features[:-most] ^ features[most:]  # leading zeros: the bits that most + 1 neighbours have in common
    common = np.array([64 - int(x).bit_length() for x in apart.tolist()])
    depth = np.zeros(len(features), dtype=np.int64)
    for at in range(most + 1):
        depth[at : at + len(common)] = np.maximum(depth[at : at + len(common)], common + 1)
    prefix = features >> (np.uint64(64) - depth.astype(np.uint64))
    starts = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (depth[1:] != depth[:-1])))
    return starts, np.diff(np.append(starts, len(features)))


def signatures(features: np.ndarray, percent: int) -> np.ndarray:
    """The PartEnum signatures of a set, given as sorted 64-bit hashes."""
    shared = -(-percent // (100 - percent))  # so many common n-grams allow one difference
    most = -(-2 * percent // (100 - percent)) - 1  # and this many not yet two
    found = []
    bands = (size_band(size, PARTS * (most + 1)) for size in (len(features), len(features) * 100 // percent))
    for band in sorted(set(bands)):  # a similar set may lie in the next one
        some = features if band == 0 else features[: np.searchsorted(features, np.uint64(2**64 / RATIO**band))]
        values = mix(some + np.uint64(band))
        # a part of one more than ``most`` may match a part of ``most``
        for limit in (most, most + 1):
            starts, sizes = parts(some, limit)
            if not len(starts):
                continue
            whole = np.add.reduceat(values, starts)
            found.append(whole[sizes >= (shared if band else 1)])
            larger = np.repeat(sizes > shared, sizes)
            found.append((np.repeat(whole, sizes) - values)[larger])
    return np.unique(mix(np.concatenate(found))) if found else np.empty(0, dtype=np.uint64)


def linked_documents(documents: DataFrame, width: int = 5, percent: int = 80, stored: bool = False) -> DataFrame:
    """doc_id, n_shingles and component_id for every document (doc_id, text), over all of its text.

    Two documents are linked if their sets of ``width``-word n-grams share at least ``percent`` of their
    union; A-Z count as lower case, and a text with fewer words is one n-gram. ``component_id`` is the smallest
    doc_id reachable over links, itself included; it is null if none of the group has one. A null text or one
    without words has no n-grams and no links. Equal rows are all returned, an empty table gives no rows, other
    columns are ignored. Rows that are not ``stored``, that is read from Parquet files as they are, are
    written to the checkpoint folder first.
    """
    documents = documents if stored else in_files(documents.select("doc_id", "text"))
    grouped = group_documents(documents, width, percent, lambda features: signatures(features, percent))
    return grouped.select("doc_id", "n_shingles", "component_id")
