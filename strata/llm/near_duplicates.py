"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

A document's set is its distinct word shingles. Its signature holds 16 bits of each of 40
minimum hashes, in 8 chunks of 5. Two signatures that differ in at most 15 places differ in
at most one place of some chunk (pigeonhole), so each chunk is indexed five times, leaving
out one place each time: such a pair always shares a key. At a similarity of 0.8 that
misses about one pair in 40,000, at 0.85 one in two million. Links are confirmed on the full
sets (see ``shingle_links``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shingle_links import group_documents, with_places
from strata.llm.words import mix
from strata.session import in_files

CHUNKS, CHUNK_PLACES = 8, 5
_SEEDS = np.random.default_rng(3).integers(0, 1 << 64, CHUNKS * CHUNK_PLACES, dtype=np.uint64)
_FACTORS = np.random.default_rng(4).integers(0, 1 << 63, CHUNKS * CHUNK_PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def index_keys(shingles: np.ndarray) -> np.ndarray:
    """The 40 index keys of a non-empty set: a chunk's places but one, with the chunk's number."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        block = shingles[at : at + 4096, None]
        least = np.minimum(least, ((block ^ _SEEDS) * _FACTORS).min(axis=0))
    places = (mix(least) & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK_PLACES)
    keys = []
    for left_out in range(CHUNK_PLACES):
        rest = np.delete(places, left_out, axis=1)
        packed = rest @ (np.uint64(1) << np.arange(0, 64, 16, dtype=np.uint64))
        keys.append(mix(packed) + np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_PLACES) + np.uint64(left_out))
    return np.concatenate(keys)


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, stored: bool = False) -> DataFrame:
    """The near-duplicate group of every document (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets of ``width``-word shingles share at least ``percent`` of
    their union; A-Z count as lower case. ``component_id`` is the smallest doc_id reachable over
    links, null if none of the group has one. One row of each group is ``kept``: one with that
    doc_id. A null text or one without words has no shingles and stays alone. An empty table gives
    no rows; other columns are ignored. Rows that are not ``stored``, that is read from Parquet files
    as they are, are written to the checkpoint folder first.
    """
    documents = documents if stored else in_files(documents.select("doc_id", "text"))
    return group_documents(documents, width, percent, index_keys).drop("place")


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80, stored: bool = False) -> DataFrame:
    """The rows of ``documents``, unchanged, that ``near_duplicates`` keeps."""
    documents = documents if stored else in_files(documents)
    kept = group_documents(documents, width, percent, index_keys).where("kept").select("place")
    rows = with_places(documents, F.struct("*").alias("document"))
    return rows.join(kept, "place", "left_semi").select("document.*")
