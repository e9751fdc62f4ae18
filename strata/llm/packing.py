"""Packing of tokenized documents into training sequences by vector best fit.

Every document becomes token ids closed by an end token. Documents longer than a
sequence are cut into full pieces and a rest; no other document is cut. Pieces are
items with three demands: tokens, one document, and attention cost (the square of the
length, as attention is masked to a piece). A sequence has a capacity for each. Items
are placed from the longest down, each into the open sequence that it fits best under
every constraint.

Only lengths and places travel: texts are tokenized where they are read, and pieces are
packed in shards of bounded size, whose number grows with the corpus. The items of
sequences that a shard could not fill are packed again together with those of others.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.words import encode_parts, hash_strings, slices
from strata.session import require_checkpoint_root

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long, kept boolean"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most, and how the choice among sequences weighs it.

    ``rule`` picks by ``residual`` (the smallest weighted norm of what would be left) or by
    ``dot`` (the largest weighted product of an item's demands and the room).
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "residual"


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class ChunkIds:
    """Token ids, as bytes, of strings without white space; remembers those of up to about ``limit`` strings.

    A corpus has millions of distinct strings, and a Python object for each would take several times the
    memory of its ids. So all ids lie end to end and are found by a 64-bit hash of the string. Strings of more
    than ``longest`` bytes hardly come back and are not remembered. New strings are encoded many at a time,
    joined by spaces: a call of the tokenizer costs more than a short string.
    """

    def __init__(self, tokenizer_json: str, limit: int = 2_000_000, longest: int = 256):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.limit, self.longest = limit, longest
        self.forget()

    def forget(self) -> None:
        self.hashes = np.empty(0, dtype=np.uint64)  # sorted
        self.begins = np.empty(0, dtype=np.int64)
        self.sizes = np.empty(0, dtype=np.int32)
        self.ids = bytearray()

    def __call__(self, chunks: pa.Array | list[str]) -> list[bytes | bytearray]:
        """The ids of each of the ``chunks``."""
        chunks = chunks if isinstance(chunks, pa.Array) else pa.array(chunks, pa.string())
        hashes = hash_strings(chunks)
        places = np.searchsorted(self.hashes, hashes)
        short = pc.binary_length(chunks).to_numpy(zero_copy_only=False) <= self.longest
        known = short & (np.append(self.hashes, np.uint64(0))[places] == hashes) & (places < len(self.hashes))
        found: list[bytes | bytearray] = [b""] * len(chunks)
        old = places[known]
        for i, begin, size in zip(np.flatnonzero(known).tolist(), self.begins[old].tolist(), self.sizes[old].tolist(), strict=True):
            found[i] = self.ids[begin : begin + size]
        new = np.flatnonzero(~known)
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            for i, ids in zip(part.tolist(), self.encode(chunks.take(pa.array(part)).to_pylist()), strict=True):
                found[i] = ids
        self.remember(hashes, places, np.flatnonzero(~known & short), found)
        return found

    def remember(self, hashes: np.ndarray, places: np.ndarray, new: np.ndarray, found: list[bytes | bytearray]) -> None:
        """Keeps the ids of the ``new`` strings, at their ``places`` among the hashes; beyond the limit all begins anew."""
        if len(self.hashes) + len(new) > self.limit:
            self.forget()
            places = np.zeros_like(places)
        new = new[np.argsort(hashes[new])]
        ids = [found[i] for i in new.tolist()]
        sizes = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids))
        begins = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
        self.ids += b"".join(ids)
        self.hashes = np.insert(self.hashes, places[new], hashes[new])
        self.begins = np.insert(self.begins, places[new], begins)
        self.sizes = np.insert(self.sizes, places[new], sizes)

    def encode(self, chunks: list[str], together: int = 100) -> Iterator[bytes]:
        """The ids of each string, told apart by where a token begins in the joined text."""
        groups = [chunks[at : at + together] for at in range(0, len(chunks), together)]
        encoded = self.tokenizer.encode_batch([" ".join(group) for group in groups], add_special_tokens=False)
        for group, tokens in zip(groups, encoded, strict=True):
            begins = np.array(tokens.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]
            ends = np.cumsum([len(chunk) + 1 for chunk in group])
            cuts = (4 * np.searchsorted(begins, ends)).tolist()
            ids = np.array(tokens.ids, dtype="<u4").tobytes()
            yield from (ids[a:b] for a, b in zip([0, *cuts], cuts, strict=False))


_loaded: dict[str, ChunkIds] = {}


def chunk_ids(tokenizer_json: str) -> ChunkIds:
    """One encoder for each vocabulary and worker process, kept between tasks."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = ChunkIds(tokenizer_json)
    return _loaded[key]


def tokenized_pieces(documents: DataFrame, tokenizer_json: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """``documents`` (doc_id, text) as pieces of at most ``size`` tokens.

    A document's ids are those of the tokenizer, then ``end_id``; a null text is empty. The
    tokenizer must treat strings between white space apart, so each distinct string is
    encoded once and then looked up. ``ids_crc32`` covers a piece's ids as little-endian
    unsigned 32-bit integers.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = chunk_ids(tokenizer_json)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for part in slices(batch, limit=2 << 20):
                text = part.column("text")
                text = pc.if_else(pc.string_is_ascii(text), pc.ascii_lower(text), text) if encode_lower else text
                words = encode_parts(pc.ascii_split_whitespace(text))
                ids = encode(words.distinct)
                rows = []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), words.starts[:-1], words.starts[1:], strict=True):
                    raw = b"".join([ids[code] for code in words.codes[a:b].tolist()]) + end
                    rows += [
                        (doc, k, k * size, min(size, len(raw) // 4 - k * size), crc32(raw[4 * k * size : 4 * (k + 1) * size]))
                        for k in range(-(-len(raw) // (4 * size)))
                    ]
                columns = list(zip(*rows, strict=True))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    encode_lower = ignores_ascii_case(tokenizer_json)
    return documents.select("doc_id", "text").mapInArrow(pieces, PIECES)


def ignores_ascii_case(tokenizer_json: str) -> bool:
    """Whether the vocabulary gives a letter the same ids in either case."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    letters = "abcdefghijklmnopqrstuvwxyz"
    return tokenizer.encode(letters.upper()).ids == tokenizer.encode(letters).ids


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every item, items taken from the longest down."""
    whole = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=float)
    needs = np.column_stack((lengths, np.ones(len(lengths)), lengths.astype(float) ** 2)) / whole
    if (needs > 1).any():
        raise ValueError("an item is larger than an empty sequence")
    weights = np.array(capacity.weights)
    order = np.argsort(-lengths, kind="stable")
    alone = int((lengths == capacity.tokens).sum())  # these fill a sequence each
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    sequence[order[:alone]] = np.arange(alone)
    room, used, count = np.ones((len(lengths) - alone, 3)), np.zeros(len(lengths) - alone, dtype=np.int64), 0
    for item in order[alone:]:
        need = needs[item]
        fits = np.flatnonzero((room[:count] >= need - 1e-12).all(axis=1))
        if len(fits):
            if capacity.rule == "residual":
                score = (((room[fits] - need) * weights) ** 2).sum(axis=1)
            else:
                score = -(room[fits] * need) @ weights
            chosen = fits[np.argmin(score)]
        else:
            chosen, count = count, count + 1
        sequence[item], offset[item] = alone + chosen, used[chosen]
        used[chosen] += lengths[item]
        room[chosen] -= need
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity, shard_items: int = 10_000, full: float = 0.995) -> DataFrame:
    """``pieces`` with sequence_id and offset: their place, gapless from 0 in each sequence.

    Sequences filled to at least ``full`` are final; the items of others go into the next
    round, with fewer shards, until one shard holds them all or a round fills less than half
    of what it got, as then no neighbour would help.
    """
    require_checkpoint_root(pieces.sparkSession)
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    done, first_shard = None, 0
    left, items = pieces, pieces.count()
    while True:
        shards = max(1, -(-items // shard_items))
        placed = place(left.select(columns), shards, first_shard, capacity, full).checkpoint()
        first_shard += shards
        rest = placed.where(~F.col("kept"))
        before, items = items, rest.count() if shards > 1 else 0
        final = placed if items == 0 or items > before / 2 else placed.where("kept")
        done = final if done is None else done.unionByName(final)
        if final is placed:
            return done.drop("kept")
        left = rest


def place(pieces: DataFrame, shards: int, first_shard: int, capacity: Capacity, full: float) -> DataFrame:
    """One round: every shard packed by itself; ``kept`` tells whether the sequence is filled."""

    def fill(shard: pa.Table) -> pa.Table:
        lengths = shard.column("length").to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        kept = np.bincount(sequence, weights=lengths)[sequence] >= full * capacity.tokens
        number = (first_shard + shard.column("shard")[0].as_py()) * (1 << 24) + sequence
        shard = shard.drop_columns(["shard"])
        for name, values in (("sequence_id", number), ("offset", offset), ("kept", kept)):
            shard = shard.append_column(name, pa.array(values))
        return shard

    # by row, as ids may be null or repeated
    shard = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(first_shard)), F.lit(shards))
    return pieces.withColumn("shard", shard).groupBy("shard").applyInArrow(fill, PLACED)


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: Capacity | None = None) -> DataFrame:
    """Where every token of ``documents`` (doc_id, text) lies in the packed sequences.

    One row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    An empty or null text is one piece that holds the end token alone; an empty table gives
    no rows; equal rows are packed as often as they occur; other columns are ignored.
    """
    capacity = capacity or Capacity()
    require_checkpoint_root(documents.sparkSession)
    pieces = tokenized_pieces(documents, tokenizer_json, capacity.tokens).checkpoint()
    return pack(pieces, capacity)
