"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A text is split by a pattern, and each match is encoded by itself: its bytes are rows of
(word, position, token); a recursive query joins neighbours with the merge table and
contracts every word's leftmost pair of minimum rank until no pair is left. Decoding joins
token rows with the vocabulary and concatenates their bytes in order.

A task handles each distinct stretch of text, and each distinct run of ids, only once per
slice of rows; words already encoded are kept up to a bound.

Words of any length are exact in bounded memory. A long one is cut where no token reaches from one side to
the other. What is still long after that is merged in overlapping windows: ids are right if each two
neighbours are what their bytes alone encode to, so where two windows hold the same token at the same place,
the second goes on from the first.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from strata.llm.words import Words, encode_parts, slices, take_ids

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: One row for each word with its tokens; every round contracts the leftmost pair of minimum rank.
MERGE_SQL = """
WITH RECURSIVE words(word, tokens) USING KEY (word) AS (
    SELECT word, tokens FROM symbols
    UNION ALL
    SELECT word, tokens[:(best & 1048575) - 1] || [(best >> 20)::INT] || tokens[(best & 1048575) + 2:]
    FROM words JOIN (
        SELECT word, min((merged::BIGINT << 20) | pos) AS best
        FROM (
            SELECT word, unnest(tokens[:-2]) AS l, unnest(tokens[2:]) AS r, unnest(range(1, len(tokens))) AS pos
            FROM words WHERE len(tokens) > 1
        )
        JOIN merges ON pair = l::BIGINT * 1048576 + r
        GROUP BY word
    ) USING (word)
)
SELECT tokens AS ids FROM words ORDER BY word
"""

DECODE_SQL = """
SELECT string_agg(piece, '' ORDER BY pos) AS text
FROM ids JOIN vocabulary USING (token)
GROUP BY run
ORDER BY run
"""


LONG_WORD = 300  # bytes
WINDOW = 256  # bytes
MERGED_AT_ONCE = 400_000  # bytes


def read_ranks(lines: str) -> dict[bytes, int]:
    """The ranks of a vocabulary given as lines of a base64 token and its rank."""
    pairs = (line.split() for line in lines.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteBpe:
    """Encodes strings to ids and ids to bytes; one DuckDB connection with bounded memory."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, keep: int = 600_000):
        # the tokenizer's \s is the Unicode property, which leaves out 0x1C-0x1F
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.keep = keep
        self.known: dict[str, bytes] = {}
        self.decoded: dict[bytes, bytes] = {}
        self.first = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.opens_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.sizes = np.zeros(len(self.opens_word), dtype=np.int64)
        # pairs of bytes that are a token, and runs of three bytes that lie in one
        self.pairs, self.triples = np.zeros(1 << 16, dtype=bool), np.zeros(1 << 24, dtype=bool)
        for token, rank in ranks.items():
            self.opens_word[rank] = token[:1] == b" "
            self.sizes[rank] = len(token)
            if len(token) == 2:
                self.pairs[int.from_bytes(token)] = True
            for i in range(len(token) - 2):
                self.triples[int.from_bytes(token[i : i + 3])] = True
        merges = [
            (ranks[token[:i]] * 1048576 + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB", "temp_directory": ""})
        pairs, merged = (pa.array(x, pa.int64()) for x in zip(*merges, strict=True))
        self._table("merges", pa.table({"pair": pairs, "merged": merged.cast(pa.int32())}))
        pieces = [token.decode("latin-1") for token in ranks]  # one character for each byte
        self._table("vocabulary", pa.table({"token": pa.array(ranks.values(), pa.int32()), "piece": pieces}))

    def _table(self, name: str, rows: pa.Table) -> None:
        self.db.register("given", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        tokens = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(tokens))
        self.db.register("symbols", pa.table({"word": np.arange(len(words), dtype=np.int32), "tokens": lists}))
        found = self.db.sql(MERGE_SQL).to_arrow_table().column("ids").combine_chunks()
        ids = found.flatten().to_numpy().astype("<u4").tobytes()
        ends = (np.cumsum(pc.list_value_length(found).to_numpy()) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def merge_all(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each distinct word, merged in runs of bounded size."""
        found, run, size = {}, [], 0
        for word in dict.fromkeys(words):
            if run and size + len(word) > MERGED_AT_ONCE:
                found.update(zip(run, self.merge(run), strict=True))
                run, size = [], 0
            run.append(word)
            size += len(word)
        return found | dict(zip(run, self.merge(run), strict=True)) if run else found

    def merge_long(self, word: bytes) -> bytes:
        """The ids of a word of any length."""
        data = np.frombuffer(word, dtype=np.uint8).astype(np.int64)
        pairs = data[:-1] << 8 | data[1:]
        inside = self.triples[pairs[:-1] << 8 | data[2:]]
        held = self.pairs[pairs]  # together by a token that reaches over the place between two bytes
        held[:-1] |= inside
        held[1:] |= inside
        cuts = [0, *(np.flatnonzero(~held) + 1).tolist(), len(word)]
        parts = [word[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        ids = self.merge_all([part for part in parts if len(part) <= LONG_WORD])
        for part in {part for part in parts if len(part) > LONG_WORD}:
            ids[part] = self.merge_windows(part)
        return b"".join(map(ids.__getitem__, parts))

    def merge_windows(self, part: bytes, size: int = WINDOW) -> bytes:
        """The ids of ``part`` from windows that overlap by half; larger ones if two have no token in common."""
        step = size // 2
        windows = [part[at : at + size] for at in range(0, max(1, len(part) - step), step)]
        merged = self.merge_all(windows)
        runs = {window: np.frombuffer(ids, dtype="<u4") for window, ids in merged.items()}
        places = {window: np.cumsum(self.sizes[ids]) - self.sizes[ids] for window, ids in runs.items()}
        taken, begin = [], 0
        for ours, theirs in zip(windows, windows[1:], strict=False):
            marks = (places[ours] - step) * (1 << 32) + runs[ours], places[theirs] * (1 << 32) + runs[theirs]
            _, ends, begins = np.intersect1d(*marks, assume_unique=True, return_indices=True)
            if not len(ends):
                return self.merge_windows(part, 2 * size)
            taken.append(runs[ours][begin : ends[0]])
            begin = begins[0]
        return np.concatenate([*taken, runs[windows[-1]][begin:]]).tobytes()

    def encode(self, strings: list[str]) -> list[bytes]:
        """The ids of each string. Strings and words seen before are looked up; new words are merged."""
        found = list(map(self.known.get, strings))
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(self.known) + len(new) > self.keep:
            self.known = {}
        matches = [self.pattern.findall(strings[i]) for i in new]
        words = list({word for match in matches for word in match if word not in self.known})
        encoded = [word.encode() for word in words]
        short = self.merge_all([word for word in encoded if len(word) <= LONG_WORD])
        for word, data in zip(words, encoded, strict=True):
            self.known[word] = short[data] if len(data) <= LONG_WORD else self.merge_long(data)
        for i, match in zip(new, matches, strict=True):
            found[i] = b"".join(map(self.known.__getitem__, match))
            self.known[strings[i]] = found[i]
        return found

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """The bytes of each run of ids ``ids[starts[i]:starts[i + 1]]``.

        Runs are cut before tokens that begin with a space, and each distinct part is decoded once.
        """
        cut = np.append(self.opens_word[ids], True)
        cut[starts] = True
        cuts = np.flatnonzero(cut)
        flat = np.ascontiguousarray(ids, dtype="<u4")
        buffers = [None, pa.py_buffer(cuts * 4), pa.py_buffer(flat)]
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        texts = list(map(self.decoded.get, distinct))
        new = [i for i, text in enumerate(texts) if text is None]
        if len(self.decoded) + len(new) > self.keep:
            self.decoded = {}
        for i, text in zip(new, self._decode_runs([distinct[i] for i in new]), strict=True):
            texts[i] = self.decoded[distinct[i]] = text
        codes = parts.indices.to_numpy().tolist()
        first = np.searchsorted(cuts, starts).tolist()
        return [b"".join(map(texts.__getitem__, codes[a:b])) for a, b in zip(first, first[1:], strict=False)]

    def _decode_runs(self, runs: list[bytes]) -> list[bytes]:
        sizes = np.fromiter(map(len, runs), dtype=np.int64, count=len(runs)) // 4
        token = np.frombuffer(b"".join(runs), dtype="<u4").astype(np.int32)
        rows = {"run": np.repeat(np.arange(len(runs)), sizes), "pos": np.arange(len(token)), "token": token}
        self.db.register("ids", pa.table(rows))
        return [t.encode("latin-1") for t in self.db.sql(DECODE_SQL).to_arrow_table().column("text").to_pylist()]


_loaded: dict[str, ByteBpe] = {}


def byte_bpe(rank_lines: str, pattern: str = PATTERN) -> ByteBpe:
    """One encoder for each vocabulary and worker process, kept between tasks."""
    key = hashlib.sha256(f"{pattern}\n{rank_lines}".encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = ByteBpe(read_ranks(rank_lines), pattern)
    return _loaded[key]


def split_stretches(texts: pa.Array) -> Words:
    """The texts in stretches that begin at single spaces, which no match of the pattern crosses.

    A text where white space follows a space, or that ends in one, stays whole: there a match
    may span several spaces. So does one that holds the separator used here.
    """
    whole = pc.match_substring_regex(texts, r" (\pZ|[\x00\x09-\x0D\x{85}]|$)|\x00")
    marked = pc.if_else(whole, texts, pc.replace_substring(texts, " ", "\0 "))
    plain = encode_parts(pc.split_pattern(marked, "\0"))
    if not pc.any(whole).as_py():
        return plain
    return encode_parts(
        pa.array(
            [[t] if w else t.split("\0") for t, w in zip(marked.to_pylist(), whole.to_pylist(), strict=True)],
            pa.large_list(pa.large_string()),
        )
    )


def per_text(
    documents: DataFrame,
    rank_lines: str,
    columns: dict[str, tuple[str, Callable[[bytes, bytes], object]]],
    pattern: str = PATTERN,
) -> DataFrame:
    """doc_id with ``columns`` of each whole text: name -> (Spark type, function of its ids and decoded bytes).

    Ids come as little-endian unsigned 32-bit integers. A null text is empty: no ids, no bytes. A text
    counts whole, whatever the length of it or of its words; an empty table gives no rows.
    Other columns of ``documents`` are ignored; equal rows are all returned.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_lines, pattern)
        for batch in batches:
            for part in slices(batch):
                words = split_stretches(part.column("text"))
                ids, ends = take_ids(bpe.encode(words.distinct.to_pylist()), words.codes)
                starts = ends[words.starts]
                decoded = bpe.decode(ids, starts)
                raw = [ids[a:b].tobytes() for a, b in zip(starts, starts[1:], strict=False)]
                made = [pa.array(map(f, raw, decoded)) for _, f in columns.values()]
                yield pa.record_batch([part.column("doc_id"), *made], names=["doc_id", *columns])

    schema = ", ".join(["doc_id long", *(f"`{name}` {kind}" for name, (kind, _) in columns.items())])
    return documents.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(code, schema)


def round_trip(documents: DataFrame, rank_lines: str, pattern: str = PATTERN) -> DataFrame:
    """Every text encoded and decoded: doc_id, n_tokens, ids_sha256, decoded_sha256 (lowercase hex)."""
    return per_text(
        documents,
        rank_lines,
        {
            "n_tokens": ("long", lambda ids, text: len(ids) // 4),
            "ids_sha256": ("string", lambda ids, text: hashlib.sha256(ids).hexdigest()),
            "decoded_sha256": ("string", lambda ids, text: hashlib.sha256(text).hexdigest()),
        },
        pattern,
    )
