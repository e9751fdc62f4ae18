"""Words of whole texts as Arrow arrays, so that each distinct word is looked at once.

A word is a run of characters other than the ASCII white space 0x09-0x0D and 0x20.
Texts are taken in slices of bounded size: memory stays flat whatever a batch holds,
except that a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)


@dataclass
class Words:
    """The words of some texts: ``codes[starts[i]:starts[i + 1]]`` index ``distinct`` for text i."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, in order."""
        return hash_strings(self.distinct)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's UTF-8 bytes, the same on every machine.

    Every byte votes a random number times a power of its place in the string; the sums,
    taken over Arrow's buffers without a Python object per string, are then mixed.
    """
    strings = pa.array(strings.cast(pa.large_binary()))
    if not len(strings):
        return np.empty(0, dtype=np.uint64)
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[strings.offset : strings.offset + len(strings) + 1]
    sizes = np.diff(ends)
    raw = np.frombuffer(data or b"", dtype=np.uint8)[ends[0] : ends[-1]]
    place = np.arange(len(raw)) - np.repeat(ends[:-1] - ends[0], sizes)
    powers = np.cumprod(np.full(int(sizes.max()) + 1, _FACTOR, dtype=np.uint64))
    sums = np.concatenate((_BYTE_VALUES[raw] * powers[place], np.zeros(1, dtype=np.uint64)))
    sums = np.add.reduceat(sums, ends[:-1] - ends[0])
    sums[sizes == 0] = 0
    return mix(sums + sizes.astype(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """The values with every input bit spread over all 64 output bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold about ``limit`` bytes; nulls become empty."""
    at = batch.schema.get_field_index(text)
    filled = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
    batch = batch.set_column(at, text, filled)
    ends = np.cumsum(pc.binary_length(filled).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(batch):
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


def lower_ascii(texts: pa.Array) -> pa.Array:
    """The texts with A-Z, and only these, in lower case."""
    return pc.ascii_lower(texts)


def encode_parts(parts: pa.ListArray, drop_empty: bool = True) -> Words:
    """``Words`` from one list of strings for each text."""
    flat = pc.list_flatten(parts)
    sizes = pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False)
    starts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    if drop_empty and len(codes):
        full = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False)[codes] > 0
        if not full.all():
            starts = np.concatenate(([0], np.cumsum(full)))[starts]
            codes = codes[full]
    return Words(codes, starts, coded.dictionary)


def split_words(texts: pa.Array) -> Words:
    """The words of each text."""
    return encode_parts(pc.ascii_split_whitespace(texts))


def take_ids(parts: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``parts[c]`` for each code c, end to end, and where each begins."""
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
    begins = np.cumsum(sizes) - sizes
    table = np.frombuffer(b"".join(parts), dtype="<u4")
    taken = sizes[codes]
    ends = np.concatenate(([0], np.cumsum(taken)))
    index = np.arange(ends[-1]) + np.repeat(begins[codes] - ends[:-1], taken)
    return table[index], ends
