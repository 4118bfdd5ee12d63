"""Word splitting and hashing over Arrow string columns.

Texts are handled as their UTF-8 bytes with numpy, one slice of half a
megabyte at a time, so a task's memory does not grow with its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_ASCII = np.arange(256)
#: Bytes of words made of letters and digits; every byte of a non-ASCII character counts.
ALNUM = (
    ((_ASCII >= 0x30) & (_ASCII <= 0x39))
    | ((_ASCII >= 0x61) & (_ASCII <= 0x7A))
    | (_ASCII >= 0x80)
)
#: Bytes of words separated by ASCII white space.
VISIBLE = ~((_ASCII == 0x20) | ((_ASCII >= 0x09) & (_ASCII <= 0x0D)))
LOWER = np.where((_ASCII >= 0x41) & (_ASCII <= 0x5A), _ASCII + 32, _ASCII).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


@dataclass
class Words:
    """Words of a batch: row r owns words first[r] to first[r + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_end(self) -> np.ndarray:
        """For each word, the index after the last word of its row."""
        return np.repeat(self.first[1:], self.counts)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about SLICE_BYTES of text (one row at least)."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each begins; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return held, at - at[0]


def split_words(texts: pa.Array, is_word: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of word bytes in each text."""
    data, at = raw_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, at))


def _power(base: np.uint64, size: int) -> np.ndarray:
    held = _powers.get(str(base))
    if held is None or len(held) < size:
        factors = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        held = _powers[str(base)] = np.cumprod(factors, dtype=np.uint64)
    return held[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts])


def hash_words(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.starts, words.ends)


def hash_runs(hashes: np.ndarray, length: int, seed: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """A hash of every run of `length` consecutive word hashes, rows not regarded."""
    count = max(0, len(hashes) - length + 1)
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out = out * np.uint64(seed) + hashes[i : i + count]
    return mix(out)


def window_anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """Winnowing: for each run of `width` grams, the position of its last smallest one."""
    count = max(0, len(grams) - width + 1)
    best, where = grams[:count].copy(), np.arange(count)
    for i in range(1, width):
        there = grams[i : i + count]
        lower = there <= best
        best = np.where(lower, there, best)
        where[lower] = np.flatnonzero(lower) + i
    return where


def signed(values: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed long."""
    return values.view(np.int64)


def gather_runs(flat: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs `which` of a ragged array end to end, and where each begins."""
    sizes = np.diff(offsets)[which]
    at = np.zeros(len(which) + 1, np.int64)
    np.cumsum(sizes, out=at[1:])
    return flat[np.arange(at[-1]) + np.repeat(offsets[which] - at[:-1], sizes)], at
