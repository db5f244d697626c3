"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

Python tasks that look at every word of a corpus read the Arrow buffers directly: no string object
is made for a word. A word is identified by a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; bounds the temporary arrays to a few dozen times as much.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_codes(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """A code per byte value, 0 for bytes that separate words. ``fold_case`` equates A-Z and a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


WHITE_SPACE = b" \t\n\x0b\x0c\r"
SPACE_SEPARATED = byte_codes(WHITE_SPACE)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, _BASE)])
        _inverses = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, inverse)])
    return _powers, _inverses


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold at most ``max_bytes``, or are a single text."""
    if not len(batch):
        return
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    ends, begin = np.cumsum(sizes, dtype=np.int64), 0
    while begin < len(batch):
        before = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(begin, stop - begin)
        begin = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one entry more than texts)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts, in order."""

    data: np.ndarray  #: bytes of all texts
    offsets: np.ndarray  #: where each text begins in ``data``, and its end
    start: np.ndarray  #: where each word begins in ``data``
    code: np.ndarray  #: 64-bit hash of each word
    first: np.ndarray  #: number of the first word of each text, and the number of all words

    @property
    def row(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(texts: pa.Array, codes: np.ndarray = SPACE_SEPARATED) -> Words:
    """Split every text at the bytes whose code is 0 and hash the words. Null texts have none."""
    data, offsets = text_bytes(texts)
    terms = codes[data]
    inside = terms != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    begins[at] = inside[at]
    start = np.flatnonzero(begins)
    powers, inverses = _power_tables(len(data) + 1)
    terms *= powers[: len(data)]
    code = mix(np.add.reduceat(terms, start) * inverses[start]) if len(start) else np.zeros(0, np.uint64)
    return Words(data, offsets, start, code, np.searchsorted(start, offsets))


def beginnings(words: Words, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``size`` bytes of all longer words, and which text each is in."""
    data, start = words.data, words.start
    end = np.minimum(np.r_[start[1:], len(data)], words.offsets[1:][words.row])
    longer = start + size < end
    start, row = start[longer], words.row[longer]
    whole = codes[data[start + size]] != 0
    code = np.full(len(start), size, np.uint64)
    for i in range(size):
        byte = codes[data[start + i]]
        whole &= byte != 0
        code = code * _BASE + byte
    return mix(code[whole]), row[whole]


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, by first word, and which runs lie within one text."""
    n = len(words.code) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    out, factor = np.zeros(n, np.uint64), 1
    # Doubling: a run of 2k words is a run of k words followed by another.
    run, length, done = words.code, 1, 0
    while True:
        if size & length:
            out = out * np.uint64(pow(int(_BASE), length, 1 << 64)) + run[done : done + n]
            done += length
        if length * 2 > size:
            break
        factor = np.uint64(pow(int(_BASE), length, 1 << 64))
        run = run[:-length] * factor + run[length:]
        length *= 2
    row = words.row
    return mix(out), row[:n] == row[size - 1 :]
