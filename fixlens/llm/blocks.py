"""Array work on many texts at once.

An Arrow column of texts is one run of UTF-8 bytes with offsets. The functions
here look at that run as NumPy arrays, so words and rolling hashes of a whole
block of texts take a few array operations and no loop over words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Odd multipliers of the polynomial hash and the word and shingle mixers.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of SplitMix64); one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def _letters(lower: bool) -> np.ndarray:
    code = np.arange(256, dtype=np.uint64)
    if lower:
        code[65:91] += np.uint64(32)
    return mix(code + np.uint64(1)) | np.uint64(1)


LETTERS, LOWERED = _letters(False), _letters(True)
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; kept and extended as blocks need it."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = 1 << max(21, int(n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size > 1 << 23:
            return have[:n]
        _powers[int(base)] = have
    return have[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """sums[j] - sums[i], times BASE_INVERSE ** i, is the hash of values[i:j]."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the slices start[i]:end[i]; equal for equal content, wherever it stands."""
    shift = powers(_BASE_INVERSE, len(sums))
    return mix((sums[end] - sums[start]) * shift[start] + (end - start).astype(np.uint64))


@dataclass
class Block:
    """Some texts of a batch: row ``first + i`` has the bytes ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``block_bytes``; a longer text is a block of its own.

    A null counts as an empty text.
    """
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    if texts.null_count:
        lengths = np.where(np.asarray(texts.is_valid()), np.diff(bounds), 0)
        if (lengths != np.diff(bounds)).any():
            texts = texts.fill_null("")
            _, offsets, data = texts.buffers()
            bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1)
        to = min(to, n)
        yield Block(at, everything[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        at = to


@dataclass
class Words:
    """Words of a block in order: their bytes, hashes, and for each text the range of its words."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    ranges: np.ndarray


def words(block: Block, separators: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """Maximal runs of bytes that aren't ``separators``; ``lower`` takes A-Z as a-z."""
    n = len(block.data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~separators[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.zeros(n + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    cut = block.bounds[(block.bounds > 0) & (block.bounds < n)]
    begins[cut] = inside[cut]
    ends[cut] = inside[cut - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = prefix_sums((LOWERED if lower else LETTERS)[block.data])
    return Words(start, end, slice_hashes(sums, start, end), np.searchsorted(start, block.bounds))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words; for fewer words, one for all of them; none without words."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(size, n)
    out = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        out = mix(out * _BASE + hashes[k:n - width + 1 + k])
    return out
