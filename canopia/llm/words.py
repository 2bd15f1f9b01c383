"""Words of whole Arrow batches and their 64-bit hashes, computed with numpy.

Everything works on the UTF-8 bytes: bytes beyond ASCII always belong to a
word, so no character is ever cut, and no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Word bytes after lower-casing: digits, letters and everything beyond ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True
#: Word bytes when only white space separates words.
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[9:14] = VISIBLE[32] = False

_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Words ``bounds[i]:bounds[i + 1]`` of ``starts`` and ``ends`` are text ``i``'s."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offset of each; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def split(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z and find the maximal runs of ``word_bytes``."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = word_bytes[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(data, offsets, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_FACTOR, -1, 2**64)
    steps = (np.full(n + 1, factor, dtype=np.uint64) for factor in (_FACTOR, inverse))
    return tuple(np.multiply.accumulate(x) * np.uint64(pow(int(x[0]), -1, 2**64)) for x in steps)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = 1 << 18) -> np.ndarray:
    """Hash of ``values[starts[i]:ends[i]]`` for every ``i``; both bounds must rise.

    A range hash is a difference of running polynomial sums, shifted back to
    position 0, so equal contents give equal hashes wherever they stand.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + step, "right")))
        a, b = int(starts[i]), int(ends[j - 1])
        up, down = _powers(1 << max(18, (b - a).bit_length()))
        total = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(values[a:b] * up[: b - a], out=total[1:])
        out[i:j] = (total[ends[i:j] - a] - total[starts[i:j] - a]) * down[starts[i:j] - a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    step = 1 << 18
    i = 0
    while i < len(out):  # in pieces, so that the byte values of a batch never stand in memory at once
        j = max(i + 1, int(np.searchsorted(words.ends, words.starts[i] + step, "right")))
        a, b = int(words.starts[i]), int(words.ends[j - 1])
        out[i:j] = range_hashes(_BYTE_VALUES[words.data[a:b]], words.starts[i:j] - a, words.ends[i:j] - a)
        i = j
    return out


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words of one text.

    A text with fewer words gives one shingle of all its words, and one
    without words none.
    """
    n = len(hashes)
    if not n:
        return hashes
    width = min(size, n)
    total = np.zeros(n - width + 1, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_FACTOR) + hashes[k : n - width + 1 + k]
    total = np.sort(mix(total + np.uint64(width)))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(sizes) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
