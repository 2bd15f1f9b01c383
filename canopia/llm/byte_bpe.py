"""Byte-level BPE encoding and decoding with a given rank file.

Texts are cut into pieces by the vocabulary's split pattern. Pieces that a
worker has not met before are encoded together: pieces of similar length form
one padded matrix, and in every round each row merges its leftmost pair of
least rank. Pair ranks come from a hash table held in numpy arrays. Rows
without a mergeable pair leave the matrix, and each merge shortens the others
by one column.

Null texts count as empty. A text without characters has no ids.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from canopia.llm.storage import map_batches, with_fields
from canopia.llm.words import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class PairTable:
    """Rank of the token that two tokens form together, by open addressing."""

    def __init__(self, ranks: dict[bytes, int]):
        keys, found = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    found.append(rank)
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NONE, dtype=np.int32)
        left = np.array(keys, dtype=np.int64)
        values = np.array(found, dtype=np.int32)
        slot = self._slot(left)
        while len(left):  # all keys at once: who finds its slot taken moves on by one
            free = np.flatnonzero(self.keys[slot] < 0)
            _, first = np.unique(slot[free], return_index=True)
            won = free[first]
            self.keys[slot[won]], self.ranks[slot[won]] = left[won], values[won]
            rest = np.ones(len(left), dtype=bool)
            rest[won] = False
            left, values, slot = left[rest], values[rest], (slot[rest] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, ``NONE`` where they form no token or one side is padding."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot = self._slot(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.ranks[slot], NONE)
        open_ = np.flatnonzero((there != keys) & (there >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            there = self.keys[slot[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return np.where((left < 0) | (right < 0), NONE, out)


class Cache(dict):
    """Numbers keys in order of appearance and holds the ids of each.

    ``new`` lists the keys that were asked for and have no ids yet.
    """

    def __init__(self):
        self.new: list = []
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def __missing__(self, key) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number

    def take(self) -> list:
        new, self.new = self.new, []
        return new

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all numbered keys in one array, and how many each has."""
        sizes = self.sizes[numbers]
        return gather(self.ids, (np.cumsum(self.sizes) - self.sizes)[numbers], sizes), sizes


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``flat[starts[i]:starts[i] + sizes[i]]`` for every ``i``, one after another."""
    return flat[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def _sums(values: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Sums of consecutive groups of the given sizes."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(np.array(sizes, dtype=np.int64))
    return total[ends] - total[ends - np.array(sizes, dtype=np.int64)]


class Codec:
    """Encodes texts, with caches that start anew when they hold ``cached`` words.

    The split pattern never joins characters across a single space between two
    visible ones, but for the space itself, which starts the next piece. So
    texts are first cut at such spaces, and the slower pattern runs once for
    every distinct word.
    """

    def __init__(self, rank_file: bytes, cached: int = 200_000, widest: int = 512):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.lone_space = regex.compile(r"(?<=\S) (?=\S)")
        self.table = PairTable(self.ranks)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_sizes = np.array([len(token) for token in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.cached, self.widest = cached, widest
        self.forget()

    def forget(self) -> None:
        """Drop all cached words and pieces."""
        self.words, self.known = Cache(), Cache()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offset of each text in it."""
        if len(self.words) > self.cached:
            self.forget()
        number = self.words.__getitem__
        numbers = []
        for text in texts:
            first, *rest = self.lone_space.split(text)
            numbers += [np.array([number((first,))]), np.fromiter(map(number, rest), dtype=np.int64, count=len(rest))]
        new = self.words.take()
        # a tuple marks the first word of a text, which has no space before it
        pieces = [self.pieces.findall(word[0] if type(word) is tuple else f" {word}") for word in new]
        flat = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), dtype=np.int64)
        self._learn(self.known.take())
        ids, sizes = self.known.look_up(flat)
        self.words.add(ids, _sums(sizes, [len(found) for found in pieces]))
        ids, sizes = self.words.look_up(np.concatenate([np.zeros(0, np.int64), *numbers]))
        per_text = [len(rest) + 1 for rest in numbers[1::2]]
        return ids, np.concatenate([[0], np.cumsum(_sums(sizes, per_text))])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts in one array, and the offset of each text in it."""
        sizes = self.token_sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return gather(self.token_bytes, self.token_starts[ids], sizes), ends[offsets]

    def _learn(self, new: list[str]) -> None:
        """Encode the new pieces and add their ids to the cache."""
        if not new:
            return
        raws = [piece.encode("utf-8") for piece in new]
        whole = np.fromiter((self.ranks.get(raw, -1) for raw in raws), dtype=np.int32, count=len(raws))
        sizes = np.fromiter(map(len, raws), dtype=np.int64, count=len(raws))
        rows = np.flatnonzero(whole >= 0)
        done = [(rows, np.ones(len(rows), dtype=np.int64), whole[rows])]
        for k in np.flatnonzero((whole < 0) & (sizes > self.widest)).tolist():
            ids = self._merge_long(raws[k])
            done.append((np.array([k]), np.array([len(ids)]), np.array(ids, dtype=np.int32)))
        low = 1
        while low < self.widest:  # lengths low + 1 to 2 * low share a matrix
            bucket = np.flatnonzero((whole < 0) & (sizes > low) & (sizes <= min(2 * low, self.widest)))
            step = max(1, (1 << 19) // low)
            for part in (bucket[k : k + step] for k in range(0, len(bucket), step)):
                done += self._merge_matrix(part, [raws[k] for k in part.tolist()], sizes[part])
            low *= 2
        rows, lengths, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(rows)
        starts = np.cumsum(lengths) - lengths
        self.known.add(gather(ids, starts[order], lengths[order]), lengths[order])

    def _merge_matrix(self, row: np.ndarray, raws: list[bytes], sizes: np.ndarray) -> list[tuple]:
        """Merge all rows until none has a pair left; returns (rows, their sizes, their ids) per round."""
        width = int(sizes.max())
        ids = np.full((len(raws), width), -1, dtype=np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.single[np.frombuffer(b"".join(raws), dtype=np.uint8)]
        ranks = self.table.lookup(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(raws), width - 1)
        out = []
        while len(row):
            if ids.shape[1] > 1:
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(row)), at]
            else:
                at, best = np.zeros(len(row), dtype=np.int64), np.full(len(row), NONE)
            done = best == NONE
            if done.any():
                used = ids[done] >= 0
                out.append((row[done], used.sum(axis=1), ids[done][used]))
                row, ids, ranks, at, best = (x[~done] for x in (row, ids, ranks, at, best))
                if not len(row):
                    break
            ids[np.arange(len(row)), at] = best
            columns = np.arange(ids.shape[1])
            ids = ids[columns != at[:, None] + 1].reshape(len(row), -1)
            ranks = ranks[columns[:-1] != at[:, None]].reshape(len(row), -1)
            for k in (at - 1, at):  # the pairs on either side of the new token
                ok = np.flatnonzero((k >= 0) & (k < ranks.shape[1]))
                ranks[ok, k[ok]] = self.table.lookup(ids[ok, k[ok]], ids[ok, k[ok] + 1])
        return out

    def _merge_long(self, raw: bytes) -> list[int]:
        """The same merges for one very long piece, with a heap instead of a matrix."""
        ids = self.single[np.frombuffer(raw, dtype=np.uint8)]
        first = self.table.lookup(ids[:-1], ids[1:])
        heap = [(int(first[k]), int(k), int(ids[k]), int(ids[k + 1])) for k in np.flatnonzero(first != NONE)]
        heapq.heapify(heap)
        ids = [*ids.tolist(), None]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pair: dict[tuple[int, int], int] = {}

        def push(k: int) -> None:
            left, right = ids[k], ids[after[k]]
            if right is None:
                return
            if (rank := pair.get((left, right))) is None:
                rank = pair[left, right] = int(self.table.lookup(np.array([left]), np.array([right]))[0])
            if rank != NONE:
                heapq.heappush(heap, (rank, k, left, right))

        while heap:
            rank, k, left, right = heapq.heappop(heap)
            if ids[k] != left or after[k] >= len(ids) or ids[after[k]] != right:
                continue
            gone = after[k]
            ids[k], ids[gone] = rank, -1
            after[k] = after[gone]
            before[after[k]] = k
            push(k)
            if before[k] >= 0:
                push(before[k])
        return [i for i in ids if i is not None and i >= 0]


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> Codec:
    """One codec per worker process."""
    return Codec(rank_file)


def encode_batches(codec: Codec, batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Add ``ids`` to all batches, some text at a time; the words met are forgotten at the end.

    Workers stay alive between tasks, also those that wait while others work,
    so what each of them keeps adds up.
    """
    for batch in slices(batches, column, 1 << 20):
        ids, offsets = codec.encode([text or "" for text in batch.column(column).to_pylist()])
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
        yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])
    codec.forget()


def encode(texts: DataFrame, rank_file: str | None = None, column: str = "text") -> DataFrame:
    """Add ``ids array<int>``, the token ids of the whole text; an existing ``ids`` column is replaced.

    ``rank_file`` is a path that the driver can read; the workers get its
    bytes, which do not grow with the data.
    """
    shared = texts.sparkSession.sparkContext.broadcast(Path(rank_file or default_rank_file()).read_bytes())
    texts = texts.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encode_batches(_codec(shared.value), batches, column)

    return map_batches(texts, run, with_fields(texts, "ids array<int>"))


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add ``decoded binary``, the bytes that ``ids`` stand for; null ids decode to no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(Path(rank_file or default_rank_file()).read_bytes())
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in (batch.slice(k, 1024) for k in range(0, batch.num_rows, 1024)):
                ids = part.column("ids")
                sizes = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
                raw, offsets = codec.decode(ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
                ends = pa.array(offsets, pa.int32()).buffers()[1]
                raw = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, ends, pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays([*part.columns, raw], [*part.schema.names, "decoded"])

    return map_batches(encoded, run, with_fields(encoded, "decoded binary"))
