"""Words, shingles and their hashes for whole Arrow text columns, computed with numpy instead of per-word Python."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
#: A random weight for each byte value; white space weighs nothing.
_WEIGHT = np.where(_SPACE, 0, np.random.default_rng(7).integers(1, 1 << 63, 256)).astype(np.uint64)
_POWERS = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for later batches."""
    if len(_POWERS[base]) < size:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base][:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near inputs have unrelated results."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


#: The C library's way to return freed memory, where it has one.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def return_freed_memory() -> None:
    """Give the system the memory that earlier batches and tasks have freed.

    Spark keeps Python workers for later tasks, so what they hold on to would take room from the rest of the executor.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(ctypes.c_size_t(0))


def text_parts(texts: pa.Array, most_bytes: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows of about `most_bytes`, so that memory stays bounded for long texts.

    Yields first row, end row, the UTF-8 bytes of the run, and where each text begins in them (one more than texts).
    Null counts as empty. A longer text is a run of its own.
    """
    return_freed_memory()
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


@dataclass
class Words:
    """The words (runs without ASCII white space) of several texts: byte positions, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
        data = _LOWER[data] if lower else data
        space = _SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        before, after = cut[:-1].copy(), cut[1:].copy()
        before[1:] |= space[:-1]
        after[:-1] |= space[1:]
        starts = np.flatnonzero(~space & before)
        return cls(data, starts, np.flatnonzero(~space & after) + 1, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        sums = np.add.reduceat(_WEIGHT[self.data] * _powers(_BASE, len(self.data)), self.starts)
        return mixed(sums * _powers(_INVERSE, len(self.data))[self.starts] + (self.ends - self.starts).astype(np.uint64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` neighbours, by the position of its first."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : len(total) + k]
    return mixed(total)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, its distinct word shingles as sorted 64-bit hashes. A shorter text is one shingle; without words, none."""
    hashes = words.hashes()
    runs = windows(hashes, size)
    for first, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - first >= size:
            yield np.unique(runs[first : end - size + 1])
        else:
            yield windows(hashes[first:end], end - first) + np.uint64(end - first) if end > first else np.zeros(0, np.uint64)
