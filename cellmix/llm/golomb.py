"""Sorted 64-bit fingerprints in few bits: gaps between them in Golomb-Rice code."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Code distinct, rising unsigned 64-bit numbers. A gap's low bits are stored as they are, the rest in unary."""
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=values[:1])
    width = max(0, int(gaps.max() if len(gaps) < 3 else int(values[-1] - values[0]) // (len(values) - 1)).bit_length() - 1)
    highs = (gaps >> np.uint64(width)).astype(np.int64)
    ends = np.cumsum(highs + 1)
    unary = np.zeros(int(ends[-1]), np.uint8)
    unary[ends - 1] = 1
    lows = (gaps[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
    head = np.array([len(values), width, values[0]], "<u8").tobytes()
    return head + np.packbits(lows.ravel()).tobytes() + np.packbits(unary).tobytes()


def decode(coded: bytes) -> np.ndarray:
    """The numbers again."""
    if not coded:
        return np.zeros(0, np.uint64)
    count, width, first = (int(x) for x in np.frombuffer(coded, "<u8", 3))
    body = np.frombuffer(coded, np.uint8, offset=24)
    split = (count * width + 7) // 8
    lows = np.unpackbits(body[:split], count=count * width).reshape(count, width).astype(np.uint64)
    ends = np.flatnonzero(np.unpackbits(body[split:]))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width) | (lows << np.arange(width, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64) + np.uint64(first)
