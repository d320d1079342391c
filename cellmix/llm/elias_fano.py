"""Rising numbers in near-minimal space: low bits packed side by side, high bits as a unary bitmap with a select index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The index holds the place of every so-manieth number in the bitmap.
STEP = 64


@dataclass
class EliasFano:
    """About 2 + log2(largest / count) bits for each number, with direct access to any of them."""

    count: int
    width: int
    lows: bytes
    highs: bytes
    index: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode numbers from 0 on that never fall; repeated numbers are fine, and so are none."""
        count = len(values)
        if not count:
            return cls(0, 0, b"", b"", b"")
        values = values.astype(np.int64)
        width = max(0, int(values[-1] // count).bit_length() - 1)
        lows = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(count)
        bitmap = np.zeros(int(ones[-1]) + 1, np.uint8)
        bitmap[ones] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(count, width, pack(lows), pack(bitmap), ones[::STEP].astype("<u4").tobytes())

    def select(self, k: int) -> int:
        """The k-th number (from 0), reading only the bits near it."""
        at = int(np.frombuffer(self.index, "<u4")[k // STEP])
        left, first = k % STEP, at // 8
        bits = np.unpackbits(np.frombuffer(self.highs, np.uint8, offset=first), bitorder="little") if first + 512 >= len(self.highs) else None
        size = 512
        while bits is None or np.count_nonzero(bits[at - 8 * first :]) <= left:
            bits = np.unpackbits(np.frombuffer(self.highs, np.uint8, min(size, len(self.highs) - first), first), bitorder="little")
            size *= 4
        one = at + int(np.flatnonzero(bits[at - 8 * first :])[left])
        begin = k * self.width
        low = int.from_bytes(self.lows[begin // 8 : (begin + self.width + 7) // 8], "little") >> (begin % 8) & ((1 << self.width) - 1)
        return (one - k << self.width) | low

    def values(self) -> np.ndarray:
        """All numbers."""
        if not self.count:
            return np.zeros(0, np.int64)
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.highs, np.uint8), bitorder="little"))
        lows = np.unpackbits(np.frombuffer(self.lows, np.uint8), count=self.count * self.width, bitorder="little").reshape(self.count, self.width)
        return (ones - np.arange(self.count) << self.width) | (lows.astype(np.int64) << np.arange(self.width)).sum(1, dtype=np.int64)
