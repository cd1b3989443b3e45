"""Arrays of 64-bit numbers as bytes that compress well."""

from __future__ import annotations

import numpy as np


def planes(values: np.ndarray) -> bytes:
    """The numbers byte by byte, lowest byte of all first, so the zeros of high bytes stand together."""
    return values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def packed(ascending: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them."""
    return planes(np.diff(ascending, prepend=np.uint64(0)))


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data), dtype=np.uint64)
