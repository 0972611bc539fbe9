"""Compact bytes for integer arrays that tasks send to each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CODEC = "zstd"


def pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane, as their high bytes are mostly zero."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes.tobytes(), codec=_CODEC, asbytes=True)


def unpack(data: bytes, n: int, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, codec=_CODEC, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(dtype).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compress sorted unsigned 64-bit keys by the gaps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpack(data, n, "uint64"), dtype=np.uint64)
