"""Columns of numbers packed into one value, to shuffle many small rows."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(columns: list[np.ndarray]) -> bytes:
    """Equally long columns as one compressed value. The first column is best
    sorted, as only its steps are kept; bytes of equal weight stand together."""
    first, *others = columns
    steps = np.diff(first, prepend=first.dtype.type(0))
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in (steps, *others)]
    return zstandard.compress(b"".join(planes), 1)


def unpack(data: bytes, kinds: tuple[type, ...]) -> list[np.ndarray]:
    """The columns of a packed value, given their types."""
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    sizes = [np.dtype(k).itemsize for k in kinds]
    rows = len(planes) // sum(sizes)
    parts = np.split(planes, np.cumsum(sizes)[:-1] * rows)
    columns = [np.ascontiguousarray(p.reshape(size, rows).T).view(k).ravel() for p, k, size in zip(parts, kinds, sizes)]
    return [np.cumsum(columns[0], dtype=kinds[0]), *columns[1:]]


def unpack_all(values: list[bytes], kinds: tuple[type, ...]) -> list[np.ndarray]:
    """The columns of several packed values, one behind the other."""
    return [np.concatenate(c) for c in zip(*(unpack(v, kinds) for v in values))]
