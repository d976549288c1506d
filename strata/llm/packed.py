"""Numbers that travel between tasks as packed arrays, one row for each range of their hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_HALF = np.uint64(32)


def bucket_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Which of n equal ranges of hashes each one is in."""
    return (hashes >> _HALF) * np.uint64(n) >> _HALF


def pack(bucket: np.ndarray, *arrays: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket with its part of the arrays, as bytes in the columns c0, c1 and so on."""
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(bucket))
    columns = [pa.array([x[order[a:b]].tobytes() for a, b in zip(starts, ends)], pa.binary()) for x in arrays]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *columns],
                                      names=["bucket", *(f"c{i}" for i in range(len(arrays)))])


def unpack(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def squeeze(values: np.ndarray) -> bytes:
    """64-bit numbers as compressed bytes, which are few where most numbers are small."""
    planes = np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def expand(squeezed: bytes) -> np.ndarray:
    n = int.from_bytes(squeezed[:8], "little")
    planes = np.frombuffer(pa.decompress(squeezed[8:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()
