"""Serialize NumPy arrays into a compact binary payload, for shuffles that would be too large with a row per element."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

PAYLOAD_SCHEMA = "shard int, payload binary"


def pack(*arrays: np.ndarray) -> bytes:
    """Compress each array one byte plane at a time, omitting the all-zero high planes of small integers."""
    widths = [_used_byte_width(array) for array in arrays]
    header = " ".join(
        f"{array.dtype.str}:{len(array)}:{width}"
        for array, width in zip(arrays, widths)
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [stream.compress(header.encode() + b"\n")]
    for array, width in zip(arrays, widths):
        for plane in _byte_planes(np.ascontiguousarray(array))[:width]:
            parts += [
                stream.compress(plane.copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def unpack(payload: bytes) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    offset, arrays = data.index(b"\n") + 1, []
    for dtype, length, width in (
        field.split(":") for field in data[:offset].decode().split()
    ):
        arrays.append(np.zeros(int(length), dtype))
        for plane in _byte_planes(arrays[-1])[: int(width)]:
            plane[:] = np.frombuffer(data, np.uint8, len(plane), offset)
            offset += len(plane)
    return arrays


def _byte_planes(array: np.ndarray) -> np.ndarray:
    return array.view(np.uint8).reshape(-1, array.itemsize).T


def _used_byte_width(array: np.ndarray) -> int:
    """Return the number of low-order bytes needed to represent every element."""
    return -(-int(array.view(f"<u{array.itemsize}").max(initial=0)).bit_length() // 8)


def unpack_payloads(table: pa.Table) -> Iterator[list[np.ndarray]]:
    """Deserialize each row's ``payload`` into a list of arrays."""
    return (unpack(payload.as_py()) for payload in table["payload"])


def build_payload_table(rows: Iterable[tuple[int, bytes]]) -> pa.Table:
    shards, payloads = list(zip(*rows)) or ((), ())
    return pa.table(
        {
            "shard": pa.array(shards, pa.int32()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard with the indices where it occurs, both in ascending order."""
    order = shards.astype(np.min_scalar_type(shards.max(initial=0))).argsort(
        kind="stable"
    )
    for indices in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
        if len(indices):
            yield int(shards[indices[0]]), indices
