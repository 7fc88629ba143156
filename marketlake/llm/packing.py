"""Pack token ids into blocks of 128: patched frame of reference.

Each block subtracts its minimum and stores the differences with as many bits as nine in ten of them need.
The others are exceptions, listed with their place. An index gives the byte at which each block starts, so a
reader can go straight to any id.

Block: minimum (4 bytes), bits per id (1), number of exceptions (1), packed differences (16 bytes for each
bit), exceptions' places (1 byte each) and differences (4 bytes each). All numbers are little-endian.
"""

from __future__ import annotations

import numpy as np

SIZE = 128
HEADER = 6
RANK = SIZE * 9 // 10  # the difference of this rank sets the width


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.int64)


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Bytes of all blocks, and where each starts. The last block repeats its last id up to its end."""
    if not len(ids):
        return b"", np.zeros(0, np.uint32)
    ids = np.pad(ids.astype(np.uint32), (0, -len(ids) % SIZE), mode="edge").reshape(-1, SIZE)
    low = ids.min(1)
    diff = ids - low[:, None]
    width = _bits(np.partition(diff, RANK, axis=1)[:, RANK])
    over = diff >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    many = over.sum(1)
    length = HEADER + width * (SIZE // 8) + many * 5
    start = np.r_[0, np.cumsum(length)[:-1]]
    out = np.zeros(int(length.sum()), np.uint8)
    out[start[:, None] + np.arange(4)] = low.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[start + 4], out[start + 5] = width, many
    kept = np.where(over, 0, diff)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        bits = (kept[rows][:, :, None] >> np.arange(w, dtype=np.uint32)).astype(np.uint8) & 1
        packed = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
        out[(start[rows] + HEADER)[:, None] + np.arange(packed.shape[1])] = packed
    row, place = np.nonzero(over)
    nth = np.arange(len(row)) - np.r_[0, np.cumsum(many)[:-1]][row]
    lists = start + HEADER + width * (SIZE // 8)
    out[lists[row] + nth] = place
    values = diff[row, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    out[(lists[row] + many[row] + 4 * nth)[:, None] + np.arange(4)] = values
    return out.tobytes(), start.astype(np.uint32)


def unpack(data: bytes, start: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks that start at ``start``."""
    if not len(start):
        return np.zeros(0, np.uint32)
    raw, start = np.frombuffer(data, np.uint8), start.astype(np.int64)
    low = raw[start[:, None] + np.arange(4)].copy().view("<u4").ravel()
    width, many = raw[start + 4].astype(np.int64), raw[start + 5].astype(np.int64)
    out = np.zeros((len(start), SIZE), np.uint32)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        packed = raw[(start[rows] + HEADER)[:, None] + np.arange(w * (SIZE // 8))]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), SIZE, w)
        total = np.zeros((len(rows), SIZE), np.uint32)
        for k in range(w):
            total |= bits[:, :, k].astype(np.uint32) << np.uint32(k)
        out[rows] = total
    row = np.repeat(np.arange(len(start)), many)
    nth = np.arange(len(row)) - np.r_[0, np.cumsum(many)[:-1]][row]
    lists = start + HEADER + width * (SIZE // 8)
    values = raw[(lists[row] + many[row] + 4 * nth)[:, None] + np.arange(4)].copy().view("<u4").ravel()
    out[row, raw[lists[row] + nth]] = values
    return (out + low[:, None]).ravel()[:count]
