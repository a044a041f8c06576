"""Static binary-fuse filters: about nine bits a key, never a false negative, one false positive in 256.

Each key has three slots in neighbouring segments of a table of bytes; their
exclusive or equals the key's fingerprint. Building peels off the keys that are
alone in a slot, layer by layer, and fills the slots in reverse.
"""

from __future__ import annotations

import struct

import numpy as np

from partpulse.llm.texts import mix

_HEAD = struct.Struct("<QII")


def _slots(keys: np.ndarray, seed: int, segments: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key and its fingerprint."""
    hashed = mix(keys ^ np.uint64(seed))
    first = ((hashed >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    more = mix(hashed + np.uint64(seed))
    inside = np.stack([(more >> np.uint64(21 * k)) % np.uint64(size) for k in range(3)])
    return ((first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(size) + inside).astype(np.int64), (hashed & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of 64-bit keys."""
    keys = np.unique(keys.astype(np.uint64))
    size = 1 << max(2, int(np.log(max(len(keys), 2)) / np.log(3.33) + 2.25))
    room = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(len(keys), 2)))
    segments = max(1, -(-int(len(keys) * room) // size))
    for seed in range(1, 1000):
        if seed % 20 == 0:
            segments += 1 + segments // 10
        slots, marks = _slots(keys, seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1, segments, size)
        width = (segments + 2) * size
        count = np.bincount(slots.ravel(), minlength=width)
        owner = np.zeros(width, np.int64)
        np.add.at(owner, slots.ravel(), np.tile(np.arange(len(keys)), 3))
        layers, left = [], len(keys)
        alone = np.flatnonzero(count == 1)
        while len(alone):
            peeled, at = np.unique(owner[alone], return_index=True)
            layers.append((peeled, alone[at]))
            touched = slots[:, peeled].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(owner, touched, np.tile(peeled, 3))
            left -= len(peeled)
            alone = np.unique(touched[count[touched] == 1])
        if not left:
            break
    else:
        raise ValueError("no filter found for these keys")
    table = np.zeros(width, np.uint8)
    for peeled, slot in reversed(layers):
        table[slot] = 0
        table[slot] = marks[peeled] ^ np.bitwise_xor.reduce(table[slots[:, peeled]], 0)
    return _HEAD.pack(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1, segments, size) + table.tobytes()


def may_contain(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """False only for keys that the filter was not built from."""
    seed, segments, size = _HEAD.unpack_from(filter_bytes)
    table = np.frombuffer(filter_bytes, np.uint8, offset=_HEAD.size)
    slots, marks = _slots(keys.astype(np.uint64), seed, segments, size)
    return np.bitwise_xor.reduce(table[slots], 0) == marks
