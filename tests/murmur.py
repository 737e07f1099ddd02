"""Pure-Python Murmur3 x86 32-bit hash as Spark's ``hash`` applies it (seed 42).

Used only to check routing keys independently of Spark.
"""

from __future__ import annotations

import struct

C1, C2 = 0xCC9E2D51, 0x1B873593
MASK = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix_k1(k1):
    k1 = (k1 * C1) & MASK
    k1 = _rotl(k1, 15)
    return (k1 * C2) & MASK


def _mix_h1(h1, k1):
    h1 ^= k1
    h1 = _rotl(h1, 13)
    return (h1 * 5 + 0xE6546B64) & MASK


def _fmix(h1, length):
    h1 ^= length
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & MASK
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & MASK
    h1 ^= h1 >> 16
    return h1


def hash_long(value: int, seed: int) -> int:
    v = value & 0xFFFFFFFFFFFFFFFF
    h1 = _mix_h1(seed & MASK, _mix_k1(v & MASK))
    h1 = _mix_h1(h1, _mix_k1(v >> 32))
    return _fmix(h1, 8)


def hash_bytes(data: bytes, seed: int) -> int:
    h1 = seed & MASK
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h1 = _mix_h1(h1, _mix_k1(struct.unpack_from("<I", data, i)[0]))
    for b in data[aligned:]:
        signed = b - 256 if b > 127 else b
        h1 = _mix_h1(h1, _mix_k1(signed & MASK))
    return _fmix(h1, len(data))


def to_signed(h: int) -> int:
    return h - (1 << 32) if h & 0x80000000 else h


def window_key(start_us: int, end_us: int, locale: str | None, seed: int = 42) -> int:
    h = hash_long(start_us, seed)
    h = hash_long(end_us, h)
    if locale is not None:
        h = hash_bytes(locale.encode("utf-8"), h)
    return to_signed(h)
