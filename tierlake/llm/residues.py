"""Exact integer matrix products from float32 ones, by residues modulo small primes.

A product modulo a small prime stays below 2**24, where float32 counts exactly
and multiplies fastest. The residues modulo several primes give back the
signed score by Chinese remaindering.
"""

from __future__ import annotations

from math import isqrt, prod

import numpy as np

EXACT = 1 << 24
SEGMENT = 1024  # components multiplied at once


def choose_primes(width: int, largest: int) -> list[int]:
    """Primes for vectors of ``width`` integers whose scores reach ``largest`` at most, either sign."""
    limit = 2 * isqrt(EXACT // min(max(width, 1), SEGMENT)) - 2
    chosen: list[int] = []
    for p in range(limit, 2, -1):
        if prod(chosen) > 2 * largest + 1:
            return chosen
        if all(p % d for d in range(2, isqrt(p) + 1)):
            chosen.append(p)
    return chosen


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """The same residues, moved next to 0."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The integer ``vectors`` modulo each prime."""
    return [_centred((vectors % p).astype(np.float32), p) for p in primes]


def products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of ``left`` with all of ``right``, given as residues."""
    total, weight, digits = np.int64(0), 1, []
    for p, a, b in zip(primes, left, right):
        rest = np.zeros((len(a), len(b)), np.float32)
        for at in range(0, a.shape[1], SEGMENT):
            rest = _centred(rest + _centred(a[:, at:at + SEGMENT] @ b[:, at:at + SEGMENT].T, p), p)
        for digit, base in digits:
            rest = _centred(rest - digit * np.float32((base + p // 2) % p - p // 2), p)
        digit = _centred(rest * np.float32((pow(weight, -1, p) + p // 2) % p - p // 2), p)
        total = total + digit.astype(np.int64) * weight
        digits.append((digit, weight))
        weight *= p
    return total - weight * (total > weight // 2) + weight * (total < -(weight // 2))
