"""The binary Golay code: 4,096 words of 23 bits, any two of them at least 7 bits apart.

Every 23-bit value lies within 3 bits of exactly one code word. Two values that differ in at most
2 bits have a value between them that is 1 bit from each, so the code word of that middle value is
within 4 bits of both. Code words within 4 bits (one to six of them) are therefore keys on which
similar values meet.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH = 23
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _syndromes() -> np.ndarray:
    """Remainder by the generator polynomial of every power of x below 23."""
    remainders, value = [], 1
    for _ in range(LENGTH):
        remainders.append(value)
        value <<= 1
        if value >> 11:
            value ^= _GENERATOR
    return np.array(remainders, dtype=np.uint32)


_SYNDROMES = _syndromes()


def syndrome(values: np.ndarray) -> np.ndarray:
    """11-bit remainder; zero for code words, and the same for values that differ by a code word."""
    result = np.zeros(len(values), dtype=np.uint32)
    for bit, remainder in enumerate(_SYNDROMES):
        result ^= np.where(values >> bit & 1, remainder, 0).astype(np.uint32)
    return result


def _errors() -> np.ndarray:
    """For each syndrome the up to six errors of at most 4 bits that lead to it, the lightest first.

    Missing entries repeat the first one.
    """
    patterns = np.array([sum(1 << bit for bit in bits) for weight in range(5)
                         for bits in combinations(range(LENGTH), weight)], dtype=np.uint32)
    table: list[list[int]] = [[] for _ in range(2048)]
    for pattern, at in zip(patterns.tolist(), syndrome(patterns).tolist()):
        table[at].append(pattern)
    return np.array([row + row[:1] * (6 - len(row)) for row in table], dtype=np.uint32)


_ERRORS = _errors()


def near_words(values: np.ndarray) -> np.ndarray:
    """Numbers (0 to 4095) of the code words within 4 bits of each 23-bit value, the nearest first.

    Six columns; rows with fewer code words repeat the first.
    """
    words = values.astype(np.uint32)[:, None] ^ _ERRORS[syndrome(values)]
    return words >> 11  # the code is cyclic: the upper 12 bits tell the code word
