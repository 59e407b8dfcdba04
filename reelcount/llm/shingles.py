"""Hashes of words and word sequences, computed per text with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Its inverse modulo 2**64.
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word; A-Z is lower-cased and words end at ASCII white space."""
    # Lower-casing and splitting bytes touches ASCII characters only.
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` words in a row; fewer words give one hash of them all, none give none."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = mixed(total * _GOLDEN + words[i : i + count])
    return total


def long_sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Like ``sequence_hashes`` for long sequences, from a polynomial's running sums."""
    if len(words) < size:
        return words[:0]
    powers = np.cumprod(np.full(len(words), _GOLDEN, dtype=np.uint64))
    undone = np.cumprod(np.full(len(words), _INVERSE, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words) * powers)])
    # Dividing by the first power makes equal sequences equal wherever they start.
    return mixed((sums[size:] - sums[:-size]) * undone[: len(words) - size + 1])
