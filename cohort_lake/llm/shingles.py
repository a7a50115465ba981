"""Word shingles of texts as 64-bit hashes, computed with numpy for whole texts at a time."""

from __future__ import annotations

import hashlib

import numpy as np

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256).astype(np.uint64)
BLANK_BYTES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order. Sorting is much faster here than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if ordered.size else ordered


def groups_of_equals(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the values in the order of the values, where each group of equals starts there, and its size."""
    order = np.argsort(values)
    ordered = values[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if values.size else order
    return order, starts, np.diff(np.append(starts, values.size))


class Powers:
    """Powers of an odd number modulo 2**64 and their inverses, as far as they were needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > self.up.size:
            length = max(size, self.up.size * 5 // 4)
            self.up, self.down = np.full(length, BASE, np.uint64), np.full(length, pow(BASE, -1, 1 << 64), np.uint64)
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        return self.up[:size], self.down[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def running_hash(raw: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums from which the hash of any stretch ``a:b`` is ``(sums[b] - sums[a]) * down[a]``."""
    up, down = powers.upto(raw.size + 1)
    sums = np.zeros(raw.size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[raw] * up[:-1], out=sums[1:])
    return sums, down


def word_hashes(text: str, powers: Powers) -> np.ndarray:
    """Hash of each word, A-Z in lower case; words stand between ASCII blanks."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.zeros(raw.size + 2, np.int8)
    inside[1:-1] = ~BLANK_BYTES[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums, down = running_hash(raw, powers)
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, width: int, powers: Powers) -> np.ndarray:
    """Distinct hashes of ``width`` words in a row; of all words where there are fewer."""
    words = word_hashes(text or "", powers)
    if not words.size:
        return words
    width = min(width, words.size)
    total = np.zeros(words.size - width + 1, np.uint64)
    for i in range(width):
        total = mixed(total + np.uint64(i + 1)) + words[i:words.size - width + 1 + i]
    return distinct(mixed(total))


def set_key(values: np.ndarray) -> int:
    """64-bit key that sets share only if they are equal (but for hash collisions)."""
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)
