"""Hashes of 64-bit numbers, and two static structures built on them, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Each unsigned 64-bit number mixed with a seed, one to one, so that all bits look random."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash: gives `n` distinct keys the numbers from 0 to `n` - 1.

    In each round the keys left over are thrown into twice as many places. A key that has its
    place to itself gets the next number; the others go on to the next round.
    """

    rounds: list[np.ndarray]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct keys."""
        rounds: list[np.ndarray] = []
        left, given = keys.astype(np.uint64), 0
        while len(left):
            places = (mixed(left, len(rounds)) % np.uint64(2 * len(left))).astype(np.int64)
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            rounds.append(np.where(alone, np.cumsum(alone) - 1 + given, -1).astype(np.int32))
            given += int(alone.sum())
            left = left[~alone[places]]
        return cls(rounds)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. A key that the hash was not made of gets any number, or -1."""
        keys = keys.astype(np.uint64)
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for i, numbers in enumerate(self.rounds):
            out[left] = numbers[(mixed(keys[left], i) % np.uint64(len(numbers))).astype(np.int64)]
            left = left[out[left] < 0]
        return out


def _fuse_places(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three places of each key, in neighbouring segments, and its 8-bit fingerprint."""
    h = mixed(keys, seed)
    first = (h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    inside = [(mixed(h, k) & np.uint64(length - 1)).astype(np.int64) for k in range(3)]
    places = np.stack([(first.astype(np.int64) + k) * length + inside[k] for k in range(3)])
    return places, (h & np.uint64(255)).astype(np.uint8)


def fuse_filter(keys: np.ndarray) -> bytes:
    """A binary fuse filter of unsigned 64-bit keys, about nine bits for each.

    Every key has three places in neighbouring segments of a table of bytes, which are set so
    that they combine to its fingerprint. Keys that have a place to themselves are peeled off
    until none is left, and the table is filled in the reverse order. If some keys cannot be
    peeled, another seed is tried.
    """
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    size = max(n, 2)
    length = 1 << int(np.log(size) / np.log(3.33) + 2.25)
    room = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(size)) * size
    segments = max(1, int(np.ceil(room / length)) - 2)
    seed = 0
    while True:
        places, marks = _fuse_places(keys, seed, length, segments)
        table = np.zeros((segments + 2) * length, np.uint8)
        peeled: list[tuple[np.ndarray, np.ndarray]] = []
        left = np.arange(n)
        while len(left):
            users = np.bincount(places[:, left].ravel(), minlength=len(table))
            free = users[places[:, left]] == 1
            able = free.any(axis=0)
            if not able.any():
                break
            chosen = left[able]
            peeled.append((chosen, places[free[:, able].argmax(axis=0), chosen]))
            left = left[~able]
        if not len(left):
            break
        seed += 1
    for chosen, own in reversed(peeled):
        # A key's own place is still 0 here, so it is set to what the other two lack.
        table[own] = marks[chosen] ^ np.bitwise_xor.reduce(table[places[:, chosen]], axis=0)
    return np.array([seed, length, segments], "<u4").tobytes() + table.tobytes()


def may_hold(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether a fuse filter may hold each key: always true for its own, once in 256 for others."""
    seed, length, segments = map(int, np.frombuffer(data[:12], "<u4"))
    places, marks = _fuse_places(keys.astype(np.uint64), seed, length, segments)
    return np.bitwise_xor.reduce(np.frombuffer(data[12:], np.uint8)[places], axis=0) == marks
