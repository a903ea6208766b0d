"""A static binary-fuse filter: approximate membership in a fixed set of 64-bit keys."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from votecast.llm.texts import mix


@dataclass
class FuseFilter:
    """About 18 bits a key; a key that is not in the set passes with probability 2**-16."""

    seed: int
    segment: int
    segments: int
    prints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build from distinct keys: each key gets three slots in neighbouring segments, whose prints sum to its own."""
        n = max(len(keys), 2)
        segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
        slots = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        segments = max(1, math.ceil(slots / segment) - 2)
        for seed in range(1, 1000):
            built = cls(seed, segment, segments, np.zeros((segments + 2) * segment, dtype=np.uint16))
            if built._fill(keys.astype(np.uint64)):
                return built
        raise ValueError("keys must be distinct")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three slots of each key, and its print."""
        hashes = mix(keys + np.uint64(self.seed * 0x9E3779B97F4A7C15 % (1 << 64)))
        first = (hashes >> np.uint64(32)) * np.uint64(self.segments * self.segment) >> np.uint64(32)
        inside, mask = mix(hashes), np.uint64(self.segment - 1)
        size = np.uint64(self.segment)
        second = first + size ^ inside & mask
        third = first + size + size ^ inside >> np.uint64(20) & mask
        return np.stack([first, second, third]).astype(np.int64), (inside >> np.uint64(48)).astype(np.uint16)

    def _fill(self, keys: np.ndarray) -> bool:
        """Take keys off slots that only they use, then set those slots in the opposite order."""
        places, wanted = self._places(keys)
        users = np.bincount(places.ravel(), minlength=len(self.prints))
        total = np.zeros(len(self.prints), dtype=np.int64)
        for row in places:
            np.add.at(total, row, np.arange(len(keys)))
        order, single = [], np.flatnonzero(users == 1)
        while len(single):
            taken, at = np.unique(total[single], return_index=True)
            order.append((taken, single[at]))
            for row in places[:, taken]:
                np.subtract.at(users, row, 1)
                np.subtract.at(total, row, taken)
            touched = np.unique(places[:, taken])
            single = touched[users[touched] == 1]
        if sum(len(taken) for taken, _ in order) < len(keys):
            return False
        for taken, slot in reversed(order):
            self.prints[slot] = 0
            self.prints[slot] = wanted[taken] ^ np.bitwise_xor.reduce(self.prints[places[:, taken]], axis=0)
        return True

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        places, wanted = self._places(keys.astype(np.uint64))
        return np.bitwise_xor.reduce(self.prints[places], axis=0) == wanted
