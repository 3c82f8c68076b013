"""Hashes of runs of numbers, from running sums, so that any run costs the same."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15


class Powers:
    """Powers of the hash base and of its inverse, as long as the longest text so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << n.bit_length()
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash evenly over 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class RunHashes:
    """Hashes of any runs of ``values``: equal runs have equal hashes wherever they stand."""

    def __init__(self, values: np.ndarray, powers: Powers):
        up, self.down = powers.upto(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start])


def least_in_windows(values: np.ndarray, span: int) -> np.ndarray:
    """Least value of each ``span`` neighbours, from running minima of fixed blocks."""
    blocks = np.full(-(-len(values) // span) * span, ~np.uint64(0))
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(values) - span + 1
    return np.minimum(back[:windows], ahead[span - 1 : span - 1 + windows])
