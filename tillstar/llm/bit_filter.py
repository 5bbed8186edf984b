"""A membership filter of bounded size that Python tasks can probe."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_BITS_LOG2, MAX_BITS_LOG2 = 22, 27


class BitFilter:
    """Tells hashes that may be in a set from those that are not.

    At most 2**27 bits (16 MB) whatever the size of the set: with larger sets it
    lets more strangers through, which the caller's exact join then removes.
    """

    def __init__(self, words: np.ndarray, log2: int) -> None:
        self.words, self.log2 = words, log2

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        high, low = hashes >> np.uint64(64 - self.log2), hashes & np.uint64((1 << self.log2) - 1)
        return self._bit(high) & self._bit(low)

    def _bit(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def build_filter(hashes: DataFrame) -> BitFilter:
    """Filter of the evenly spread 64-bit hashes in the only column of ``hashes``."""
    n, (name,) = hashes.count(), hashes.columns
    log2 = min(MAX_BITS_LOG2, max(MIN_BITS_LOG2, math.ceil(math.log2(32 * n + 1))))
    probes = F.array(F.shiftrightunsigned(name, 64 - log2), F.col(name).bitwiseAND((1 << log2) - 1))
    bits = (hashes.select(F.explode(probes).alias("at"))
            .groupBy(F.shiftright("at", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits"))
            .toArrow())
    words = np.zeros(1 << (log2 - 6), dtype=np.uint64)
    words[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return BitFilter(words, log2)
