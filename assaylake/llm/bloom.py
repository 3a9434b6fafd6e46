"""A size-bounded Bloom filter for dropping rows that cannot match before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS_PER_KEY = 2
MAX_CELLS = 1 << 21

# A key's low bits select a 64-bit cell; the six bits at each of these shifts select a bit in it.
_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A filter over 64-bit hashes, capped at 16 MB. Overfilling only adds false positives."""

    cells: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the set, with no false negatives."""
        cells = self.cells[keys & (len(self.cells) - 1)]
        indices = np.arange(len(keys))
        for shift in _SHIFTS:
            matches = np.flatnonzero(cells >> (keys >> shift & 63) & 1)
            indices = indices[matches]
            keys = keys[matches]
            cells = cells[matches]
        return indices


def build_bloom_filter(keys: DataFrame) -> BloomFilter:
    """Build a Bloom filter from a single-column DataFrame of well-mixed 64-bit hashes."""
    n_cells = min(MAX_CELLS, 1 << (CELLS_PER_KEY * keys.count()).bit_length())
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
    )
    nonzero_cells = (
        keys.toDF("key")
        .groupBy(F.pmod("key", F.lit(n_cells)).alias("cell"))
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return BloomFilter(cells)
