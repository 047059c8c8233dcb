"""A size-bounded Bloom filter for dropping rows with no join match before the shuffle.

There are no false negatives. Exceeding its capacity only raises the false positive rate, so more rows reach the join.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most 16 MB are collected and broadcast.
MOST_BITS = 1 << 27

_BITS_PER_HASH = 32
_MIN_BITS = 1 << 20
_PROBE_SHIFTS = (0, 27)


def bit_filter(hashes_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter from a single column of 64-bit hashes and return its bitset as 64-bit words."""
    num_bits = min(
        max(1 << (_BITS_PER_HASH * hashes_df.count()).bit_length(), _MIN_BITS),
        MOST_BITS,
    )
    bit_indices = F.array(
        *(
            F.shiftright(hashes_df[0], shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    nonzero_words = (
        hashes_df.select(F.explode(bit_indices).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def might_contain(hashes: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    bit_indices = np.stack([hashes >> shift for shift in _PROBE_SHIFTS]) & (
        64 * len(bitset) - 1
    )
    return (bitset[bit_indices >> 6] >> (bit_indices & 63) & 1).all(axis=0)
