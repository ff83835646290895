"""Deterministic random numbers generated by hashing a seed with a row's values.

Unlike ``rand(seed)``, they do not depend on partitioning or row order, so a task retried
after executor loss produces exactly the same values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cos,
    floor,
    lit,
    ln,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

DEFAULT_SEED = 123

# After this many attempts, the probability that a sample still exceeds two standard deviations is below 1e-42.
_MAX_ATTEMPTS = 32


def random_key(seed: int, namespace: str, *key_columns: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer. Each namespace has its own random stream."""
    return xxhash64(xxhash64(lit(f"{namespace}:{seed}")), *key_columns)


def uniform(key: Column, sample_index: int) -> Column:
    """Return a uniform sample in the open interval (0, 1) for the given key and sample index."""
    return (shiftrightunsigned(xxhash64(key, lit(sample_index)), 12) + 0.5) * 2.0**-52


def normal(key: Column) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    return sqrt(-2 * ln(uniform(key, 0))) * cos(2 * math.pi * uniform(key, 1))


def truncated_normal(key: Column) -> Column:
    """Return a standard normal sample truncated to two standard deviations by rejection sampling."""

    def resample(sample: Column, attempt: Column) -> Column:
        return when(F.abs(sample) > 2, normal(xxhash64(attempt, key))).otherwise(sample)

    initial_sample = normal(key)
    attempts = sequence(lit(1), lit(_MAX_ATTEMPTS))
    return when(F.abs(initial_sample) <= 2, initial_sample).otherwise(
        aggregate(attempts, initial_sample, resample)
    )


def bernoulli(key: Column, sample_index: Column, probability: float) -> Column:
    """Return a Bernoulli sample for the key and sample index that is true with the given probability."""
    return (
        xxhash64(key.bitwiseXOR(sample_index))
        <= math.ceil(probability * 2**64) - 2**63 - 1
    )


def feistel_round(index: Column, count: int, key: Column) -> Column:
    """Apply one Feistel round to ``0 .. count-1``. A few rounds with different keys give a random permutation.

    Indices are arranged in a near-square grid, each column is rotated by a hash of its column index,
    and the grid is read in column-major order. The whole range is then rotated so that different
    indices fall outside the grid in the next round.
    """
    n_columns = max(1, math.isqrt(count))
    n_rows = max(1, count // n_columns)
    row = floor(index / n_columns)
    column = index % n_columns
    grid_index = column * n_rows + pmod(
        row + shiftright(xxhash64(key, column), 1), lit(n_rows)
    )
    permuted_index = when(row < n_rows, grid_index).otherwise(index)
    return pmod(permuted_index + shiftright(key, 1), lit(max(1, count)))
