"""Deterministic random values derived from a seed and a row's key.

`rand(seed)` depends on the partitioning of its input. A hash of the key does not, so results are
reproducible across task retries and cluster sizes.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginkit.functions.columns import ColumnLike, to_column, first_match

_DOUBLE_BITS = 53


class KeyedRandom:
    """Random generator keyed on integer columns. Each salt gives an independent draw."""

    def __init__(self, seed: int, *keys: ColumnLike):
        self._seed = seed
        self._keys = [to_column(key).cast("bigint") for key in keys]

    def fraction(self, salt: str) -> Column:
        """Return a uniform random value in [0, 1)."""
        key_hash = F.xxhash64(F.lit(f"{self._seed}:{salt}"), *self._keys)
        return F.shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )

    def chance(self, salt: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        return self.fraction(salt) < probability

    def integer(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Return a uniform random integer between `low` and `high`, inclusive."""
        return (F.floor(self.fraction(salt) * (high - low + 1)) + low).cast("int")

    def moment(self, salt: str, start: Column, end: Column) -> Column:
        """Return a uniform random timestamp between `start` and `end`."""
        return start + (end - start) * self.fraction(salt)

    def choice(self, salt: str, probabilities: Mapping[str, float]) -> Column:
        """Sample a label using the given probabilities, which must sum to 1."""
        *bounds, _ = accumulate(probabilities.values())
        return first_match(
            [self.chance(salt, bound) for bound in bounds], list(probabilities)
        )
