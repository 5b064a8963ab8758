"""A DataFrame-backed Bloom filter for dropping non-matching rows before a shuffle.

Its size is fixed, so it can always be broadcast. Above roughly ten keys per cell the false positive
rate climbs, which hurts performance but does not affect results.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

CELLS = 2**20


class BloomFilter:
    """Blocked Bloom filter on column ``key`` of ``members``; a key sets 3 bits of a 64-bit cell."""

    def __init__(self, members: DataFrame, key: str, n_cells: int = CELLS):
        key_hash = xxhash64(key)
        cell = pmod(key_hash, lit(n_cells))
        mask = reduce(
            lambda a, b: a.bitwiseOR(b),
            (_bit_mask(key_hash, shift) for shift in (46, 52, 58)),
        )
        cell_bits = members.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits"))
        self._cells = broadcast(cell_bits)
        self._all_set = (cell == col("cell")) & (
            bitwise_not("bits").bitwiseAND(mask) == 0
        )

    def possible_members(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is a member, plus any false positives."""
        return df.join(self._cells, self._all_set, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the definite non-members: the complement of :meth:`possible_members`."""
        return df.join(self._cells, self._all_set, "left_anti")


def _bit_mask(key_hash: Column, shift: int) -> Column:
    bit_index = shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
