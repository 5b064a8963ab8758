"""Semi-joins and anti-joins against a key set without shuffling the whole table.

Joining to a key set that is too large to broadcast would require a full shuffle. A bounded-size
Bloom filter is broadcast instead, and only the rows that pass it are joined to the keys.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from marketmart.operators.frames import is_auto_broadcastable
from marketmart.scratch import materialize, staged

# Each key sets a few bits in one 64-bit word. Once the filter reaches its maximum size, more keys
# only increase the false positives passed to the exact join.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MIN_WORDS = 2**12
_MAX_WORDS = 2**20


class KeySet:
    """A materialized set of distinct keys, joined to other DataFrames on the columns of ``keys``.

    The keys are materialized because Spark cannot split a skewed key in a join with an aggregate.
    """

    def __init__(
        self,
        keys: DataFrame,
        store: Callable[[DataFrame, str], DataFrame] = materialize,
    ):
        self.keys = store(keys.distinct(), "keys")
        self._filter = None
        if not is_auto_broadcastable(self.keys):
            self._words = min(
                max(self.keys.count() // _KEYS_PER_WORD, _MIN_WORDS), _MAX_WORDS
            )
            word_index, mask = self._place()
            words = self.keys.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )
            self._filter = broadcast(store(words, "key-filter"))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi-join)."""
        if self._can_filter(df):
            df = self._join_filter(df, "semi")
        return df.join(self.keys, self.keys.columns, "semi").select(*df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti-join)."""
        unshuffled, shuffled = self.split_others(df)
        return unshuffled.unionByName(shuffled)

    def split_others(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return :meth:`others` split into rows that avoid the shuffle and rows that require it."""

        def anti_join(subset: DataFrame) -> DataFrame:
            return subset.join(self.keys, self.keys.columns, "anti").select(*df.columns)

        if self._can_filter(df):
            return self._join_filter(df, "anti"), anti_join(
                self._join_filter(df, "semi")
            )
        if self._filter is None:
            return anti_join(df), df.limit(0)
        return df.limit(0), anti_join(df)

    def _can_filter(self, df: DataFrame) -> bool:
        # Key types must match because equal values of different types hash differently.
        return self._filter is not None and set(self.keys.dtypes) <= set(df.dtypes)

    def _place(self) -> tuple[Column, Column]:
        """Return the Bloom filter word index and bitmask for a row's key."""
        digest = xxhash64(*self.keys.columns)
        bit_positions = (
            shiftright(digest, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
        )
        one = lit(1).cast("long")
        masks = (
            call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions
        )
        return shiftrightunsigned(digest, 32) % self._words, reduce(_bitwise_or, masks)

    def _join_filter(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = self._place()
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(self._filter, might_contain, how)


@contextmanager
def staged_keys(keys: DataFrame) -> Iterator[KeySet]:
    """Yield a :class:`KeySet` whose staging files are deleted when the context exits."""
    with ExitStack() as stack:
        yield KeySet(keys, lambda df, label: stack.enter_context(staged(df, label)))


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)
