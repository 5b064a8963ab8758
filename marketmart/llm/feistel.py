"""Keyed permutations of integer ranges of any size, built on a Feistel network."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

ROUNDS = 10


@dataclass(frozen=True)
class KeyedPermutation:
    """A keyed permutation of ``range(size)``. Each ``tweak`` selects an independent permutation.

    The Feistel network shuffles the range and each value maps to its successor in that order, so,
    unlike the network alone, the mapping has no fixed points. ``inverse`` reverses the mapping.
    """

    key: bytes
    inverse: bool = False

    def __repr__(self) -> str:
        return f"KeyedPermutation(inverse={self.inverse})"

    def number(self, value: int, size: int, tweak: str) -> int:
        prefix = f"{tweak}/{size}/".encode()
        keyed_hash = hashlib.blake2b(prefix, key=hashlib.blake2b(self.key).digest())
        index = _cycle_walk(value, size, keyed_hash, backwards=False) + (
            -1 if self.inverse else 1
        )
        return _cycle_walk(index % size, size, keyed_hash, backwards=True)

    def places(
        self, digits: Sequence[int], radices: Sequence[int], tweak: str
    ) -> list[int]:
        """Permute a mixed-radix number, given as digits that are each less than their radix."""
        value = 0
        for digit, radix in zip(digits, radices):
            value = value * radix + digit
        value = self.number(value, math.prod(radices), tweak)
        result = []
        for radix in reversed(radices):
            value, digit = divmod(value, radix)
            result.append(digit)
        return result[::-1]


def _cycle_walk(
    value: int, size: int, keyed_hash: hashlib.blake2b, backwards: bool
) -> int:
    """Apply the network over the smallest enclosing square domain until the value is in range."""
    modulus = math.isqrt(size - 1) + 1

    def round_function(round_idx: int, half: int) -> int:
        hasher = keyed_hash.copy()
        hasher.update(b"%d/%d" % (round_idx, half))
        return int.from_bytes(hasher.digest())

    while True:
        left, right = divmod(value, modulus)
        if backwards:
            for round_idx in reversed(range(ROUNDS)):
                left, right = (right - round_function(round_idx, left)) % modulus, left
        else:
            for round_idx in range(ROUNDS):
                left, right = right, (left + round_function(round_idx, right)) % modulus
        value = left * modulus + right
        if value < size:
            return value
