"""Bitset encoding for sets of permission keys.

A union with `bit_or` keeps one integer of aggregation state per group, whereas `collect_set` keeps
a list, and joining on individual permissions fans out each membership by the size of its role.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    bit_or,
    call_function,
    col,
    expr,
    floor,
    lit,
    when,
)

WORD_BITS = 64


def encode_bitset(key: Column, known_keys: Sequence[int]) -> list[Column]:
    """Encode `key` as a single-element bitset over `known_keys`, with one column per 64 keys."""
    keys_array = expr(
        f"CAST(array({', '.join(map(str, known_keys))}) AS ARRAY<BIGINT>)"
    )
    index = array_position(keys_array, key).cast("int") - 1
    mask = call_function("shiftleft", lit(1).cast("long"), index % WORD_BITS)
    word_indices = range(_word_count(known_keys))
    return [
        when(floor(index / WORD_BITS) == i, mask).otherwise(0) for i in word_indices
    ]


class KeySets:
    """Column expressions for bitsets over `known_keys`, stored in the columns named by `words`."""

    def __init__(self, known_keys: Iterable[int]):
        self._keys = sorted(known_keys)
        self.words = [f"word_{i}" for i in range(_word_count(self._keys))]

    def of(self, key_col: str) -> dict[str, Column]:
        """Return the `words` columns of a bitset containing only the value of `key_col`."""
        return dict(zip(self.words, encode_bitset(col(key_col), self._keys)))

    def union(self) -> list[Column]:
        """Return aggregate expressions that compute the union of the bitsets in a group."""
        return [bit_or(word).alias(word) for word in self.words]

    def size(self) -> Column:
        return expr(
            " + ".join(f"CAST(bit_count({word}) AS BIGINT)" for word in self.words)
        )

    def members(self) -> Column:
        """Decode the bitset to an array of the known keys, with null for each key not in it."""
        element_exprs = [
            f"IF(bit_get({self.words[index // WORD_BITS]}, {index % WORD_BITS}) = 1, {key}, NULL)"
            for index, key in enumerate(self._keys)
        ]
        return expr(f"CAST(array({', '.join(element_exprs)}) AS ARRAY<BIGINT>)")


def _word_count(known_keys: Sequence[int]) -> int:
    return max(len(known_keys) - 1, 0) // WORD_BITS + 1
