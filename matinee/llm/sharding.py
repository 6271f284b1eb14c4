"""Deterministically shuffle a table into shards whose row counts differ by at most one.

Rows are numbered, and a keyed permutation maps each row number to a position. Position ``p`` is slot ``p div n`` of
shard ``p mod n``, so the mapping between rows and slots can be computed in either direction without a lookup.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.columns import quoted
from matinee.llm.numbering import with_row_numbers

FEISTEL_ROUNDS = 8


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of ``range(size)`` (Black and Rogaway, "Ciphers with Arbitrary Finite Domains").

    The Feistel network permutes a near-square grid that may be slightly larger than ``size``. Out-of-range results are
    handled by cycle walking: the network is reapplied until the value is in range. No value is visited twice, so the
    number of steps is bounded by the number of excess cells, which is less than the square root of ``size``.
    """

    size: int
    seed: int = 0

    @property
    def _height(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    @property
    def _width(self) -> int:
        return -(-max(self.size, 1) // self._height)

    def position_of(self, number: Column) -> Column:
        return self._walk(number, self._encipher)

    def number_at(self, position: Column) -> Column:
        """Return the number that maps to ``position``; the inverse of ``position_of``."""
        return self._walk(position, self._decipher)

    def _offset(self, half: Column, round_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("bigint"), round_index, half),
            F.lit(self._height),
        )

    def _encipher(self, start: Column) -> Column:
        def apply_round(value: Column, round_index: Column) -> Column:
            left = _int_div(value, self._width)
            right = value % self._width
            return (
                right * self._height
                + (left + self._offset(right, round_index)) % self._height
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), start, apply_round
        )

    def _decipher(self, start: Column) -> Column:
        def invert_round(value: Column, round_index: Column) -> Column:
            right = _int_div(value, self._height)
            mixed = value % self._height
            return (
                F.pmod(mixed - self._offset(right, round_index), F.lit(self._height))
                * self._width
                + right
            )

        return F.aggregate(
            F.sequence(F.lit(FEISTEL_ROUNDS), F.lit(1)), start, invert_round
        )

    def _walk(self, start: Column, permute: Callable[[Column], Column]) -> Column:
        iterations = F.array_repeat(F.lit(0), self._height * self._width - self.size)

        def step(value: Column, _: Column) -> Column:
            return F.when(value < self.size, value).otherwise(permute(value))

        def cycle_walk(value: Column) -> Column:
            return F.when(value < self.size, value).otherwise(
                F.aggregate(iterations, value, step)
            )

        return F.transform(F.array(permute(start.cast("bigint"))), cycle_walk)[0]


def assign_shards(
    df: DataFrame, n_shards: int, keys: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number`` (zero-based, by ascending ``keys``), ``shard`` and ``slot`` (contiguous from 0 per shard).

    The result depends on the rows and the seed, not on input order or partitioning. Null keys sort first, ties are
    broken by a hash of the whole row, and duplicate rows each get their own slot. Other columns of any type are
    preserved, but existing columns with the three new names are overwritten. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row_hash = F.xxhash64(
        F.to_json(F.struct(*map(quoted, df.columns)), {"timeZone": "UTC"})
    )
    numbered = with_row_numbers(df, "row_number", *keys, row_hash)
    position = FeistelPermutation(numbered.count(), seed).position_of(
        F.col("row_number")
    )
    shard_cols = {
        "shard": (F.col("slot") % n_shards).cast("int"),
        "slot": _int_div(F.col("slot"), n_shards),
    }
    return numbered.withColumn("slot", position).withColumns(shard_cols)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order.

    Rows are range-partitioned by shard and slot, so a large shard can span many tasks. Empty input produces no
    partition directories.
    """
    partitioned = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(path)
