"""Reproducible shuffling into shards, using a Feistel permutation of global row numbers.

The permutation's domain is a rectangle just large enough to hold all rows. An out-of-range result is permuted again
until it is in range, a technique known as cycle walking (Black and Rogaway, 2002). The row count and the seed are
enough to compute a row's shard and slot, or the row in any slot. Only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.ordering import number_rows

# An even number of rounds leaves the two halves in their original positions.
_FEISTEL_ROUNDS = 6


class FeistelPermutation:
    """A pseudo-random permutation of the integers from 0 to `size` - 1."""

    def __init__(self, size: int, seed: int) -> None:
        self._size, self._seed = max(size, 1), seed
        self._height = math.isqrt(self._size - 1) + 1
        self._width = -(-self._size // self._height)

    def position(self, row_number: Column) -> Column:
        """Return the shuffled position of a row number."""
        return self._walk(row_number, backwards=False)

    def number(self, position: Column) -> Column:
        """Return the original row number for a shuffled position."""
        return self._walk(position, backwards=True)

    def _walk(self, value: Column, backwards: bool) -> Column:
        def step(current: Column, _: Column) -> Column:
            return F.when(current < self._size, current).otherwise(
                self._permute(current, backwards)
            )

        # Cycle walking visits each padding cell at most once. There are fewer than sqrt(size) such cells,
        # and at most that many rows need to walk, so the total cost is less than one pass over the rows.
        padding = self._height * self._width - self._size
        initial = self._permute(value.cast("bigint"), backwards)
        return F.when(initial < self._size, initial).otherwise(
            F.aggregate(F.array_repeat(value, padding), initial, step)
        )

    def _permute(self, value: Column, backwards: bool) -> Column:
        halves = [_integer_divide(value, self._width), value % self._width]
        for round_index in (
            reversed(range(_FEISTEL_ROUNDS)) if backwards else range(_FEISTEL_ROUNDS)
        ):
            side = round_index % 2
            modulus = F.lit((self._height, self._width)[round_index % 2])
            shift = F.pmod(
                F.xxhash64(
                    F.lit(self._seed).cast("bigint"),
                    F.lit(round_index),
                    halves[1 - side],
                ),
                modulus,
            )
            halves[side] = F.pmod(
                halves[side] - shift if backwards else halves[side] + shift, modulus
            )
        return halves[0] * self._width + halves[1]


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, *, key: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot` columns, replacing any existing columns with these names.

    Rows are numbered in `key` order, nulls first, and the shuffled positions are assigned round-robin:
    position = slot * `n_shards` + shard. Shard sizes therefore differ by at most one, slots are contiguous, and the
    result is independent of the input partitioning. Rows with the same key are ordered by content hash, and each
    duplicate row gets its own slot. The rows are sorted once, so pass only the columns that are needed.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    # The partition id breaks ties between duplicate rows only to avoid skew; they are interchangeable.
    sort_keys = {
        "key": F.col(key),
        "content": F.xxhash64(F.to_json(F.struct("*"))),
        "origin": F.spark_partition_id(),
    }
    wrapped = df.select(F.struct("*"), *sort_keys.values()).toDF("row", *sort_keys)
    numbered = number_rows(wrapped, list(sort_keys), "number", after=-1)
    position = FeistelPermutation(numbered.count(), seed).position(F.col("number"))
    sharded_row = F.col("row").withField(
        "shard", (F.col("position") % n_shards).cast("int")
    )
    sharded_row = sharded_row.withField(
        "slot", _integer_divide(F.col("position"), n_shards)
    )
    return (
        numbered.withColumn("position", position)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in file name order yields its rows in slot order. A large shard is
    written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
