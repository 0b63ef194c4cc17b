"""Merge-on-read tables that are updated incrementally in small batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.lookup import fits_broadcast, lookup
from comptoir.operators.sieve import prefilter_by_keys
from comptoir.storage.warehouse import Release, Snapshot

MAX_RANGES = 128


@dataclass(frozen=True)
class MergedTable:
    """A keyed table that appends each batch of changes and merges them on read.

    Rewriting a large table for every small batch would not scale. `merge` reduces its input to one row
    per key and preserves the schema; it must be associative and commutative. Every `fan_in`
    folders at one level are compacted into one folder at the next level, so after n batches
    a reader opens about log n folders and each row has been rewritten about log n times.

    If `key` names a string column, every folder is sorted by it, so `rows_of` reads only the Parquet
    pages around the requested keys.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 8
    key: str | None = None

    @classmethod
    def append_only(cls, name: str) -> "MergedTable":
        """Create a table that keeps all rows and is compacted only to limit the number of folders."""
        return cls(name, lambda df: df, fan_in=64)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current row for each key."""
        return self.merge(snapshot.read(self.name))

    def rows_of(self, snapshot: Snapshot, requested_df: DataFrame) -> DataFrame:
        """Return the unmerged stored rows whose `key` appears in `requested_df`."""
        keys_df = requested_df.select(self.key).distinct()
        candidates_df = snapshot.read(self.name).filter(build_key_range_filter(keys_df))
        if not fits_broadcast(keys_df):
            candidates_df = prefilter_by_keys(candidates_df, requested_df, self.key)
        return lookup(candidates_df, keys_df, self.key, "semi")

    def apply(self, release: Release, changes_df: DataFrame) -> DataFrame:
        """Append a batch of changes, run compaction if due, and return the batch read back from storage."""
        stored_df = release.append(self.name, self._sorted(changes_df))
        counter_key = f"batches of {self.name}"
        batch_count = release.progress[counter_key] = (
            release.progress.get(counter_key, 0) + 1
        )
        num_to_compact = 1
        while batch_count % self.fan_in == 0:
            num_to_compact += self.fan_in - 1
            batch_count //= self.fan_in
        if num_to_compact > 1:
            folders = release.folders(self.name)[-num_to_compact:]
            release.append(
                self.name,
                self._sorted(self.merge(release.read(self.name, folders))),
                instead_of=folders,
            )
        return stored_df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self.key) if self.key else df


def build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate of at most `MAX_RANGES` ranges that covers all values of a string column.

    Keys that differ only in their last characters share a range. A sequence of new IDs therefore
    forms one range, and an old ID among them adds a second range without widening the first.
    """
    (key,) = keys_df.columns
    for suffix_length in (2, 4, 6, 12, 2**31 - 1):
        prefix = F.left(key, F.length(key) - suffix_length).alias("stem")
        ranges = (
            keys_df.dropna()
            .groupBy(prefix)
            .agg(F.min(key), F.max(key))
            .take(MAX_RANGES + 1)
        )
        if len(ranges) <= MAX_RANGES:
            break
    predicates = [F.col(key).between(low, high) for _, low, high in ranges] or [
        F.lit(False)
    ]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]
