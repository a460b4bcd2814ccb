"""Detect hot keys, which have too many rows for one task, so that only they incur the cost of salting."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from patronage.session import get_shuffle_partitions

# Fraction of rows sampled to estimate key sizes. Sampling affects only partitioning, never results.
SAMPLED_SHARE = 0.01
# Lanes (salt buckets) are hash-partitioned across tasks, so several per task are needed to balance the load.
LANES_PER_TASK = 4
# Keys with at most this many sampled rows are too small to be worth salting, regardless of their share.
SMALLEST_LANE = 25


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of ``keys``, including null, grouped by their number of salt buckets (lanes).

    Falsy if no key is hot. Its expressions work on any DataFrame whose key columns have the same names and types.
    """

    keys: Sequence[str]
    hashes: Mapping[int, Sequence[int]]

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in one pass. Each exceeds one salt bucket, so there are fewer hot keys than buckets."""
        return cls.find_each(rows, [keys])[0]

    @classmethod
    def find_each(
        cls, rows: DataFrame, key_lists: Sequence[Sequence[str]]
    ) -> list[HotKeys]:
        """Like ``find``, for several lists of key columns in a single pass."""
        sample = rows.select(*dict.fromkeys(chain(*key_lists))).sample(
            SAMPLED_SHARE, seed=0
        )
        exploded_hashes = posexplode(
            array(*(xxhash64(*keys) for keys in key_lists))
        ).alias("number", "hash")
        counts = sample.select(exploded_hashes).groupBy("number", "hash").count()
        total_buckets = (
            LANES_PER_TASK * get_shuffle_partitions(rows.sparkSession) * len(key_lists)
        )
        bucket_size = greatest(
            counts.agg(F.sum("count")).scalar() / total_buckets, lit(SMALLEST_LANE)
        )
        key_sizes = counts.select(
            "number", "hash", ceil(log2(col("count") / bucket_size)).alias("doublings")
        )
        hashes = [defaultdict(list) for _ in key_lists]
        for index, key_hash, log2_buckets in key_sizes.filter(
            col("doublings") > 0
        ).collect():
            hashes[index][2**log2_buckets].append(key_hash)
        return [
            cls(keys, dict(hot_hashes))
            for keys, hot_hashes in zip(key_lists, hashes, strict=True)
        ]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        return self._among(chain(*self.hashes.values())) if self else lit(False)

    def lanes(self) -> Column:
        """Return the number of salt buckets for a row's key; 1 if the key is not hot."""
        return coalesce(
            *(
                when(self._among(hashes), buckets)
                for buckets, hashes in self.hashes.items()
            ),
            lit(1),
        )

    def lane(self, *columns: str) -> Column:
        """Return a zero-based salt that spreads each key's rows evenly over its buckets, stable across task retries.

        The hash includes the input partition id so that even exact duplicate rows are distributed.
        """
        return pmod(xxhash64(*columns, spark_partition_id()), self.lanes()).cast("int")

    def _among(self, hashes: Iterable[int]) -> Column:
        """Check whether the key's hash is in ``hashes``. Uses SQL because ``isin`` makes one JVM call per value."""
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{value}L' for value in hashes)})"
        )
