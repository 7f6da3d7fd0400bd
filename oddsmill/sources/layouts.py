"""Physical table layouts for data skipping: partitioning, sort order and Bloom filters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmill.functions.times import DAY_MS

# Partition dates are clamped between 1970 and this epoch day in 2106, so a feed with outlier
# timestamps cannot create a partition for each one.
_MAX_EPOCH_DAY = 50_000
# Bloom filters skip whole row groups, so tables that use them are written with small row groups.
LOOKUP_GROUP_ROWS = 20_000
# Number of bits of each column's hash used in the Z-order value.
_Z_ORDER_BITS = 15


@dataclass(frozen=True)
class Layout:
    """A layout that partitions rows `by` one column into ranges of `days` or into hash `buckets`.

    Each partition is sorted by `order`, so Parquet statistics can skip most row groups when
    filtering on the leading sort column. Bloom filters do the same for the `lookups` columns,
    provided each value is clustered in a few row groups. Sorting clusters only one column. If two
    columns are `interleaved`, rows are Z-ordered first, and a value of either column spans roughly
    the square root of the number of row groups.
    """

    by: str | None = None
    days: int = 0
    buckets: int = 0
    order: Sequence[str] = ()
    lookups: Sequence[str] = ()
    interleaved: Sequence[str] = ()

    def partition(self, value: Column | str | None = None) -> Column:
        """Return the partition expression for `value`, which defaults to the partition column."""
        value = self.by if value is None else value
        if self.buckets:
            return F.pmod(F.xxhash64(value), F.lit(self.buckets)).cast("int")
        if not self.days:
            return F.lit(0)
        epoch_day = F.least(
            F.greatest(F.unix_millis(value) / DAY_MS, F.lit(0)), F.lit(_MAX_EPOCH_DAY)
        )
        return F.floor(epoch_day / self.days).cast("int")

    @property
    def sort_keys(self) -> list[Column | str]:
        return (
            [z_order_value(*self.interleaved), *self.order]
            if self.interleaved
            else [*self.order]
        )

    @property
    def write_options(self) -> dict[str, str]:
        bloom_columns = (*self.interleaved, *self.lookups)
        if not bloom_columns:
            return {}
        return {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in bloom_columns
        } | {
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.bloom.filter.max.bytes": str(4 * LOOKUP_GROUP_ROWS),
            "parquet.block.row.count.limit": str(LOOKUP_GROUP_ROWS),
        }


def z_order_value(one: str, other: str) -> Column:
    """Compute a Z-order value by interleaving the hash bits of two columns.

    IDs are only compared for equality, so hashes work as well as ranks and need no data scan.
    Parsing a binary string as base 4 inserts a zero before each bit.
    """

    def spread_hash_bits(name: str) -> Column:
        return F.conv(
            F.bin(F.pmod(F.xxhash64(name), F.lit(1 << _Z_ORDER_BITS))), 4, 10
        ).cast("long")

    return 2 * spread_hash_bits(one) + spread_hash_bits(other)
