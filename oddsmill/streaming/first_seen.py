"""Stateful stream deduplication by an ordering column rather than arrival order.

``dropDuplicates`` keeps the first row to arrive and cannot retract it. This module keeps the
earliest row per key in Spark's state store and retracts it if an earlier one arrives late. Each
micro-batch looks up only its own keys, regardless of the state size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import LongType, StructField, StructType


def first_seen_changes(
    df: DataFrame, key_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Return a changelog of the earliest row per key: ``sign`` is 1 to insert, -1 to retract.

    The earliest row has the lowest value in `order_column`, which is dropped from the output.
    Nothing is emitted if a new earliest row matches the previous one in all other columns. Requires
    the RocksDB state store, and pandas, PyArrow and protobuf on the executors.
    """
    key_columns = list(key_columns)
    df = df.select(order_column, *(name for name in df.columns if name != order_column))
    state_schema = df.schema.toNullable()
    output_schema = StructType(
        [*state_schema.fields[1:], StructField("sign", LongType())]
    )
    make_change_row = Row(*output_schema.names)

    # Both are defined locally so they are pickled by value and executors don't need this library.
    def deduplicate_batches(batches: Iterator) -> Iterator:
        """Keep the earliest row per key in each Arrow batch to reduce skew before the shuffle."""
        for batch in batches:
            sorted_batch = batch.sort_by(order_column)
            keys = sorted_batch.select(key_columns).to_pandas(integer_object_nulls=True)
            yield sorted_batch.filter(~keys.duplicated().to_numpy())

    class FirstSeenProcessor(StatefulProcessor):
        def init(self, handle) -> None:
            self._first = handle.getValueState("first", state_schema)

        def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
            earliest = tuple(min(rows, key=lambda row: row[0]))
            previous = self._first.get()
            if previous and previous[0] <= earliest[0]:
                return
            self._first.update(earliest)
            if not previous or previous[1:] != earliest[1:]:
                yield make_change_row(*earliest[1:], 1)
                if previous:
                    yield make_change_row(*previous[1:], -1)

    grouped = df.mapInArrow(deduplicate_batches, state_schema).groupBy(*key_columns)
    return grouped.transformWithState(
        FirstSeenProcessor(), output_schema, "Update", "None"
    )
