"""A table of bits that tells tasks which keys matter, of one size however many keys there are.

The lowest bits of a key choose its place. Keys that share a place with a listed one
pass as well, so a later join has to settle what passes; no listed key is held back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 27


def bit_table(keys: DataFrame) -> np.ndarray:
    """The table for the only column of ``keys``, which holds longs; it takes 16 MB."""
    key = F.col(keys.columns[0])
    place = key.bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(F.lit(63)).cast("int"))
    found = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def listed(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned keys may be among those of the table."""
    place = keys & np.uint64((1 << TABLE_BITS) - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def rows_listed(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` may be among the keys: what has to be shuffled for a join with them."""
    shared = rows.sparkSession.sparkContext.broadcast(bit_table(keys))

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(listed(shared.value, batch[column].to_numpy(zero_copy_only=False).view(np.uint64))))

    return rows.mapInArrow(run, rows.schema)
