"""A bit table of fixed size that spares rows without a partner their way to a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filled_places(keys: DataFrame, column: str, bits: int) -> np.ndarray:
    """Which of the 2**bits leading bit patterns the 64-bit hashes in ``column`` have.

    At most 2**bits numbers reach the driver, however many rows there are. A
    table that grows full lets more rows pass and changes no result.
    """
    table = np.zeros(1 << bits, bool)
    places = keys.select(F.shiftrightunsigned(column, 64 - bits).alias("place")).distinct()
    table[places.toPandas()["place"].to_numpy(np.int64)] = True
    return table


def may_have(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash can be among those that filled the table."""
    return table[hashes >> np.uint64(65 - len(table).bit_length())]
