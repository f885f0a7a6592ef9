"""Fixed-size bitmaps of hashes, to spare tasks rows that can't matter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # 16 MB, whatever the number of hashes
PARTS = 64


def bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit for each value of a long column, at the value's last 27 bits.

    A set bit may also stand for another hash; a clear bit is certain. Every
    task sets the bits of its own stretch of the bitmap, and the driver only
    puts the stretches together.
    """
    width = BITS // PARTS
    places = hashes.select(F.col(column).bitwiseAND(BITS - 1).alias("bit")).select(
        F.floor(F.col("bit") / width).alias("part"), F.pmod("bit", F.lit(width)).cast("int").alias("bit"))

    def bits(table: pa.Table) -> pa.Table:
        marks = np.zeros(width, bool)
        marks[table["bit"].to_numpy()] = True
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(marks, bitorder="little").tobytes()])})

    found = np.zeros(BITS // 8, np.uint8)
    for part, stretch in places.distinct().groupBy("part").applyInArrow(bits, "part long, bits binary").collect():
        found[part * width // 8 : (part + 1) * width // 8] = np.frombuffer(stretch, np.uint8)
    return found


def is_set(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes & np.uint64(BITS - 1)
    return found[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 == 1
