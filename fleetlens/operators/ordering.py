"""Report order as a rank column, without funnelling fact rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition. Instead the rows are range-partitioned and sorted by Spark
(``orderBy``), each partition counts its rows, and a rank is the row's
position inside its partition plus the rows of all earlier partitions. Only
the per-partition counts (one row per partition) are combined on one task.
The sorted rows are written once to the session's checkpoint folder: counts and
rows must come from the same partitions, and a second sort may cut them
elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the position in the low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... following ``order`` over the whole DataFrame."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumns({
        "_part": F.shiftright("_mid", _POSITION_BITS),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
    })
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted data: small by construction.
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")) \
        .drop("_mid", "_part", "_pos", "_offset")
