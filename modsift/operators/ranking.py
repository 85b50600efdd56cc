"""Global row numbering without a single-task window.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task. Instead the rows are range-partitioned and sorted, each partition
numbers its rows locally (``monotonically_increasing_id`` restarts per
partition), and a tiny table of per-partition counts gives each partition its
offset. The sorted, numbered rows are checkpointed to the shared work folder
first, so the counts and the rows come from the same partitioning even if an
executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modsift.session import work_dir

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order``, which must be a total order."""
    work_dir(df.sparkSession)
    numbered = (
        df.sort(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND((1 << _LOCAL_BITS) - 1))
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, not the data.
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_pid", "_local", "_offset")
    )
