"""Exact global ordinal positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
``global_positions`` range-partitions by the sort key instead, numbers rows
inside each range, and adds the count of rows in all earlier ranges. Those
counts are one number per partition, so their size is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in the total order ``order``.

    ``order`` must be total (unique) for the result to be deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_pid", F.spark_partition_id()))
    # The range split is written once to the shared checkpoint folder, so the
    # partition ids and counts of the two passes below agree and a lost
    # executor does not force a new split.
    checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = F.broadcast(offsets.select("_pid", "_offset"))
    local = Window.partitionBy("_pid").orderBy(*order)
    numbered = ranged.withColumn("_lp", F.row_number().over(local))
    return (numbered.join(offsets, "_pid", "inner")
            .withColumn(name, (F.col("_offset") + F.col("_lp")).cast("long"))
            .drop("_pid", "_lp", "_offset"))
