"""Dense id allocation without a single-partition sort.

A global ``row_number`` funnels every row through one task. Instead rows are
range-partitioned on the ordering column and sorted inside each partition;
the per-partition counts (one small row per partition) give each partition
its offset, and each row adds its position within the partition. The
numbered rows are checkpointed first, so the counts and the rows come from
the same materialised placement even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abonent.session import ensure_checkpoint_dir

# monotonically_increasing_id keeps the partition index above bit 33 and the
# record number within the partition in the low 33 bits.
_RECORD_BITS = 33


def dense_ids(
    df: DataFrame, order_by: str, base: int, id_col: str = "id", partitions: int | None = None
) -> DataFrame:
    """Add ``id_col`` = base + 1, 2, 3 ... in ascending ``order_by`` (unique key)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, order_by)
        .sortWithinPartitions(order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded side, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS)
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.lit(base).cast("long") + F.col("_offset") + position + 1)
        .drop("_part", "_mono", "_offset")
    )


def max_id(df: DataFrame, col: str) -> int:
    """Current maximum of an id column (0 for an empty table): one scalar."""
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)
