"""Global ranks and top-k cuts that do not funnel a whole table into one task.

``Window.orderBy`` without a partition moves every row to a single task.  The
global rank here range-partitions the rows instead, numbers them inside each
partition, and adds the row counts of all earlier partitions.  Only one row
per partition (a few thousand at most) is combined in a single place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.config import ensure_checkpoint_dir, shuffle_partitions


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n in ``order``; ``order`` must be a total order.

    The range-partitioned, sorted rows are checkpointed to the shared
    checkpoint folder: that fixes the partition boundaries (sampled at run
    time) and the row order, so the per-partition counts and the per-row
    numbers come from the same materialised data even if tasks are retried.

    The result stays range-partitioned in rank order (every rank in partition
    i is below every rank in partition i + 1), so ``sortWithinPartitions``
    on the rank gives a total order without shuffling the ranked rows again.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per range partition: a size bounded by the partition count.
    ranked = ranged.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(rank_col, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint"))
    return ranked.drop("_part", "_row", "_first", "_offset")


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank_col`` = 1..k.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so numbering the survivors in one window
    touches only ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n; ties at the cut are not kept.

    A ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so a dominant group sends at most ``n`` rows per map
    task instead of all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )
