"""Mixing sources to target weights by weighted fair queueing.

The documents of each source are shuffled and served one after the other; a
document's virtual finish time is the number of words its source has served by
then, divided by the source's target.  Sorting all documents by that time
interleaves the sources in proportion to their targets, and the mix ends when
the total budget is served, which is at time 1.  A source whose target exceeds
its size starts over, at most ``max_repeats`` times in all.

No source is ever walked by one task: documents fall into ranges of the shuffle
order, the ranges are summed map-side, and running totals are only computed
inside a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.words import unit_hash

#: Documents per range of the shuffle order, on average.
RANGE_DOCS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """source, source_size, target: how many words the mix should take of each source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total of all sizes.  No target exceeds ``max_repeats`` times its
    source's size; what is over is shared among the others by weight.  Works on
    one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    # Sources reach their cap in the order of cap / weight.  The others are served at the level that the
    # capped ones leave, divided by the weight of the rest; it only falls once no further source is over its cap.
    weighed = (
        totals.withColumn("weight", F.get(cycle, order % len(weights)))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
    )
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    levelled = weighed.withColumn(
        "level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    ).withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
    return levelled.select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def fair_queue(
    docs: DataFrame,
    source: Column,
    size: Column,
    identity: list[Column],
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = 3,
) -> DataFrame:
    """``row`` (the document's columns), size, source_size, target, taken, finish_time for every document.

    ``taken`` counts the words that the mix takes of the document, repeats
    included: its size for every time it is served in full, and the part served
    when the budget ends for one document of each source.  ``finish_time`` is
    when it is first served in full.  The shuffle order depends only on the
    ``identity`` columns, so reruns agree; rows equal in them are ordered by size,
    and which of several fully equal rows comes first makes no difference.
    Null sources form a source of their own, empty documents have size 0 and are
    not taken, an empty table gives an empty result.
    """
    sized = docs.select(
        F.struct("*").alias("row"),
        source.alias("source"),
        size.cast("long").alias("size"),
        unit_hash(*identity).alias("ticket"),
    )
    bits = max(0, (sized.count() // RANGE_DOCS).bit_length())
    sized = sized.withColumn("range", F.shiftright("ticket", 63 - bits) if bits else F.lit(0).cast("long"))
    per_range = sized.groupBy("source", "range").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "source", "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset")
    )
    targets = source_targets(per_range, weights, max_repeats)
    plan = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select(
        F.col("o.source").alias("its_source"), F.col("range").alias("its_range"), "offset", "source_size", "target"
    )
    inside = Window.partitionBy("source", "range").orderBy("ticket", "size")
    served = sized.withColumn(
        "upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    ).join(plan, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("range") == F.col("its_range")))
    start = F.col("offset") + F.col("upto") - F.col("size")
    taken = F.lit(0).cast("long")
    for turn in range(max_repeats):
        left = F.round("target").cast("long") - turn * F.col("source_size") - start
        taken = taken + F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), left))
    return served.select(
        "row",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        F.when(F.col("target") > 0, (start + F.col("size")) / F.col("target")).otherwise(0.0).alias("finish_time"),
    )
