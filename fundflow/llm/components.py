"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """node, root: every node of the links (columns ``a`` and ``b``) with the smallest node it is connected to.

    Alternates the "large star" and "small star" steps: nodes pass their
    smallest neighbour on until every component is a star around its smallest
    node, after a number of passes that grows with the logarithm of the longest
    chain.  The links never leave the cluster; each pass is written below
    ``folder`` on shared storage, so a lost executor costs at most one pass.
    """
    spark = links.sparkSession
    state = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    step = 0
    while True:
        path = f"{folder}/links-{step}"
        state.write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before, step = now, step + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        state = small.unionByName(least.select("a", F.col("low").alias("b"))).distinct()
