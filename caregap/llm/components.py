"""Connected components of a graph given by its links, found with joins and aggregates only.

Alternates two steps until nothing changes: every node links its larger neighbours to its smallest one, then
every node links its smaller neighbours and itself to the smallest. Chains shorten by a constant factor each time,
and a node with very many links is only ever aggregated and joined, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.llm.tables import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).filter("a <> b")


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    return (down.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
            .union(least.select("u", "m")).filter("a <> b").distinct())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``links`` (a, b) of longs to (node, root): the smallest node reachable from each node that has a link.

    Links of a node to itself and repeated links change nothing; no links give no rows.
    """
    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = scratch.keep(links.toDF("a", "b").filter("a <> b").distinct())
    before = state(now)
    while before[0]:
        after = scratch.keep(_small_star(_large_star(now)))
        scratch.drop(now)
        now, new = after, state(after)
        if new == before:
            break
        before = new
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
