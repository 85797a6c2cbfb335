"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.scratch import written


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour `b` of a node `a` to the smallest of `a` and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(smallest, "a").select("a", "b", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (the smallest node that can be reached) for every
    node of `links`, which holds pairs in the columns `a` and `b`.

    Alternates two steps until nothing changes, which takes a number of turns
    that grows with the logarithm of the longest chain: every node links its
    larger neighbours to the smallest node it knows, then its smaller ones.
    Each turn is written out, so lineage stays short. Links with a null and
    links of a node to itself are ignored; an empty input has no nodes."""
    down = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, down = None, written(down, "components")
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _toward_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _toward_smallest(written(larger.where("a != b").distinct(), "components"))
        down = written(smaller.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                        F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                                      .alias("link")).select("link.*").where("a != b").distinct(), "components")
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                down.select("b", F.col("b").alias("c")).distinct().toDF("node", "component"))
        state = now
