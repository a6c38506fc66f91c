"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one, then its smaller neighbours. The steps are
    grouped minimums and joins, so a node with very many neighbours is no
    burden, and long chains shrink by half each time. No edge gives no row.
    """
    links = written(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("least").alias("node"), F.col("node").alias("least")))
        smallest = both.groupBy("node").agg(F.min("least").alias("m")).select("node", F.least("node", "m").alias("m"))
        larger = both.join(smallest, "node").where("least > node").select(F.col("least").alias("node"), F.col("m").alias("least")).distinct()
        smallest = larger.groupBy("node").agg(F.min("least").alias("m"))
        pairs = larger.join(smallest, "node").select(F.explode(F.array(
            F.struct("node", F.col("m").alias("least")), F.struct(F.col("least").alias("node"), F.col("m").alias("least")))).alias("p"))
        links = written(pairs.select("p.*").where("node != least").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "least"))).first()
        if now == before:
            break
        before = now
    return links.select("node", F.col("least").alias("component")).unionByName(
        links.select(F.col("least").alias("node"), F.col("least").alias("component")).distinct())
