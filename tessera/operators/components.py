"""Connected components of a link table, found on Spark by alternating star contractions.

Every round turns each node's links towards its least neighbour, first for the
larger neighbours and then for the smaller ones; after a logarithmic number of
rounds every node points at the least node of its component. All steps are
aggregations and joins, so no component has to fit in one task. The joins are merge
joins: links are as many as the rows they come from, and a broadcast of them would
pass through the driver's memory in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored


def _turn(links: DataFrame) -> DataFrame:
    """One round over links (node > parent)."""
    both = links.union(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("parent")).alias("least"))
    large = (both.filter("parent > node").join(least.hint("merge"), "node")
             .select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct())
    least = large.groupBy("node").agg(F.min("parent").alias("least"))
    return (large.join(least.hint("merge"), "node")
            .select(F.explode(F.array(
                F.struct("node", F.col("least").alias("parent")),
                F.struct(F.col("parent").alias("node"), F.col("least").alias("parent")))).alias("link"))
            .select("link.*").filter("node > parent").distinct())


def components(links: DataFrame) -> DataFrame:
    """Least member of the component of every linked node.

    ``links`` has two columns of one ordered type; repeated links, links given
    in both directions and links of a node to itself are all allowed, links
    with a null end are ignored. Returns ``node, root`` for every node that is
    not itself the least of its component; an empty table gives an empty one.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
                   .distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent") % 2**31)).first()
        if now == state or not now[0]:
            return links.withColumnRenamed("parent", "root")
        state, links = now, stored(_turn(links), "links")
