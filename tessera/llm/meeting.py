"""Bring rows that share a key together for comparison, in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, key: str, member: str, block_rows: int, least_others: int = 2) -> DataFrame:
    """Rows sorted by ``key`` and ``block``, such that every home row meets every other row of its key in one block.

    ``rows`` has a boolean column ``home``; a member at home under a key is
    also listed there once as an ordinary row, so that keys with fewer than two
    others are left out; pass 1 where that doesn't hold. A crowded key is dealt out as a grid of
    blocks of about ``block_rows`` home rows by ``block_rows`` others. Keys are as many
    as members, so their sizes are merged in and never broadcast.
    """
    sizes = (rows.groupBy(key).agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("others"))
             .filter((F.col("homes") > 0) & (F.col("others") >= least_others))
             .select(key, F.ceil(F.col("homes") / block_rows).alias("p"), F.ceil(F.col("others") / block_rows).alias("q")))
    at = F.xxhash64(member)
    across = F.transform(F.sequence(F.lit(0), F.col("q") - 1), lambda j: F.pmod(at, "p") * F.col("q") + j)
    down = F.transform(F.sequence(F.lit(0), F.col("p") - 1), lambda i: i * F.col("q") + F.pmod(at, "q"))
    return (rows.join(sizes.hint("merge"), key).withColumn("block", F.explode(F.when(F.col("home"), across).otherwise(down))).drop("p", "q")
            .repartition(key, "block").sortWithinPartitions(key, "block"))
