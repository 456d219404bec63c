"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every end of a link.

    ``links`` has the long columns ``a`` and ``b``. In turn, the larger and the smaller
    neighbours of every node are linked to its smallest one, until nothing changes. That takes
    few rounds even for long chains, and no node's links ever meet in one place.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        # Larger neighbours move to the node's smallest neighbour.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.where("a <> b").distinct()
        # Smaller neighbours, and the node itself, move to the smallest one.
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a")
        links = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        links = stored(links.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
