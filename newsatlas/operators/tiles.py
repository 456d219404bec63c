"""Map tiles: articles summed up for every zoom level of a web map."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tile_of(longitude: Column, latitude: Column, zoom: int) -> tuple[Column, Column]:
    """Column and row of a point's tile, from the west and the north; points beyond belong to the edge."""
    n = 1 << zoom
    angle = F.radians(latitude)
    x = n * (longitude + 180) / 360
    y = n * (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2
    # Close to the south pole the logarithm has no value.
    return tuple(F.greatest(F.lit(0), F.least(F.lit(n - 1), F.floor(at))).cast("int") for at in (x, F.coalesce(y, F.lit(float(n)))))


def map_tiles(documents: DataFrame, finest: int = 10) -> DataFrame:
    """Articles of each tile and zoom from 0 to ``finest``, and the commonest category (ties: the first by name).

    ``documents`` has location (longitude, latitude) and predictedString. Only the finest level
    looks at documents. Each coarser one adds up the four tiles below, so the work shrinks from
    level to level and the sums agree.
    """
    x, y = tile_of(F.col("location")[0], F.col("location")[1], finest)
    level = documents.select(x.alias("x"), y.alias("y"), F.col("predictedString").alias("category"))
    level = level.groupBy("x", "y", "category").agg(F.count("*").alias("articles"))
    levels = [level.withColumn("zoom", F.lit(finest))]
    for zoom in reversed(range(finest)):
        level = level.groupBy(F.shiftright("x", 1).alias("x"), F.shiftright("y", 1).alias("y"), "category").agg(F.sum("articles").alias("articles"))
        levels.append(level.withColumn("zoom", F.lit(zoom)))
    first = F.min(F.struct((-F.col("articles")).alias("less"), "category"))
    tiles = reduce(DataFrame.unionByName, levels).groupBy("zoom", "x", "y").agg(F.sum("articles").alias("articles"), first.alias("first"))
    return tiles.select("zoom", "x", "y", "articles", "first.category", (-F.col("first.less")).alias("category_articles"))
