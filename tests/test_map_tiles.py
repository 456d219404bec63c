"""Map tiles against placing every point at every zoom."""

import math
import random
from collections import Counter, defaultdict

from newsatlas.operators.tiles import map_tiles


def plain_tile(longitude, latitude, zoom):
    n, angle = 2**zoom, math.radians(latitude)
    x = math.floor(n * (longitude + 180) / 360)
    inner = math.tan(angle) + 1 / math.cos(angle)
    y = math.floor(n * (1 - math.log(inner) / math.pi) / 2) if inner > 0 else n
    return max(0, min(n - 1, x)), max(0, min(n - 1, y))


def test_equals_placing_every_point(spark):
    chance = random.Random(2)
    points = [(chance.uniform(-180, 180), chance.uniform(-90, 90)) for _ in range(300)]
    points += [(180.0, 90.0), (-180.0, -90.0), (0.0, 0.0), (179.9999999, -85.06), (-0.0, 85.05112878), (90.0, -89.9999999)] * 2
    rows = [(list(point), chance.choice(["WAR", "ARTS", "TECH"])) for point in points]
    tiles = map_tiles(spark.createDataFrame(rows, "location array<double>, predictedString string"), finest=6).collect()

    wanted = defaultdict(Counter)
    for (longitude, latitude), category in rows:
        for zoom in range(7):
            wanted[(zoom, *plain_tile(longitude, latitude, zoom))][category] += 1
    found = {(t["zoom"], t["x"], t["y"]): (t["articles"], t["category"], t["category_articles"]) for t in tiles}
    assert len(found) == len(tiles)
    best = {tile: min((-n, name) for name, n in counts.items()) for tile, counts in wanted.items()}
    assert found == {tile: (sum(counts.values()), best[tile][1], -best[tile][0]) for tile, counts in wanted.items()}


def test_no_documents(spark):
    assert map_tiles(spark.createDataFrame([], "location array<double>, predictedString string")).collect() == []
