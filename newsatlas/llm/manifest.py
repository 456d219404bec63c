"""A Merkle tree over a dataset: one digest for all rows, and for every row a proof that it belongs.

The rows of each group (such as a language) are sorted and dealt to parts of equal, bounded
size. Every part hashes its own subtree. Then the parts find their upper proofs by a butterfly
exchange: in each round, as many parts as a node has children meet, swap the digests of their
subtrees and each hash the parent. Digests double their reach with every round, all parts end
up with the same root, and nothing has to be sent down again. Only digests move, never the
rows' texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsatlas.llm.common import stored

#: What a row knows of one level of the tree: its siblings' digests, joined, on either side.
SIBLINGS = "struct<left:string,right:string>"


def digest(text: Column) -> Column:
    """SHA-256 of a text in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]))


def folded(start: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its way up."""
    return F.aggregate(path, start, lambda node, level: digest(F.concat(level["left"], node, level["right"])))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a leaf's way up, level by level, from left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))


def numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its group and the group's ``total``.

    A sort over many tasks gives the order; then only the sizes of the tasks' shares are added up.
    """
    order = ["group", "key", "leaf", "copy"]
    ranged = leaves.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.drop("copy").withColumn("at", F.monotonically_increasing_id()), "leaves")
    share = F.shiftright("at", 33).alias("share")
    shares = ranged.groupBy("group", share).agg(F.count("*").alias("size"), F.min("at").alias("first"))
    own = Window.partitionBy("group")
    before = F.coalesce(F.sum("size").over(own.orderBy("share").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = shares.select(
        F.col("group").alias("of"), "share", (before - F.col("first")).alias("shift"), F.sum("size").over(own).alias("total")
    )
    same = ranged["group"].eqNullSafe(shares["of"]) & (F.shiftright(ranged["at"], 33) == shares["share"])
    return ranged.join(shares, same).select("group", "key", "leaf", "found", (F.col("at") + F.col("shift")).alias("place"), "total")


def siblings(nodes: Column, at: Column, fanout: int) -> Column:
    """The other nodes in the run of ``fanout`` nodes that holds node ``at``."""
    first = at - at % fanout
    return F.struct(
        F.array_join(F.slice(nodes, first + 1, at % fanout), "").alias("left"),
        F.array_join(F.slice(nodes, at + 2, F.lit(fanout - 1) - at % fanout), "").alias("right"),
    )


def parents(nodes: Column, fanout: int) -> Column:
    runs = F.sequence(F.lit(0), F.call_function("div", F.size(nodes) - 1, F.lit(fanout)).cast("int"))
    return F.transform(runs, lambda run: digest(F.array_join(F.slice(nodes, run * fanout + 1, fanout), "")))


def subtrees(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row for each part of ``fanout`` to the power ``levels`` leaves: its ``members``, the
    digests of each level, and ``node``, the digest of the whole part."""
    part = F.call_function("div", F.col("place"), F.lit(fanout**levels)).alias("part")
    members = F.array_sort(F.collect_list(F.struct("place", "key", "leaf", "found"))).alias("members")
    parts = leaves.groupBy("group", "total", part).agg(members).withColumn("level0", F.col("members.leaf"))
    for level in range(levels):
        nodes = F.col(f"level{level}")
        parts = parts.withColumn(f"level{level + 1}", F.when(F.col("total") > fanout**level, parents(nodes, fanout)).otherwise(nodes))
    return parts.withColumn("node", F.get(f"level{levels}", F.lit(0)))


def inner_path(at: Column, fanout: int, levels: int) -> Column:
    """Siblings of member ``at`` of a part on each level inside the part."""
    steps = [
        F.when(F.col("total") > fanout**level, siblings(F.col(f"level{level}"), F.call_function("div", at, F.lit(fanout**level)).cast("int"), fanout))
        for level in range(levels)
    ]
    return F.array_compact(F.array(*steps))


def upper_paths(parts: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Butterfly exchange: every part's ``path`` from its subtree to the group's root ``node``.

    In round r those parts meet whose numbers differ only in digit r, written to base ``fanout``.
    Places without a part are filled up, so that everyone has partners; they hold no digest until
    they hear one.
    """
    sizes = parts.groupBy("group").agg(F.count("*").alias("parts"))
    most = sizes.agg(F.max("parts")).first()[0] or 0
    rounds = 0
    while fanout**rounds < most:
        rounds += 1
    reach = F.lit(1)
    for turn in range(rounds):
        reach = F.when(F.col("parts") > fanout**turn, fanout ** (turn + 1)).otherwise(reach)
    places = sizes.select(F.col("group").alias("of"), "parts", F.explode(F.sequence(F.lit(0).cast("long"), (reach - 1).cast("long"))).alias("number"))
    same = places["of"].eqNullSafe(parts["group"]) & (places["number"] == parts["part"])
    nodes = places.join(parts.select("group", "part", "node"), same, "left").select(F.col("of").alias("group"), "parts", F.col("number").alias("part"), "node")
    nodes = nodes.withColumn("path", F.array().cast(f"array<{SIBLINGS}>"))
    for turn in range(rounds):
        stride = fanout**turn
        digit = F.call_function("div", F.col("part"), F.lit(stride)) % fanout
        meeting = (F.col("part") - digit * stride).alias("meeting")
        met = nodes.groupBy("group", "parts", meeting).agg(F.array_sort(F.collect_list(F.struct("part", "node", "path"))).alias("members"))
        own = met.select("group", "parts", "members", F.explode("members").alias("own"))

        def heard(side) -> Column:
            return F.array_join(F.transform(F.filter("members", side), lambda other: other["node"]), "")

        level = F.struct(
            heard(lambda other: other["part"] < F.col("own.part")).alias("left"), heard(lambda other: other["part"] > F.col("own.part")).alias("right")
        )
        above = F.when(F.exists("members", lambda other: other["node"].isNotNull()), digest(heard(lambda other: F.lit(True))))
        more = F.col("parts") > stride
        nodes = own.select(
            "group",
            "parts",
            "own.part",
            F.when(more, above).otherwise(F.col("own.node")).alias("node"),
            F.when(more, F.concat("own.path", F.array(level))).otherwise(F.col("own.path")).alias("path"),
        )
    return nodes.where(F.col("part") < F.col("parts"))


def tree(leaves: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """Each leaf with its ``path`` and its group's ``root``; and the groups with their roots.

    ``leaves`` has group, key, leaf and found.
    """
    parts = stored(subtrees(numbered(leaves), fanout, levels), "subtrees")
    upper = upper_paths(parts, fanout, levels).select(
        F.col("group").alias("of"), F.col("part").alias("number"), F.col("node").alias("root"), F.col("path").alias("upper")
    )
    upper = stored(upper, "upper-paths")
    same = parts["group"].eqNullSafe(upper["of"]) & (parts["part"] == upper["number"])
    own = F.transform("members", lambda one, at: F.struct(one.alias("row"), F.concat(inner_path(at, fanout, levels), F.col("upper")).alias("path")))
    rows = parts.join(upper, same).select("group", "root", F.explode(own).alias("own"))
    rows = rows.select("group", "own.row.key", "own.row.leaf", "own.row.found", "own.path", "root")
    return rows, upper.select(F.col("of").alias("group"), "root").distinct()


def build_manifest(
    rows: DataFrame, leaf: Column, found: Column = None, group: str = "lang", key: str = "doc_id", fanout: int = 8, levels: int = 3
) -> DataFrame:
    """Each row's place in the dataset's Merkle tree: ``key``, ``group``, ``leaf``, ``found``, ``path``, ``subroot``, ``root``.

    ``leaf`` is the digest of a row. Leaves of a group are sorted by key, nulls first and ties by
    digest, and every ``fanout`` nodes get a parent until one is left, the ``subroot``. The subroots,
    sorted by group, give the ``root`` in the same way. ``path`` holds a row's siblings on each
    level. ``found`` is the digest of the row as it is found later, by default the same; it belongs
    to the dataset if ``folded(found, path)`` is the root. Repeated rows are a leaf each, and an
    empty table has no rows. Other columns are left out. A part holds ``fanout`` to the power
    ``levels`` leaves.
    """
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("leaf"), (leaf if found is None else found).alias("found"))
    # Sorting reads its input twice, so the digests are stored first.
    own, roots = tree(stored(leaves, "digests"), fanout, levels)
    upper, _ = tree(roots.select(F.lit(0).alias("group"), F.col("group").alias("key"), F.col("root").alias("leaf"), F.lit("").alias("found")), fanout, levels)
    upper = upper.select(F.col("key").alias("of"), F.col("root").alias("top"), F.col("path").alias("upper"))
    return own.join(upper, own["group"].eqNullSafe(upper["of"])).select(
        F.col("key").alias(key),
        F.col("group").alias(group),
        "leaf",
        "found",
        F.concat("path", "upper").alias("path"),
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
    )
