"""Merkle trees over a dataset: one digest for all rows, and a proof for each.

The rows of a group (say, a source) are ranked, and every node of the group's
tree is labelled with the interval of ranks that it covers.  Nodes of a level
cover equal intervals, so the bucket that a rank falls into finds a node's
parent by an equality join, and the intervals confirm that the parent contains
it.  What the parent covers and the node doesn't is the node's siblings.  The
groups' topmost nodes are the leaves of another such tree.

Each step handles at most ``RUN`` nodes at once.  Ranks come from a range
partitioning and the row counts of its partitions, so a group may be spread
over any number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

#: Nodes under one parent, at most.
RUN = 16
STEP = "array<struct<left:string,right:string>>"



def row_digest(*values: Column) -> Column:
    """SHA-256 over values, each with its length in bytes ahead so that no two rows read alike; ``-`` is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _ranked(rows: DataFrame) -> DataFrame:
    """``tree, sort, digest, row`` with the interval ``low`` to ``high`` of ranks and the ``size`` of the tree."""
    order = ["sort", "digest"]
    dealt = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    # Written, since another run could draw the ranges differently.
    dealt = stored(rows.sparkSession, dealt, "merkle_leaves")
    parts, tree = dealt.groupBy("tree", "part").agg(F.count("*").alias("n")), Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    high = F.col("before") + F.col("place")
    return dealt.withColumn("place", place).join(parts, ["tree", "part"]).select(
        "tree", (high - 1).alias("low"), high.alias("high"), "size", "digest", "row")


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes that cover ``width`` ranks, from those a level below; trees of a single node are complete."""
    inner = nodes.where(F.col("high") - F.col("low") < F.col("size"))
    joined = inner.groupBy("tree", F.floor(F.col("low") / width).alias("bucket")).agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.first("size").alias("size"),
        F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
    text = F.array_join(F.transform("children", lambda c: c.digest), "")
    return joined.select("tree", "low", "high", "size", F.sha2(text, 256).alias("digest"), "children")


def _attach(nodes: DataFrame, crown: DataFrame, parents: DataFrame | None, width: int) -> DataFrame:
    """``nodes`` with their ``path`` of siblings up to the ``root``.

    ``parents``, which cover ``width`` ranks each, have their paths already;
    ``crown`` has what lies above each tree.
    """
    top = nodes.where("high - low = size").join(crown, "tree")
    if parents is None:
        return top
    above = parents.select("tree", F.floor(F.col("low") / width).alias("bucket"), F.col("low").alias("from"),
                           F.col("high").alias("to"), F.col("children").alias("siblings"), "path", "subroot", "root")
    inner = nodes.where("high - low < size").withColumn("bucket", F.floor(F.col("low") / width))
    inner = inner.join(above, ["tree", "bucket"]).where("from <= low AND high <= to")

    def digests(side: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(F.filter("siblings", side), lambda c: c.digest), "")

    # The difference of the two intervals lies left and right of the node.
    step = F.struct(digests(lambda c: c.high <= F.col("low")).alias("left"),
                    digests(lambda c: c.low >= F.col("high")).alias("right"))
    return inner.withColumn("path", F.concat(F.array(step), "path")).select(top.columns).unionByName(top)


def _prove(rows: DataFrame, crown_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``tree, sort, digest, row`` with path, subroot and root; ``crown_of`` tells what lies above the subroots."""
    leaves = _ranked(rows)
    largest, width, levels = leaves.agg(F.max("size")).first()[0] or 0, 1, []
    below = subroots = leaves.drop("row")
    while width < largest:
        width *= RUN
        below = stored(rows.sparkSession, _parents(below, width), "merkle_nodes")
        levels.append(below)
        subroots = subroots.unionByName(below.drop("children"))
    subroots = subroots.where("high - low = size").select("tree", F.col("digest").alias("subroot"))
    crown, parents = crown_of(subroots), None
    for level in reversed(levels):
        parents = _attach(level, crown, parents, width * RUN)
        width //= RUN
    return _attach(leaves, crown, parents, RUN)


def _sources_tree(subroots: DataFrame) -> DataFrame:
    """``tree, subroot, path, root``: the groups' trees as the leaves of one tree."""
    rows = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("sort"), F.col("subroot").alias("digest"),
                           F.struct("tree", "subroot").alias("row"))
    proved = _prove(rows, lambda top: top.select("tree", "subroot", F.array().cast(STEP).alias("path"),
                                                 F.col("subroot").alias("root")))
    return stored(subroots.sparkSession, proved.select("row.*", "path", "root"), "merkle_roots")


def prove_rows(rows: DataFrame, group: str, sort: str, digest: str) -> DataFrame:
    """All columns of ``rows``, with the proof that each row belongs to the dataset.

    The rows of each ``group`` are ordered by ``sort``, nulls first and ties by
    ``digest``, and joined by runs until one node remains, the ``subroot``; the
    subroots, ordered by the bytes of the group's text with null first, are
    joined likewise to the ``root``.  ``path`` lists the digests left and right
    of the row's node on each level, from the leaf to the root.

    Repeated rows are leaves of their own.  ``rows`` must not have columns named
    ``path``, ``subroot`` or ``root``; any other names will do.  No rows give no rows.
    """
    own = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                      F.col(sort).alias("sort"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    return _prove(own, _sources_tree).select("row.*", "path", "subroot", "root")


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s.left, s.right)), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to; it equals the dataset's root only for the leaf that was proved."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s.left, digest, s.right), 256))
