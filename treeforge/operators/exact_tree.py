"""A single second-order tree from an exact search over every value, with missing numbers left in.

Every value that a feature takes in a node is tried as a cut, with the missing
values on either side.  The sums left of all cuts come from prefix sums keyed
by node and feature (see ``running_totals``), so neither a node nor a feature
has to fit in one task, and there is no limit on the number of cuts.  Only the
chosen splits, at most two to the power of the depth, reach the driver; the
next level finds the rows' nodes with one expression over the raw columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .evaluation import running_totals


@dataclass(frozen=True)
class Input:
    """A raw column to split on: a number, or a category with a 0/1 slot per value in ``labels``."""

    column: str
    labels: tuple[str, ...] | None = None

    def present(self) -> Column:
        value = F.col(self.column)
        return value.isNotNull() if self.labels is not None else value.isNotNull() & ~F.isnan(value)


@dataclass
class Node:
    """A node of the tree: its sums, and its split unless it is a leaf."""

    g: float
    h: float
    rows: int
    input: int | None = None
    cut: float | None = None
    category: str | None = None
    missing_left: bool | None = None

    def goes_left(self, inputs: list[Input]) -> Column:
        own = inputs[self.input]
        if own.labels is not None:
            # A category's slot is 0 for other values and for NULL.
            return ~F.col(own.column).eqNullSafe(F.lit(self.category))
        return F.when(own.present(), F.col(own.column) < self.cut).otherwise(self.missing_left)


def node_of(tree: dict[int, Node], inputs: list[Input], node: int = 1) -> Column:
    """The node that a row reaches; the children of node ``n`` are ``2n`` and ``2n + 1``."""
    if node not in tree or tree[node].input is None:
        return F.lit(node).cast("long")
    return F.when(tree[node].goes_left(inputs), node_of(tree, inputs, 2 * node)).otherwise(
        node_of(tree, inputs, 2 * node + 1))


def best_splits(rows: DataFrame, inputs: list[Input], reg_lambda: float, min_child_weight: float) -> DataFrame:
    """``node, input, slot, cut, missing_left``: the split of highest gain of every ``node`` that has a legal one.

    ``rows`` has ``node``, the gradient ``g``, the hessian ``h`` and the raw
    columns.  Ties go to the first input, then the first category, the smallest
    cut, and missing values on the right.
    """
    spark = rows.sparkSession
    sums = [F.sum("g").alias("g"), F.sum("h").alias("h")]
    totals = rows.groupBy("node").agg(F.sum("g").alias("all_g"), F.sum("h").alias("all_h"))
    numbers = [(i, c) for i, c in enumerate(inputs) if c.labels is None]
    tried = []
    if numbers:
        values = [F.when(c.present(), F.col(c.column).cast("double")).alias("x") for _, c in numbers]
        cells = F.explode(F.array(*[F.struct(F.lit(i).alias("input"), x) for (i, _), x in zip(numbers, values)]))
        cells = rows.select("node", "g", "h", cells.alias("cell")).select("node", "g", "h", "cell.*")
        cells = cells.where("x IS NOT NULL")
        cells = running_totals(cells.groupBy("node", "input", "x").agg(*sums), ["node", "input"], "x", ["g", "h"],
                               int(spark.conf.get("spark.sql.shuffle.partitions")))
        known = cells.groupBy("node", "input").agg(F.sum("g").alias("known_g"), F.sum("h").alias("known_h"))
        cells = cells.join(known, ["node", "input"]).join(totals, "node")
        for left in (False, True):
            missing = "+ all_{0} - known_{0}" if left else ""
            tried.append(cells.selectExpr("node", "input", "0 AS slot", "x AS cut", f"{left} AS missing_left", *[
                f"{c}_before {missing.format(c)} AS left_{c}" for c in ("g", "h")], "all_g", "all_h"))
    for i, c in enumerate(inputs):
        if c.labels is not None:
            slots = spark.createDataFrame(list(enumerate(c.labels)), "slot int, value string")
            cells = rows.where(c.present()).groupBy("node", F.col(c.column).alias("value")).agg(*sums)
            tried.append(cells.join(slots, "value").join(totals, "node").selectExpr(
                "node", f"{i} AS input", "slot", "1D AS cut", "false AS missing_left", "all_g - g AS left_g",
                "all_h - h AS left_h", "all_g", "all_h"))
    splits = tried[0]
    for more in tried[1:]:
        splits = splits.unionByName(more)

    def score(g: Column, h: Column) -> Column:
        return g * g / (h + reg_lambda)

    g, h, gl, hl = (F.col(c) for c in ("all_g", "all_h", "left_g", "left_h"))
    gain = score(gl, hl) + score(g - gl, h - hl) - score(g, h)
    legal = (hl >= min_child_weight) & (h - hl >= min_child_weight) & (gain > 0)
    best = F.min(F.struct((-gain).alias("loss"), "input", "slot", "cut", "missing_left")).alias("best")
    return splits.where(legal).groupBy("node").agg(best).select("node", "best.*")


def grow_exact_tree(rows: DataFrame, inputs: list[Input], max_depth: int = 6, reg_lambda: float = 1.0,
                    min_child_weight: float = 1.0) -> dict[int, Node]:
    """The tree over ``rows`` (``g``, ``h`` and the raw columns), by node number; the root is 1.

    No rows give no nodes.
    """
    tree: dict[int, Node] = {}
    for depth in range(max_depth + 1):
        # Rows in leaves above this level have smaller numbers.
        level = rows.withColumn("node", node_of(tree, inputs)).where(F.col("node") >= 1 << depth)
        sums = level.groupBy("node").agg(F.sum("g").alias("g"), F.sum("h").alias("h"), F.count(F.lit(1)).alias("rows"))
        found = {r["node"]: Node(r["g"], r["h"], r["rows"]) for r in sums.collect()}
        tree |= found
        if depth == max_depth or not found:
            break
        splits = best_splits(level, inputs, reg_lambda, min_child_weight).collect()
        for r in splits:
            node, labels = tree[r["node"]], inputs[r["input"]].labels
            node.input, node.cut, node.missing_left = r["input"], r["cut"], r["missing_left"]
            node.category = labels[r["slot"]] if labels is not None else None
        if not splits:
            break
    return dict(sorted(tree.items()))


def leaf_value(node: Node, eta: float, reg_lambda: float = 1.0) -> float:
    return -eta * node.g / (node.h + reg_lambda) if math.isfinite(node.g) else 0.0
