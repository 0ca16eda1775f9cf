"""A tree with missing values left in, against a search over all splits in plain Python."""

import random

import pyspark.sql.functions as F

from treeforge.operators import exact_tree as exact

INPUTS = [exact.Input("f1"), exact.Input("f2", ("b", "a", "c")), exact.Input("f3")]


def missing(x):
    return x is None or x != x


def plain_tree(rows, max_depth, node=1):
    """Node number -> (feature, cut, missing_left, rows, value); rows are (f1, f2, f3, label)."""
    def sums(part):
        return sum(0.5 - r[3] for r in part), 0.25 * len(part)

    def score(part):
        g, h = sums(part)
        return g * g / (h + 1)

    features = [("f1", lambda r: r[0])] + [(f"f2={c}", lambda r, c=c: float(r[1] == c)) for c in INPUTS[1].labels]
    features.append(("f3", lambda r: r[2]))
    best = None
    for place, (name, value) in enumerate(features if max_depth else []):
        for cut in sorted({value(r) for r in rows if not missing(value(r))}):
            for missing_left in (False, True):
                left = [r for r in rows if (missing_left if missing(value(r)) else value(r) < cut)]
                right = [r for r in rows if not (missing_left if missing(value(r)) else value(r) < cut)]
                if min(sums(left)[1], sums(right)[1]) < 1:
                    continue
                gain = score(left) + score(right) - score(rows)
                if gain > 0 and (best is None or gain > best[0]):
                    best = gain, name, cut, missing_left, left, right
    if best is None:
        g, h = sums(rows)
        return {node: (None, None, None, len(rows), -0.3 * g / (h + 1))}
    _, name, cut, missing_left, left, right = best
    return {node: (name, cut, missing_left, len(rows), None), **plain_tree(left, max_depth - 1, 2 * node),
            **plain_tree(right, max_depth - 1, 2 * node + 1)}


def made_up_rows(count):
    """Made-up rows with ties, missing numbers that lean to one class, and an unlabelled category."""
    draw, rows = random.Random(8), []
    for _ in range(count):
        f1 = draw.choice([None, float("nan")] + [draw.randint(0, 40) / 10] * 8)
        f3 = draw.choice([None] + [draw.uniform(0, 5)] * 3)
        f2 = draw.choice(["a", "b", "c", None])
        risk = 0.15 + 0.4 * missing(f1) + 0.3 * (f2 == "a") + 0.1 * (f3 or 0) * (not missing(f1) and f1 > 2)
        rows.append((f1, f2, f3, int(draw.random() < risk)))
    return rows


def test_no_rows_and_no_split(spark):
    frame = spark.createDataFrame([(None, None, None, 0.5, 0.25)] * 9, "f1 double, f2 string, f3 double, g double, h double")
    assert exact.grow_exact_tree(frame.limit(0), INPUTS) == {}
    assert list(exact.grow_exact_tree(frame, INPUTS)) == [1]
