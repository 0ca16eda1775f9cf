"""Isotonic curves against their min-max definition, and look-ups between and beyond their steps."""

import random
from collections import defaultdict

from treeforge.operators.calibration import calibrate, isotonic_curves
from treeforge.plans import documents


def best_curve(rows):
    """Value at each margin: the greatest, over starts, of the least mean from that start to any later end."""
    groups = defaultdict(list)
    for margin, label in rows:
        groups[margin].append(label)
    levels = sorted(groups)
    n, ones = [len(groups[m]) for m in levels], [sum(groups[m]) for m in levels]
    return {m: max(min(sum(ones[a:b + 1]) / sum(n[a:b + 1]) for b in range(i, len(levels))) for a in range(i + 1))
            for i, m in enumerate(levels)}


def test_curves_and_look_ups(spark):
    draw = random.Random(5)
    rows = [(d, m, int(draw.random() < 0.5 + m / 20)) for d in (1, 2) for m in
            [draw.randint(-40, 40) / 8 for _ in range(150)]]
    rows += [(1, None, 1), (3, 0.5, 1), (4, None, 0)]
    curves = isotonic_curves(spark.createDataFrame(rows, "doc_id long, margin double, label int"))
    asked = [(d, m) for d in (1, 2, 3, 4, 5) for m in [i / 16 for i in range(-100, 100, 3)] + [0.5, 0.5, None]]
    found = calibrate(spark.createDataFrame(asked, "doc_id long, margin double"), curves).collect()
    assert len(found) == len(asked)
    want = {d: best_curve([(m, y) for doc, m, y in rows if doc == d and m is not None]) for d in (1, 2, 3)}
    for r in found:
        curve = want.get(r["doc_id"])
        if curve is None or r["margin"] is None:
            assert r["calibrated_probability_1"] is None
        else:
            at = max((m for m in curve if m <= r["margin"]), default=min(curve))
            assert abs(r["calibrated_probability_1"] - curve[at]) < 1e-12


def test_no_labelled_rows(spark):
    curves = isotonic_curves(spark.createDataFrame([], "doc_id long, margin double, label int"))
    scores = spark.createDataFrame([(1, 0.5)], "doc_id long, margin double")
    assert [r["calibrated_probability_1"] for r in calibrate(scores, curves).collect()] == [None]


def test_every_transaction_once(spark, small):
    rows = documents.calibrate_scores(spark, small)
    margins = documents.score_margins(spark, small)
    assert rows.select("doc_id", "txn_id", "margin").exceptAll(margins).count() == 0
    assert rows.count() == margins.count()
