"""Distributed AUC against a brute-force pair count on made-up scores with ties."""

import random

import pyspark.sql.functions as F

from treeforge.operators import evaluation as ev


def brute(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_and_binned_auc(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(4):
        for _ in range(400):
            y = rnd.random() < 0.4
            rows.append((g, int(y), round(rnd.gauss(1.0 if y else 0.0, 1.0), 1 if g == 1 else 3)))
    rows += [(4, 0, 0.5), (4, 0, 0.7)]  # one class only
    df = spark.createDataFrame(rows, "g int, label int, margin double")
    exact = {r["g"]: r for r in ev.exact_auc(df, ["g"], "label", "margin", partitions=5).collect()}
    binned = {r["g"]: r for r in ev.binned_auc(df, ["g"], "label", "margin").collect()}
    for g in range(5):
        want = brute([(y, s) for gg, y, s in rows if gg == g])
        if want is None:
            assert exact[g]["auc"] is None and binned[g]["auc"] is None
            continue
        assert abs(exact[g]["auc"] - want) < 1e-12
        assert abs(binned[g]["auc"] - want) / want < 0.002
        assert exact[g]["positives"] == binned[g]["positives"]


def test_heavy_ties_with_few_positives(spark):
    # Made-up scores: most rows share one score, and the few positives lie at it or just below it.
    rows = [(0, 0, 0.5)] * 6000 + [(0, 0, i / 20000) for i in range(4000)] + [(0, 0, 0.4999)] * 5
    rows += [(0, 1, 0.5)] * 12 + [(0, 1, 0.49995)] * 6 + [(0, 1, 0.7)] * 3
    df = spark.createDataFrame(rows, "g int, label int, margin double")
    want = ev.exact_auc(df, ["g"], "label", "margin").first()["auc"]
    assert abs(ev.binned_auc(df, ["g"], "label", "margin").first()["auc"] - want) / want < 0.002


def test_usable_rows_drop_null_and_nan(spark):
    df = spark.createDataFrame([(1, 0.5), (0, float("nan")), (None, 0.1), (0, None), (0, 0.2)],
                               "label int, margin double")
    assert ev.usable_scores(df, "label", "margin").count() == 2
    assert ev.usable_scores(df, "label", "margin").filter(F.isnan("margin")).count() == 0
