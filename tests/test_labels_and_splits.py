"""Label cleaning on hand-built odd labels; split and fold properties."""

import pyspark.sql.functions as F

from treeforge.operators import labels as lab

# Made-up raw labels covering every cleaning rule.
RAW = [
    (1, "0", 0, None), (2, "1", 1, None), (3, "0.9", 0, None), (4, "1.0", 1, None), (5, " 1", 1, None),
    (6, "0.0", 0, None), (7, "-0.5", 0, None), (8, "+1", 1, None), (9, "001", 1, None), (10, "1\t", 1, None),
    (11, None, None, "missing"), (12, "-1", None, "not 0 or 1"), (13, "2", None, "not 0 or 1"),
    (14, "1e0", None, "not a number"), (15, "x", None, "not a number"), (16, "yes", None, "not a number"),
    (17, "", None, "not a number"), (18, "1.", None, "not a number"), (19, ".5", None, "not a number"),
    (20, "10", None, "not 0 or 1"), (21, "-1.5", None, "not 0 or 1"),
]


def _frame(spark):
    return spark.createDataFrame([(i, t) for i, t, _, _ in RAW], "txn_id bigint, label string")


def test_clean_and_quarantine_partition_every_row(spark):
    df = _frame(spark)
    clean = {r["txn_id"]: r["label"] for r in lab.clean_labels(df, columns=["txn_id", "label"]).collect()}
    bad = {r["txn_id"]: r["reason"] for r in lab.quarantine_labels(df).collect()}
    assert clean == {i: want for i, _, want, _ in RAW if want is not None}
    assert bad == {i: why for i, _, _, why in RAW if why is not None}
    assert set(clean) | set(bad) == {i for i, *_ in RAW} and not set(clean) & set(bad)


def test_label_distribution_counts_repeats(spark):
    df = spark.createDataFrame([(1, "1"), (1, "1"), (2, "0"), (3, "x")], "txn_id bigint, label string")
    got = [tuple(r) for r in lab.label_distribution(lab.clean_labels(df, columns=["txn_id", "label"])).collect()]
    assert got == [(0, 1), (1, 2)]


def _ids(spark, n):
    return spark.range(n).select(F.col("id").alias("txn_id"))
