"""Replacement means at any magnitude."""

from treeforge.operators.features import numeric_means


def test_means_of_huge_and_tiny_values(spark):
    rows = [(1e30, 1e-12, 1.5), (3e30, 3e-12, None), (float("nan"), None, 2.5)]
    frame = spark.createDataFrame(rows, "huge double, tiny double, plain double")
    for table in (frame, frame.repartition(3)):
        found = {r["column_name"]: (r["mean"], r["used"]) for r in
                 numeric_means(table, ["huge", "tiny", "plain"]).collect()}
        assert abs(found["huge"][0] / 2e30 - 1) < 1e-12 and abs(found["tiny"][0] / 2e-12 - 1) < 1e-12
        assert found["plain"] == (2.0, 2) and found["huge"][1] == 2
