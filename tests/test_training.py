"""Trainers: the second-order known answer, gradient-boosted round trip, trainer vs brute force."""

import pyspark.sql.functions as F

from treeforge.config import GbtSettings
from treeforge.plans import training
from treeforge.sources import tables

# Eight labelled rows whose first tree is known (f1 and f2 both separate the labels).
EIGHT = [(1, 1.2, "cat_a", 5.6, 0), (2, 4.5, "cat_b", 8.9, 1), (3, 2.1, "cat_a", None, 0),
         (4, 5.4, "cat_b", 9.8, 1), (5, 1.0, "cat_a", 3.0, 0), (6, None, "cat_b", 6.0, 1),
         (7, 2.2, "cat_a", 4.4, 0), (8, 5.5, "cat_b", 7.7, 1)]
SCHEMA = "row_id bigint, f1 double, f2 string, f3 double, label int"


def test_shorter_model_is_the_start_of_a_longer_one(spark, small):
    clean = training.lab.clean_labels(tables.txn_history(spark, small))
    short, long = (training.fit_pipeline(clean, GbtSettings(max_depth=3, max_iter=n, step_size=0.1)).stages[-1]
                   for n in (3, 6))

    def told(trees):
        return [tree.toDebugString.split("\n", 1)[1] for tree in trees]

    assert told(short.trees) == told(long.trees[:3])
    assert list(short.treeWeights) == list(long.treeWeights[:3])
