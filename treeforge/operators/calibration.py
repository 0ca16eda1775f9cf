"""Calibration of scores by isotonic regression, without a whole curve's rows in one task.

Pooling neighbours that violate the order gives the same curve whether one
starts from single rows or from runs that were pooled before.  So ranges of
scores are pooled on their own first, and then what is left of each group.
Pooled runs have rising rates, and n rows can form only about n^(2/3) runs with
different rates, so the second step stays small.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .evaluation import running_totals

BLOCKS = "doc_id long, start double, rows long, ones long"


def pool_violators(counts: pd.DataFrame) -> pd.DataFrame:
    """Runs of scores with strictly rising rates from ``doc_id, start, rows, ones``; counts stay exact."""
    pooled: list[list] = []
    ordered = counts.sort_values("start")
    for start, rows, ones in zip(ordered["start"].tolist(), ordered["rows"].tolist(), ordered["ones"].tolist()):
        while pooled and pooled[-1][2] * rows >= ones * pooled[-1][1]:
            start, before, hits = pooled.pop()
            rows, ones = rows + before, ones + hits
        pooled.append([start, rows, ones])
    found = pd.DataFrame(pooled, columns=["start", "rows", "ones"])
    found.insert(0, "doc_id", counts["doc_id"].iloc[0])
    return found


def isotonic_curves(labelled: DataFrame) -> DataFrame:
    """``doc_id, step, start, value``: each document's least-squares rising curve of ``label`` over ``margin``.

    A step reaches from its ``start`` to the next one's.  Rows without a margin are left out.
    """
    spark = labelled.sparkSession
    counts = labelled.where("margin IS NOT NULL").groupBy("doc_id", F.col("margin").alias("start")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("ones"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(spark, counts.repartitionByRange(ranges, "doc_id", "start").withColumn("part", F.spark_partition_id()),
                   "score_ranges")
    runs = dealt.groupBy("doc_id", "part").applyInPandas(lambda part: pool_violators(part), BLOCKS)

    def finish(runs: pd.DataFrame) -> pd.DataFrame:
        found = pool_violators(runs)
        return pd.DataFrame({"doc_id": found["doc_id"], "step": range(1, len(found) + 1), "start": found["start"],
                             "value": found["ones"] / found["rows"]})

    return stored(spark, runs.groupBy("doc_id").applyInPandas(finish, "doc_id long, step long, start double, value double"),
                  "curves")


def calibrate(scores: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``calibrated_probability_1``, the value of the curve at each ``margin``.

    Margins below a curve take its first value; NULL margins, and documents without a curve, get NULL.
    """
    spark = scores.sparkSession
    margins = scores.where("margin IS NOT NULL").select("doc_id", "margin", F.lit(0).alias("starts"))
    marks = margins.unionByName(curves.select("doc_id", F.col("start").alias("margin"), F.lit(1).alias("starts")))
    placed = running_totals(marks.groupBy("doc_id", "margin").agg(F.sum("starts").alias("starts")), ["doc_id"], "margin",
                            ["starts"], int(spark.conf.get("spark.sql.shuffle.partitions")))
    step = F.greatest(F.col("starts") + F.col("starts_before"), F.lit(1)).cast("long")
    # Written, so that Spark sees its size: one margin may belong to most rows of a document.
    values = stored(spark, placed.select("doc_id", "margin", step.alias("step")).join(curves, ["doc_id", "step"]).select(
        "doc_id", "margin", F.col("value").alias("calibrated_probability_1")), "calibrated_margins")
    return scores.join(values, ["doc_id", "margin"], "left")
