"""Area under the ROC curve per group, exact or from at most 1,000 bins.

The exact AUC is the Mann-Whitney statistic: for each positive, the number
of negatives scored lower plus half the ties.  It needs, for every distinct
score, the negatives below it: a prefix sum.  A prefix sum over one window
per group would put a whole evaluation run in one task, so it is computed
across a range partitioning instead: each range partition sums locally, a
small table of per-partition totals (partitions x groups rows) supplies the
offsets, and a join adds them back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def usable_scores(df: DataFrame, label: str, score: str) -> DataFrame:
    """Rows whose label is 0 or 1 and whose score is neither NULL nor NaN."""
    s = F.col(score)
    return df.filter(F.col(label).isin(0, 1) & s.isNotNull() & ~F.isnan(s))


def _counts_per_score(df: DataFrame, groups: list[str], label: str, score: str, rows: str | None = None) -> DataFrame:
    each = F.col(rows) if rows else F.lit(1)
    return df.groupBy(*groups, score).agg(
        F.sum(F.when(F.col(label) == 1, each).otherwise(F.lit(0))).cast("long").alias("_pos"),
        F.sum(F.when(F.col(label) == 0, each).otherwise(F.lit(0))).cast("long").alias("_neg"),
    )


def running_totals(df: DataFrame, groups: list[str], order: str, columns: list[str],
                   partitions: int) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over rows of the group with a smaller ``order``.

    ``df`` holds one row per (groups, order).  Rows are dealt into ranges and
    written, so that ``df`` runs once and the ranges stay as they are.  Each
    range sums locally, and a small table of the totals of each range supplies
    the offsets, so no group has to fit in one task.
    """
    ranged = stored(df.sparkSession, df.repartitionByRange(partitions, *groups, order).withColumn(
        "_part", F.spark_partition_id()), "running_totals")
    part = [*groups, "_part"]
    local = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*part).agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        *part, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    before = {f"{c}_before": F.coalesce(F.sum(c).over(local), F.lit(0)) for c in columns}
    joined = ranged.withColumns(before).join(totals, part)
    return joined.withColumns({f"{c}_before": F.col(f"{c}_before") + F.col(f"_{c}") for c in columns}).drop(
        "_part", *[f"_{c}" for c in columns])


def _auc_from_counts(counts: DataFrame, groups: list[str], order: str, partitions: int) -> DataFrame:
    """AUC per group from (groups, order, _pos, _neg), ties counting one half."""
    joined = running_totals(counts, groups, order, ["_neg"], partitions)
    below = F.col("_neg_before")
    contrib = F.col("_pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("_neg").cast("double"))
    per_group = joined.groupBy(*groups).agg(
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
        F.sum(contrib).alias("_u"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return per_group.select(*groups, "positives", "negatives", auc.alias("auc"))


def exact_auc(df: DataFrame, groups: list[str], label: str = "label", score: str = "margin",
              partitions: int | None = None, rows: str | None = None) -> DataFrame:
    """Exact AUC per group; NULL when a group lacks positives or negatives.

    ``df`` must already hold only usable rows (see :func:`usable_scores`);
    ``rows`` names a column that tells how many rows each one stands for.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = _counts_per_score(df, groups, label, score, rows)
    return _auc_from_counts(counts, groups, score, n)


def binned_auc(df: DataFrame, groups: list[str], label: str = "label", score: str = "margin",
               bins: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """Approximate AUC per group from at most ``bins`` runs of consecutive scores.

    Bin edges are approximate score quantiles per group (a bounded array per
    group, broadcast).  A score that is an edge has a bin of its own, so heavy
    ties stay exact; the scores between two edges share one, and pairs inside
    it count as ties.  Positives and negatives stay exact.
    """
    probs = [i * 2 / bins for i in range(1, bins // 2)]
    edges = df.groupBy(*groups).agg(
        F.array_distinct(F.percentile_approx(F.col(score), probs, accuracy)).alias("_edges")
    )
    below = F.size(F.filter(F.col("_edges"), lambda e: e < F.col(score)))
    binned = _counts_per_score(df, groups, label, score).join(F.broadcast(edges), on=groups, how="inner").withColumn(
        "_bin", below * 2 + F.array_contains("_edges", F.col(score)).cast("int"))
    counts = binned.groupBy(*groups, "_bin").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    return _auc_from_window(counts, groups, "_bin")


def _auc_from_window(counts: DataFrame, groups: list[str], order: str) -> DataFrame:
    """AUC per group when each group holds few score values (here, bins)."""
    w = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(w), F.lit(0))
    contrib = F.col("_pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("_neg").cast("double"))
    per_group = counts.withColumn("_c", contrib).groupBy(*groups).agg(
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
        F.sum("_c").alias("_u"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return per_group.select(*groups, "positives", "negatives", auc.alias("auc"))


def auc_of_parts(parts: DataFrame) -> DataFrame:
    """Exact AUC per model and round, from margins packed as arrays of doubles.

    ``parts`` has columns ``model``, ``round`` and ``part``, and the margins of
    positives and negatives as ``ones`` and ``zeros``.  A higher part has
    higher margins only, so each is ranked by itself.
    """
    def rank(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ones, zeros = (np.sort(np.frombuffer(b"".join(rows[c]))) for c in ("ones", "zeros"))
        # Twice the negatives below each positive, ties counting one half.
        wins = int(np.searchsorted(zeros, ones).sum()) + int(np.searchsorted(zeros, ones, "right").sum())
        return pd.DataFrame([[*key, len(ones), len(zeros), wins / 2]])

    ranked = parts.groupBy("model", "round", "part").applyInPandas(
        rank, "model long, round long, part long, ones long, zeros long, wins double")
    earlier = Window.partitionBy("model", "round").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("zeros").over(earlier), F.lit(0))
    total = ranked.withColumn("wins", F.col("wins") + F.col("ones") * below).groupBy(
        "model", F.col("round").cast("int").alias("round")).agg(
        F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"), F.sum("wins").alias("wins"))
    auc = F.when((F.col("ones") > 0) & (F.col("zeros") > 0), F.col("wins") / (F.col("ones").cast("double") * F.col("zeros")))
    return total.withColumn("auc", auc).drop("ones", "zeros", "wins")
