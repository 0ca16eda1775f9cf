"""Jobs that evaluate logged holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..sources import tables


def _per_run(spark: SparkSession, base: str, compute) -> DataFrame:
    scores = tables.holdout_scores(spark, base)
    usable = ev.usable_scores(scores, "label", "margin")
    result = compute(usable)
    runs = scores.select("run_id").distinct()
    out = runs.join(result, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        "auc",
    )


def holdout_auc_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC (Mann-Whitney, ties one half) of each logged evaluation run."""
    return _per_run(spark, base, lambda df: ev.exact_auc(df, ["run_id"], "label", "margin"))


def holdout_auc_binned(spark: SparkSession, base: str) -> DataFrame:
    """AUC of each run from at most 1,000 bins of consecutive margins; counts exact."""
    return _per_run(spark, base, lambda df: ev.binned_auc(df, ["run_id"], "label", "margin"))
