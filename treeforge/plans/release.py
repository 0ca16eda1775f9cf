"""Retrain, compare the new model with the documents in use on the newest month, and release the best."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import GbtSettings
from ..operators import evaluation as ev
from ..operators import gbt
from ..operators import labels as lab
from ..operators import scoring
from ..session import run_dir, shared_dir, stored
from ..sources import tables
from ..sources.pmml_writer import render_documents
from .backtest import in_month, known_before
from .documents import DocumentSet
from .training import FIXED, export_tables, fit_pipeline, write_documents

ROW = "_row"
CONTEST = "contestant string, compared_rows bigint, auc double, released boolean"


def release_path(spark: SparkSession, base: str) -> str:
    """Where the releases for an input folder are kept."""
    return f"{shared_dir(spark)}/treeforge/releases/{hashlib.sha256(base.encode()).hexdigest()[:16]}"


def released_document(spark: SparkSession, path: str) -> DocumentSet:
    """The document released last, ready for scoring."""
    releases = spark.read.parquet(path)
    return DocumentSet(releases.orderBy(F.col("written_ts").desc()).limit(1))


def release_best(clean: DataFrame, docs: DataFrame, path: str, settings: GbtSettings = FIXED) -> DataFrame:
    """Compare a newly trained model with every usable document; the winner's document is added to ``path``.

    The new model learns from what was known before the newest month, and that
    month's rows decide, as far as every contestant has a margin for them.
    Without both classes to learn from there is no new model; without both
    classes to compare on, no AUC and no release.  Earlier releases stay, so
    that jobs which read one are not disturbed.
    """
    spark = clean.sparkSession
    clean = stored(spark, clean.withColumn(ROW, F.monotonically_increasing_id()), "release_rows")
    month = clean.select(F.date_trunc("month", F.max("event_ts")).cast("timestamp_ntz")).first()[0]
    train, test = clean.where(known_before(month)).drop(ROW), clean.where(in_month(month))

    models = DocumentSet(docs).collected
    contestants = scoring.usable_docs(models, test.drop(ROW).schema)
    docs, challenger = docs.select("doc_id", "doc_name", "pmml"), None
    classes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if len(classes) == 2:
        # The largest id, so that the challenger loses ties.
        challenger = max(models.doc_ids(), default=0) + 1
        folder = run_dir(spark, "challenger")
        fitted = export_tables(spark, fit_pipeline(train, settings), challenger, f"{folder}/mllib")
        written = write_documents(render_documents(fitted), f"{folder}/document", {challenger: "challenger"})
        models = gbt.merge_collected([models, DocumentSet(written).collected])
        contestants = [*contestants, challenger]
        docs = docs.where(F.col("doc_id") != challenger).unionByName(written.select(docs.columns))
    if not contestants:
        return spark.createDataFrame([], CONTEST)

    scores = scoring.score_models(test, models, ROW, contestants, with_margin=True, keep=["label"])
    complete = scores.where("margin IS NOT NULL").groupBy(ROW).agg(
        F.first("label").alias("label"), F.collect_list(F.struct("doc_id", "margin")).alias("margins"),
    ).where(F.size("margins") == len(contestants))
    found = {r["doc_id"]: r for r in ev.exact_auc(complete.select("label", F.inline("margins")), ["doc_id"]).collect()}
    aucs = {d: found[d]["auc"] for d in found if found[d]["auc"] is not None}
    best = min(aucs, key=lambda d: (-aucs[d], d), default=None)
    if best is not None:
        docs.where(F.col("doc_id") == best).withColumn("written_ts", F.localtimestamp()).write.mode("append").parquet(path)
    return spark.createDataFrame(
        [("challenger" if d == challenger else str(d), found[d]["positives"] + found[d]["negatives"] if d in found else 0,
          aucs.get(d), d == best) for d in contestants], CONTEST)


def release_challenger(spark: SparkSession, base: str) -> DataFrame:
    """Each contestant's AUC on the newest month of labelled transactions, and which one was released."""
    return release_best(lab.clean_labels(tables.txn_history(spark, base)), tables.model_docs(spark, base),
                        release_path(spark, base))
