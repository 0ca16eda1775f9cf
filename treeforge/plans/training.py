"""Train, tune, evaluate and export gradient-boosted tree classifiers.

The flow: clean labels -> seeded 80/20 split -> preprocessing and
gradient-boosted trees fitted as one pipeline -> 3-fold cross-validation
over a 12-point grid -> refit of the best point on all training rows ->
exact holdout AUC -> one PMML document with preprocessing and trees.

Tuning cost is kept down without changing what is computed:

- each fold's preprocessing is fitted once and shared by all grid points of
  that fold (the grid touches only the classifier);
- trees are deterministic without subsampling, so the 50-tree point of a
  (depth, step) pair is the first 50 trees of its 100-tree fit;
- the trees of all folds and pairs grow in the same jobs;
- one pass over the held-out rows gives the AUCs of all twelve points.

The tuned result (metrics, refitted pipeline, document) is written under the
shared folder keyed by the input files and the code that trains, so the jobs
that need the tuned model reuse it instead of tuning again.
"""

from __future__ import annotations

import hashlib
import inspect
import json
import sys
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import ImputerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import TRANSACTIONS, UNKNOWN, GbtSettings, Grid
from ..operators import boosting as bst
from ..operators import evaluation as ev
from ..operators import features as feat
from ..operators import gbt
from ..operators import labels as lab
from ..operators import split as spl
from ..operators import task_boosting
from ..sources import pmml_reader, tables
from ..sources.model_tables import ModelTables, transaction_fields
from ..sources.pmml_writer import render_documents
from ..session import dealt, file_versions, path_exists, run_dir, shared_dir, stored
from . import documents

CAT = TRANSACTIONS.categorical
NUM = TRANSACTIONS.numeric
FIXED = GbtSettings(max_depth=4, max_iter=50, step_size=0.05, seed=42)
ROUND_TRIP = GbtSettings(max_depth=4, max_iter=10, step_size=0.05, seed=42)


def trainer_input(prep: PipelineModel, rows: DataFrame) -> tuple[list[bst.Feature], DataFrame]:
    """The prepared inputs as trainer features, and ``rows`` with their columns."""
    features = bst.trainer_features(prep, CAT, NUM, [f"{c}_ohe" for c in CAT] + [f"{c}_imp" for c in NUM], keep_unknown=True)
    for stage in prep.stages[:-1]:
        rows = stage.transform(rows)
    return features, rows


def fit_pipeline(train: DataFrame, settings: GbtSettings) -> PipelineModel:
    """Preprocessing and gradient-boosted trees fitted on ``train`` as one pipeline."""
    prep = feat.fit_preparation(train, CAT, NUM, keep_unknown=True)
    features, data = trainer_input(prep, train)
    return PipelineModel(stages=[*prep.stages, gbt.fit_gbt(data, features, settings)])


def preparation_fields(spark: SparkSession, prep: PipelineModel, doc_id: int,
                       missing_category: str | None = UNKNOWN) -> DataFrame:
    """Fields table of the exported model from the fitted preprocessing."""
    imputer = next(s for s in prep.stages if isinstance(s, ImputerModel))
    labels = feat.indexer_labels(prep)
    surrogate = imputer.surrogateDF.collect()[0].asDict()
    means = {c: surrogate[c] for c in NUM}
    return transaction_fields(spark, labels, means, missing_category=missing_category, doc_id=doc_id)


def export_tables(spark: SparkSession, pipeline: PipelineModel, doc_id: int, path: str,
                  tree_limit: int | None = None) -> ModelTables:
    """Model tables of a fitted pipeline over the raw transaction columns."""
    prep = PipelineModel(stages=pipeline.stages[:-1])
    slots = gbt.feature_slots(prep, CAT, NUM, keep_unknown=True)
    fields = preparation_fields(spark, prep, doc_id)
    return gbt.gbt_model_tables(spark, pipeline.stages[-1], slots, fields, path, doc_id, tree_limit)


def write_documents(docs: DataFrame, path: str, names: dict[int, str] | None = None) -> DataFrame:
    """Write documents as a table (doc_id, doc_name, pmml) and one text file per model."""
    spark = docs.sparkSession
    named = docs
    if names:
        mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
        named = docs.withColumn("doc_name", mapping[F.col("doc_id")])
    elif "doc_name" not in docs.columns:
        named = docs.withColumn("doc_name", F.concat(F.lit("model_"), F.col("doc_id").cast("string")))
    named = named.withColumn("written_ts", F.localtimestamp()).select("doc_id", "doc_name", "pmml", "written_ts")
    named.write.mode("overwrite").parquet(f"{path}/table")
    named.select("doc_id", "pmml").write.mode("overwrite").partitionBy("doc_id").text(f"{path}/files")
    return spark.read.parquet(f"{path}/table")


def _native_columns(scored: DataFrame, prefix: str = "") -> dict:
    cols = gbt.native_scores(scored)
    return {f"{prefix}{k}": v for k, v in cols.items()}


def clean_history(spark: SparkSession, base: str) -> DataFrame:
    """Labelled transactions with clean labels, written for the many passes of training."""
    return stored(spark, dealt(lab.clean_labels(tables.txn_history(spark, base))), "clean_history")


def train_gbt_fixed(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Fit preprocessing and 50 trees of depth 4 on the training rows; score the test rows."""
    rows = spl.written_split(lab.clean_labels(tables.txn_history(spark, base)), seed)
    train = rows.filter(~F.col("is_test"))
    pipe = fit_pipeline(train, FIXED)
    scored = pipe.transform(rows.filter(F.col("is_test")))
    return scored.select("txn_id", "label", *[v.alias(k) for k, v in _native_columns(scored).items()])


def gbt_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Native scores of a fitted pipeline beside the scores of its exported, reloaded document."""
    pipe = fit_pipeline(clean_history(spark, base), ROUND_TRIP)
    folder = run_dir(spark, "gbt_round_trip")
    tabs = export_tables(spark, pipe, 1, f"{folder}/mllib")
    written = write_documents(render_documents(tabs), f"{folder}/document", {1: "gbt_round_trip"})
    reloaded = documents.DocumentSet(written)
    native = pipe.transform(tables.txn_to_score(spark, base))
    cols = _native_columns(native, "native_")
    native = native.select("txn_id", *CAT, *NUM, cols["native_probability_1"].alias("native_probability_1"),
                           cols["native_prediction"].alias("native_prediction"))
    scored = documents.scoring.score_models(native, reloaded.collected, "txn_id",
                                            keep=["native_probability_1", "native_prediction"])
    return scored.select("txn_id", "native_probability_1", "native_prediction",
                         F.col("probability_1").alias("pmml_probability_1"),
                         F.col("prediction").alias("pmml_prediction"))


# --- tuning -------------------------------------------------------------------------


@dataclass
class TunedGbt:
    """Outcome of tuning: grid metrics, the refitted pipeline and its document."""

    path: str
    metrics: DataFrame
    summary: dict
    pipeline: PipelineModel
    document: DataFrame


def _tuning_key(spark: SparkSession, base: str, seed: int, grid: Grid) -> str:
    files = file_versions(spark, tables.table_path(base, "txn_history"))
    code = [inspect.getsource(m) for m in (sys.modules[__name__], feat, gbt, bst, task_boosting, ev, lab, spl)]
    text = json.dumps({"input": files, "seed": seed, "grid": grid.build(), "code": code}, sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def grid_table(spark: SparkSession, grid: Grid) -> DataFrame:
    rows = [(i, d, n, float(s)) for i, (d, n, s) in enumerate(grid.build())]
    return spark.createDataFrame(rows, "grid_index int, max_depth int, max_iter int, step_size double")


def cross_validate(spark: SparkSession, folds: DataFrame, grid: Grid, seed: int = 42, n_folds: int = 3) -> DataFrame:
    """Fold AUCs (grid_index, fold, auc) of every grid point, preprocessing refitted per fold."""
    points = grid.build()
    pairs = sorted({(d, s) for d, _, s in points})
    longest = {(d, s): max(n for dd, n, ss in points if (dd, ss) == (d, s)) for d, s in pairs}
    configs, parts, inputs = [], [], []
    for f in range(n_folds):
        prep = feat.fit_preparation(folds.filter(F.col("fold") != f), CAT, NUM, keep_unknown=True)
        features, data = trainer_input(prep, folds)
        inputs.append(features)
        parts.append(data.select("label", *[x.column for x in features], (F.col("fold") == f).alias("is_eval"),
                                 F.lit(f).alias("model")))
        configs += [gbt.boost_config(f * len(pairs) + i, GbtSettings(d, longest[d, s], s, seed), rows_of=f)
                    for i, (d, s) in enumerate(pairs)]
    rows = stored(spark, reduce(DataFrame.unionByName, parts), "gbt_folds")
    # Category codes differ per fold; the trees are never exported, so the longest list of categories does for all.
    widest = [max(same, key=lambda x: x.n_slots or 0) for same in zip(*inputs)]
    trainer = bst.Trainer(rows, widest, configs, max_cuts=GbtSettings().max_bins)
    bst.train_rounds(trainer)
    found = {(r["model"], r["round"]): r["auc"] for r in trainer.held_out_auc(sorted({n for _, n, _ in points})).collect()}
    trainer.release()
    return spark.createDataFrame([(i, f, found.get((f * len(pairs) + pairs.index((d, s)), n)))
                                  for i, (d, n, s) in enumerate(points) for f in range(n_folds)],
                                 "grid_index int, fold int, auc double")


def rank_grid(spark: SparkSession, fold_aucs: DataFrame, grid: Grid) -> DataFrame:
    """Mean and standard deviation of fold AUCs per point; best marks the highest mean."""
    per = fold_aucs.groupBy("grid_index").agg(F.avg("auc").alias("mean_auc"), F.stddev("auc").alias("std_auc"))
    ranked = grid_table(spark, grid).join(per, "grid_index", "left")
    # Twelve rows: one ordering window over all of them is fine.
    order = F.row_number().over(Window.orderBy(F.col("mean_auc").desc_nulls_last(), F.col("grid_index").asc()))
    return ranked.withColumn("best", order == 1)


def tune_gbt(spark: SparkSession, base: str, seed: int = 42, grid: Grid | None = None) -> TunedGbt:
    """Tune, refit and export the gradient-boosted model, or reuse a finished run."""
    grid = grid or Grid()
    path = f"{shared_dir(spark)}/treeforge/gbt_tuning/{_tuning_key(spark, base, seed, grid)}"
    if not path_exists(spark, f"{path}/_DONE"):
        _run_tuning(spark, base, seed, grid, path)
    summary = spark.read.json(f"{path}/summary").collect()[0].asDict()
    return TunedGbt(path=path, metrics=spark.read.parquet(f"{path}/metrics"), summary=summary,
                    pipeline=PipelineModel.load(f"{path}/pipeline"),
                    document=spark.read.parquet(f"{path}/document/table"))


def _run_tuning(spark: SparkSession, base: str, seed: int, grid: Grid, path: str) -> None:
    rows = spl.written_split(lab.clean_labels(tables.txn_history(spark, base)), seed)
    lab.label_distribution(rows).write.mode("overwrite").parquet(f"{path}/label_distribution")
    train = rows.filter(~F.col("is_test"))
    test = rows.filter(F.col("is_test"))
    folds = stored(spark, spl.fold_assignment(train, seed=seed), "fold_history")
    fold_aucs = cross_validate(spark, folds, grid, seed)
    fold_aucs.write.mode("overwrite").parquet(f"{path}/fold_auc")
    metrics = rank_grid(spark, spark.read.parquet(f"{path}/fold_auc"), grid)
    metrics.write.mode("overwrite").parquet(f"{path}/metrics")
    best = spark.read.parquet(f"{path}/metrics").filter("best").collect()[0]
    settings = GbtSettings(max_depth=best["max_depth"], max_iter=best["max_iter"], step_size=best["step_size"],
                           seed=seed)
    train_rows = train.count()
    pipe = fit_pipeline(train, settings)
    pipe.write().overwrite().save(f"{path}/pipeline")
    scored = pipe.transform(test)
    margins = scored.select("label", gbt.native_scores(scored)["margin"].alias("margin"))
    auc = ev.exact_auc(margins.withColumn("g", F.lit(0)), ["g"], "label", "margin").collect()[0]
    tabs = export_tables(spark, pipe, 1, f"{path}/mllib")
    write_documents(render_documents(tabs), f"{path}/document", {1: "txn_gbt_tuned"})
    summary = {"train_rows": train_rows, "test_rows": test.count(), "best_max_depth": best["max_depth"],
               "best_max_iter": best["max_iter"], "best_step_size": best["step_size"], "test_auc": auc["auc"]}
    spark.createDataFrame([summary]).coalesce(1).write.mode("overwrite").json(f"{path}/summary")
    spark.createDataFrame([("done",)], "state string").coalesce(1).write.mode("overwrite").text(f"{path}/_DONE")


def train_tune_export_gbt(spark: SparkSession, base: str) -> DataFrame:
    """One row: split sizes, the chosen grid point and the holdout AUC of the refitted model."""
    tuned = tune_gbt(spark, base)
    s = tuned.summary
    return spark.createDataFrame(
        [(int(s["train_rows"]), int(s["test_rows"]), int(s["best_max_depth"]), int(s["best_max_iter"]),
          float(s["best_step_size"]), float(s["test_auc"]))],
        "train_rows bigint, test_rows bigint, best_max_depth int, best_max_iter int, best_step_size double, "
        "test_auc double",
    )


def cross_validate_grid(spark: SparkSession, base: str) -> DataFrame:
    """The 12 grid points with mean and standard deviation of fold AUCs; best marked."""
    return tune_gbt(spark, base).metrics.select("max_depth", "max_iter", "step_size", "mean_auc", "std_auc", "best")


def export_gbt_document(spark: SparkSession, base: str) -> DataFrame:
    """The model of fixed settings and its preprocessing as one PMML document over raw columns."""
    folder = run_dir(spark, "gbt_document")
    exported = export_tables(spark, fit_pipeline(clean_history(spark, base), FIXED), 1, f"{folder}/mllib")
    doc = write_documents(render_documents(exported), f"{folder}/document", {1: "txn_gbt"})
    return doc.select("doc_id", "doc_name", F.length("pmml").alias("chars"), "pmml")


def score_with_trained_model(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Score every unlabelled transaction with the tuned pipeline directly; written keyed by txn_id."""
    tuned = tune_gbt(spark, base)
    scored = tuned.pipeline.transform(tables.txn_to_score(spark, base))
    out = scored.select("txn_id", *[v.alias(k) for k, v in gbt.native_scores(scored).items()])
    path = output or f"{tuned.path}/scores"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
