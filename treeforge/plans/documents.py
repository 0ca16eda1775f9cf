"""Jobs over portable model documents: read, validate, profile and score."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import calibration
from ..operators import evaluation as ev
from ..operators import explain
from ..operators import labels as lab
from ..operators import scoring
from ..sources import pmml_reader, tables
from ..sources.model_tables import CollectedModels, ModelTables
from ..session import run_dir, shared_dir, stored

TXN_INPUTS = ["merchant", "channel", "amount", "age", "days"]


class DocumentSet:
    """The parsed documents of one table: records, model tables and rejections."""

    def __init__(self, docs: DataFrame):
        self.records = pmml_reader.parse_documents(docs).persist()
        self.tables: ModelTables = pmml_reader.model_tables(self.records)
        self.rejected = pmml_reader.rejected_documents(self.records)
        self._collected: CollectedModels | None = None

    @property
    def collected(self) -> CollectedModels:
        if self._collected is None:
            self._collected = self.tables.collect()
        return self._collected

    def names(self) -> dict[int, str]:
        return {r["doc_id"]: r["doc_name"] for r in pmml_reader.accepted_names(self.records).collect()}


def load_documents(spark: SparkSession, base: str) -> DocumentSet:
    return DocumentSet(tables.model_docs(spark, base))


def _write_tables(spark: SparkSession, tabs: ModelTables, path: str) -> ModelTables:
    """Write the four model tables as Parquet under ``path`` and read them back."""
    out = {}
    for name in ("models", "fields", "trees", "nodes"):
        df = getattr(tabs, name)
        df.write.mode("overwrite").parquet(f"{path}/{name}")
        out[name] = spark.read.parquet(f"{path}/{name}")
    return ModelTables(out["models"], out["fields"], out["trees"], out["nodes"])


def parse_model_documents(spark: SparkSession, base: str) -> DataFrame:
    """One row per accepted document: target, classes, combination, math type, link."""
    docs = load_documents(spark, base)
    written = _write_tables(spark, docs.tables, run_dir(spark, "model_tables"))
    return written.models


def reject_model_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that cannot be accepted, each with the first reason that applies."""
    return load_documents(spark, base).rejected


def parse_model_fields(spark: SparkSession, base: str) -> DataFrame:
    """Data fields and input rules of every accepted document."""
    usage = F.when(F.col("usage") == "target", "target").otherwise("active")
    return load_documents(spark, base).tables.fields.withColumn("usage", usage)


def parse_model_trees(spark: SparkSession, base: str) -> DataFrame:
    """Trees of every accepted document with weights and missing-value rules."""
    return load_documents(spark, base).tables.trees


def parse_model_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Every tree node of every accepted document, in pre-order."""
    return load_documents(spark, base).tables.nodes


def prediction_column(outputs: Column) -> Column:
    """The first name that tells the predicted label in any common spelling, NULL if none does."""
    def matches(name: Column) -> Column:
        low = F.lower(name)
        return low.contains("predicted") | low.isin("prediction", "predictedlabel")

    return F.try_element_at(F.filter(outputs, matches), F.lit(1))


def find_prediction_column(spark: SparkSession, base: str) -> DataFrame:
    """Final outputs of every accepted document, and which of them holds the predicted label."""
    outputs = pmml_reader.declared_outputs(load_documents(spark, base).records)
    return outputs.withColumn("prediction_column", prediction_column(F.col("outputs")))


def model_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per document, field and operator: how many predicates test it, on how many values."""
    nodes = load_documents(spark, base).tables.nodes.filter(F.col("op") != "true")
    return nodes.groupBy("doc_id", "field", "op").agg(
        F.count(F.lit(1)).alias("predicates"),
        (F.countDistinct("num_value") + F.countDistinct("str_value")).alias("distinct_values"),
    )


def _schema_rows(name: str, schema: T.StructType) -> list[tuple]:
    rows = []
    for f in schema.fields:
        numeric = isinstance(f.dataType, scoring.NUMERIC_TYPES)
        rows.append((name, f.name, numeric, isinstance(f.dataType, T.StringType)))
    return rows


def check_inputs(spark: SparkSession, fields: DataFrame, inputs: dict[str, T.StructType]) -> DataFrame:
    """For each model and input table: is every input present with a usable type?"""
    cols = spark.createDataFrame(
        [r for name, schema in inputs.items() for r in _schema_rows(name, schema)],
        "table_name string, name string, is_numeric boolean, is_string boolean",
    )
    names = spark.createDataFrame([(n,) for n in inputs], "table_name string")
    wanted = fields.filter(F.col("usage") == "active").select("doc_id", "name", "optype", "data_type")
    pairs = wanted.crossJoin(F.broadcast(names))
    joined = pairs.join(F.broadcast(cols), on=["table_name", "name"], how="left")
    fits = (
        F.when(F.col("is_numeric").isNull(), F.lit(False))
        .when(F.col("optype") == "continuous", F.col("is_numeric"))
        .when(F.col("data_type") == "string", F.col("is_string"))
        .otherwise(F.col("is_numeric") | F.col("is_string"))
    )
    per = joined.groupBy("doc_id", "table_name").agg(
        F.array_sort(F.collect_list(F.when(~fits, F.col("name")))).alias("missing_fields")
    )
    return per.select("doc_id", "table_name", (F.size("missing_fields") == 0).alias("usable"), "missing_fields")


def render_model_documents(spark: SparkSession, base: str) -> DataFrame:
    """Accepted documents written back out from their model tables, one file per model."""
    from ..sources.pmml_writer import render_documents

    docs = load_documents(spark, base)
    rendered = render_documents(docs.tables)
    folder = run_dir(spark, "rendered_documents")
    rendered.write.mode("overwrite").parquet(f"{folder}/table")
    table = spark.read.parquet(f"{folder}/table")
    table.write.mode("overwrite").partitionBy("doc_id").text(f"{folder}/files")
    return table.select("doc_id", "pmml")


def check_scoring_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Whether each accepted document can score txn_to_score and feature_rows."""
    docs = load_documents(spark, base)
    inputs = {"txn_to_score": tables.txn_to_score(spark, base).schema,
              "feature_rows": tables.feature_rows(spark, base).schema}
    return check_inputs(spark, docs.tables.fields, inputs)


def apply_input_rules(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction's inputs after each usable document's input rules."""
    docs = load_documents(spark, base)
    df = tables.txn_to_score(spark, base)
    models = docs.collected
    parts = [scoring.apply_input_rules(df, models, d, "txn_id", TXN_INPUTS)
             for d in scoring.usable_docs(models, df.schema)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_scores(df: DataFrame, path: str, partition: str = "doc_id") -> DataFrame:
    """Write scores partitioned by model; a rerun replaces that model's rows."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(partition).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.read.parquet(path)


def score_table(spark: SparkSession, docs: DocumentSet, df: DataFrame, key: str,
                with_margin: bool = False) -> DataFrame:
    """Score ``df`` with every document whose inputs it has."""
    models = docs.collected
    return scoring.score_models(df, models, key, with_margin=with_margin)


def score_transactions(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Scores of every transaction under every usable document, written as a table."""
    docs = load_documents(spark, base)
    df = tables.txn_to_score(spark, base)
    scores = score_table(spark, docs, df, "txn_id")
    # One output table per input folder: a rerun over the same input replaces its rows.
    key = hashlib.sha256(base.encode()).hexdigest()[:16]
    path = output or f"{shared_dir(spark)}/treeforge/scores/transactions/{key}"
    written = write_scores(scores, path)
    # The table may also hold scores of documents that are no longer accepted.
    current = written.where(F.col("doc_id").isin(scoring.usable_docs(docs.collected, df.schema)))
    return current.select(F.col("doc_id").cast("long").alias("doc_id"), "txn_id", *scoring.SCORE_COLUMNS)


def score_margins(spark: SparkSession, base: str) -> DataFrame:
    """Raw ensemble margin of every usable document and transaction."""
    docs = load_documents(spark, base)
    scores = score_table(spark, docs, tables.txn_to_score(spark, base), "txn_id", with_margin=True)
    return scores.select("doc_id", "txn_id", "margin")


def score_large_ensemble(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every transaction under the usable document with the most trees."""
    docs = load_documents(spark, base)
    df = tables.txn_to_score(spark, base)
    models = docs.collected
    usable = scoring.usable_docs(models, df.schema)
    biggest = max(usable, key=lambda d: (models.models[d]["trees"], models.node_count(d)))
    scores = scoring.score_models(df, models, "txn_id", doc_ids=[biggest])
    return scores.select("txn_id", *scoring.SCORE_COLUMNS)


def score_feature_rows(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every typed row under every usable document."""
    docs = load_documents(spark, base)
    return score_table(spark, docs, tables.feature_rows(spark, base), "row_id")


def evaluate_model_documents(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC of every usable document on the labelled transactions, with the rows that it can't score."""
    models = load_documents(spark, base).collected
    rows = lab.clean_labels(tables.txn_history(spark, base))
    scores = scoring.score_models(rows, models, "txn_id", with_margin=True, keep=["label"])
    # One row per document, class and margin from here on.
    counts = stored(spark, scores.groupBy("doc_id", "label", "margin").agg(F.count(F.lit(1)).alias("rows")), "margins")
    unscored = counts.groupBy("doc_id").agg(F.coalesce(F.sum(F.when(F.col("margin").isNull(), F.col("rows"))),
                                                       F.lit(0)).alias("unscored"))
    auc = ev.exact_auc(ev.usable_scores(counts, "label", "margin"), ["doc_id"], "label", "margin", rows="rows")
    return unscored.join(auc, "doc_id", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("positives", "negatives", "unscored")], "auc")


def preview_scored_rows(spark: SparkSession, base: str, rows: int = 20) -> DataFrame:
    """The first typed rows by id, beside their predictions under every usable document."""
    first = tables.feature_rows(spark, base).orderBy("row_id").limit(rows)
    scores = scoring.score_models(first, load_documents(spark, base).collected, "row_id")
    return scores.join(first, "row_id").select("doc_id", "row_id", "f1", "f2", "f3", "prediction", "probability_1")


def score_drift_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    """Per document and merchant: share of new transactions scored above 0.5 against the historical label rate."""
    new = tables.txn_to_score(spark, base).where("merchant IS NOT NULL").withColumn("name", F.col("merchant"))
    scores = scoring.score_models(new, load_documents(spark, base).collected, "txn_id", keep=["name"])
    flagged = scores.groupBy("doc_id", F.col("name").alias("merchant")).agg(
        F.count("probability_1").alias("scored"), F.avg((F.col("probability_1") > 0.5).cast("int")).alias("flagged_share"))
    history = lab.clean_labels(tables.txn_history(spark, base), columns=["merchant", "label"]).groupBy("merchant").agg(
        F.count(F.lit(1)).alias("labelled"), F.avg("label").alias("label_rate"))
    return flagged.join(history, "merchant", "left").select(
        "doc_id", "merchant", "scored", "flagged_share", F.coalesce("labelled", F.lit(0)).alias("labelled"), "label_rate",
        (F.col("flagged_share") - F.col("label_rate")).alias("drift"))


def explain_scores(spark: SparkSession, base: str) -> DataFrame:
    """How much each input raised or lowered the margin of every transaction, for every usable document."""
    models = load_documents(spark, base).collected
    df = tables.txn_to_score(spark, base)
    return explain.explain_scores(df, models, scoring.usable_docs(models, df.schema), "txn_id")


def calibrate_scores(spark: SparkSession, base: str) -> DataFrame:
    """Margins of every transaction as probabilities that match the label rates of labelled transactions."""
    models = load_documents(spark, base).collected
    labelled, new = lab.clean_labels(tables.txn_history(spark, base)), tables.txn_to_score(spark, base)
    usable = [d for d in scoring.usable_docs(models, new.schema) if not scoring.missing_inputs(models, d, labelled.schema)]
    known = scoring.score_models(labelled, models, "txn_id", usable, with_margin=True, keep=["label"])
    scores = stored(spark, scoring.score_models(new, models, "txn_id", usable, with_margin=True).select(
        "doc_id", "txn_id", "margin"), "margins")
    found = calibration.calibrate(scores, calibration.isotonic_curves(known.select("doc_id", "label", "margin")))
    return found.select("doc_id", "txn_id", "margin", "calibrated_probability_1")


def load_document_folder(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Read a folder of document files into model tables, written under ``output``, and report on each file."""
    docs = DocumentSet(pmml_reader.document_files(spark, folder))
    _write_tables(spark, docs.tables, output or run_dir(spark, "model_tables"))
    accepted = F.bool_or(F.col("kind") == "model")
    return docs.records.groupBy("doc_id").agg(
        F.max("doc_name").alias("file_name"), accepted.alias("accepted"), F.max("reason").alias("reason"),
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in ("field", "tree", "node")]).drop("doc_id")
