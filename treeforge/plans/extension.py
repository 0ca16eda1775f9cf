"""Continue boosting from the trees of an existing second-order document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import boosting as bst
from ..operators import labels as lab
from ..operators import scoring
from ..operators import split as spl
from ..session import run_dir, stored
from ..sources import tables
from ..sources.model_tables import NODES, TREES, CollectedModels, ModelTables
from ..sources.pmml_writer import render_documents
from .documents import DocumentSet
from .second_order import DEPTH, ETA
from .training import write_documents

ROUNDS = 20
#: How far a written document's probabilities may lie from those seen in training.
TOLERANCE = 1e-6


def document_features(rows: DataFrame, models: CollectedModels, doc_id: int) -> tuple[DataFrame, list[bst.Feature]]:
    """Rows with a document's inputs after its own input rules, as features to train on.

    A category has its place among the declared ones as code; all others share the code after them.
    """
    inputs, columns, features = scoring.input_columns(models, doc_id), {}, []
    for i, f in enumerate(models.inputs(doc_id)):
        name, column = f["name"], f"_input{i}"
        if f["optype"] == "continuous":
            columns[column] = inputs[name]
            features.append(bst.Feature(name, column))
            continue
        known = f["categories"] or []
        place = F.array_position(F.array(*[F.lit(c) for c in known]).cast("array<string>"), inputs[name])
        columns[column] = F.coalesce(F.nullif(place, F.lit(0)) - 1, F.lit(len(known))).cast("int")
        features.append(bst.Feature(name, column, True, list(known), n_slots=len(known)))
    return rows.withColumns(columns), features


def longer_document(spark: SparkSession, docs: ModelTables, models: CollectedModels, doc_id: int,
                    added: bst.BoostedModel) -> ModelTables:
    """Model tables of a document with further trees after its own."""
    last = max((t["tree_id"] for t in models.trees.get(doc_id, [])), default=0)
    coefficient = models.models[doc_id]["coefficient"]
    trees, nodes = bst.to_model_rows(added, doc_id)
    trees = spark.createDataFrame(trees, TREES).withColumn("tree_id", F.col("tree_id") + last)
    # The link multiplies the sum of all trees, so new scores are divided by its coefficient.
    nodes = spark.createDataFrame(nodes, NODES).withColumns({
        "tree_id": F.col("tree_id") + last, "score": (F.col("score") / coefficient).cast("float").cast("double")})
    own = F.col("doc_id") == doc_id
    return ModelTables(docs.models.where(own).withColumn("trees", F.lit(last + len(added.trees))), docs.fields.where(own),
                       docs.trees.where(own).unionByName(trees), docs.nodes.where(own).unionByName(nodes))


def extend_document(rows: DataFrame, docs: DocumentSet, doc_id: int, path: str, rounds: int = ROUNDS,
                    depth: int = DEPTH, eta: float = ETA) -> DataFrame:
    """``doc_id, round, train_logloss, test_auc`` while a document gets up to ``rounds`` trees more.

    Rows with ``is_test`` are measured on, the others trained on; those that
    the document gives no margin are left out of both.  The longer document is
    written under ``path`` and must give the probabilities seen in training.
    A document whose link ignores its trees stays as it is.
    """
    spark, models = rows.sparkSession, docs.collected
    model = models.models[doc_id]
    rounds = rounds if model["coefficient"] else 0
    rows = stored(spark, rows.withColumn("_row", F.monotonically_increasing_id()), "extension_rows")
    prepared, features = document_features(rows, models, doc_id)
    scored = scoring.score_models(prepared, models, "_row", [doc_id], with_margin=True,
                                  keep=["label", "is_test", *[f.column for f in features]]).where("margin IS NOT NULL")
    data = stored(spark, scored.select(
        "_row", "label", F.col("is_test").alias("is_eval"), F.lit(0).alias("model"), *[f.column for f in features],
        (model["intercept"] + model["coefficient"] * F.col("margin")).alias("log_odds")), "extension_data")
    trainer = bst.Trainer(data, features, [bst.ModelConfig(0, depth, eta, rounds)], start="log_odds")
    bst.train_rounds(trainer)

    written = write_documents(render_documents(longer_document(spark, docs.tables, models, doc_id, trainer.results[0])), path)
    again = scoring.score_models(rows, DocumentSet(written).collected, "_row", [doc_id])
    seen = trainer.margins().select("_row", bst.probability(trainer.total_margin()).alias("seen"))
    off = again.join(seen, "_row").agg(F.max(F.abs(F.col("probability_1") - F.col("seen")))).first()[0]
    if off is not None and off > TOLERANCE:
        raise RuntimeError(f"document {doc_id}: the written probabilities differ by {off} from those in training")

    rounds = list(range(trainer.round + 1))
    auc = trainer.held_out_auc(rounds).withColumnRenamed("auc", "test_auc")
    found = stored(spark, trainer.training_loss(rounds).join(auc, ["model", "round"], "left"), "extension_rounds")
    trainer.release()
    return found.select(F.lit(doc_id).cast("long").alias("doc_id"), "round", "train_logloss", "test_auc")


def extend_trained_document(spark: SparkSession, base: str) -> DataFrame:
    """Loss and AUC per round while every usable second-order document learns from the labelled transactions."""
    rows = spl.written_split(lab.clean_labels(tables.txn_history(spark, base)))
    docs, folder = DocumentSet(tables.model_docs(spark, base)), run_dir(spark, "extended_documents")
    found = spark.createDataFrame([], "doc_id bigint, round int, train_logloss double, test_auc double")
    for doc_id in scoring.usable_docs(docs.collected, rows.schema):
        if docs.collected.models[doc_id]["math_type"] == "float":
            found = found.unionByName(extend_document(rows, docs, doc_id, f"{folder}/{doc_id}"))
    return found
