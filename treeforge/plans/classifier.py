"""Second-order boosted trees as stages of a Spark ML pipeline.

The estimator takes raw columns: it learns vocabularies, means and trees
together.  The fitted model keeps all of them as one PMML document in a
parameter, so saving the stage, alone or inside a pipeline, saves everything,
and a loaded copy gives exactly the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import LABEL, TRANSACTIONS, BoostSettings
from ..operators import boosting as bst
from ..operators import labels as lab
from ..operators import split as spl
from ..operators.vectorized import compile_model, score_batch
from ..session import run_dir, ship_package, stored
from ..sources import tables
from ..sources.model_tables import CollectedModels
from ..sources.pmml_reader import parse_document
from ..sources.pmml_writer import render_documents
from .second_order import _transaction_data, export_model

DEFAULTS = BoostSettings()
OUTPUTS = ["probability_1", "prediction"]


def read_model(text: str) -> CollectedModels:
    """The model tables of one document, on the driver; its id is 0."""
    parsed, out = parse_document(text), CollectedModels([], [], [], [])
    out.models, out.fields, out.trees = {0: parsed["model"]}, {0: parsed["fields"]}, {0: parsed["trees"]}
    for node in parsed["nodes"]:
        out.nodes.setdefault((0, node["tree_id"]), []).append(node)
    return out


class SecondOrderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability_1`` and ``prediction`` (1.0 above a half, else 0.0) to rows with the raw input columns.

    Every row gets a score: missing numbers take the mean of training, and
    missing or unseen categories count as unknown.  Columns of these names are
    replaced, and all others stay.
    """

    document = Param(Params._dummy(), "document", "PMML text of preprocessing and trees", TypeConverters.toString)

    def __init__(self, document: str | None = None):
        super().__init__()
        if document is not None:
            self._set(document=document)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        rows = dataset.drop(*OUTPUTS)
        model = dataset.sparkSession.sparkContext.broadcast(compile_model(read_model(self.getOrDefault(self.document)), 0))
        schema = T.StructType([*rows.schema.fields, *(T.StructField(c, T.DoubleType()) for c in OUTPUTS)])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, _, likely, predicted = score_batch(model.value, batch)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(likely), pa.array(predicted)], schema.names)

        return rows.mapInArrow(score, schema)


class SecondOrderClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits preprocessing and second-order trees on raw columns and a 0/1 label; rows without a label are left out."""

    categorical = Param(Params._dummy(), "categorical", "category columns", TypeConverters.toListString)
    numeric = Param(Params._dummy(), "numeric", "number columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    rounds = Param(Params._dummy(), "rounds", "number of trees, at most", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth of each tree, at most", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "share of each tree's step that is taken", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, categorical=None, numeric=None, labelCol=None, rounds=None, maxDepth=None, stepSize=None):
        super().__init__()
        self._setDefault(categorical=list(TRANSACTIONS.categorical), numeric=list(TRANSACTIONS.numeric), labelCol=LABEL,
                         rounds=DEFAULTS.rounds, maxDepth=DEFAULTS.max_depth, stepSize=DEFAULTS.eta)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> SecondOrderModel:
        categorical, numeric, label, rounds, depth, step = (self.getOrDefault(p) for p in (
            self.categorical, self.numeric, self.labelCol, self.rounds, self.maxDepth, self.stepSize))
        spark = dataset.sparkSession
        rows = stored(spark, dataset.where(F.col(label).isNotNull()).select(
            *categorical, *[F.col(c).cast("double").alias(c) for c in numeric],
            F.col(label).cast("int").alias("label")), "classifier_rows")
        prep, features, prepared = _transaction_data(spark, rows, rows, categorical, numeric)
        data = prepared.select("label", *[f.column for f in features], F.lit(0).alias("model"), F.lit(False).alias("is_eval"))
        trainer = bst.Trainer(data, features, [bst.ModelConfig(0, depth, step, rounds)])
        bst.train_rounds(trainer)
        trainer.release()
        exported = export_model(spark, trainer.results[0], prep, 0, categorical, numeric, keep_unknown=True)
        return SecondOrderModel(render_documents(exported).first()["pmml"])


def restore_second_order_model(spark: SparkSession, base: str) -> DataFrame:
    """Held-out transactions, scored by a fitted pipeline and by the copy that a new session loads."""
    rows = spl.written_split(lab.clean_labels(tables.txn_history(spark, base)))
    fitted, path = Pipeline(stages=[SecondOrderClassifier()]).fit(rows.where("NOT is_test")), run_dir(spark, "classifier")
    fitted.write().overwrite().save(f"{path}/model")
    first = stored(spark, fitted.transform(rows.where("is_test")), "restore_scores")
    # The new session shares nothing with this one but the files just written.
    fresh = spark.newSession()
    test = fresh.read.schema(first.schema).parquet(*first.inputFiles()).withColumnsRenamed({c: f"first_{c}" for c in OUTPUTS})
    again = PipelineModel.load(f"{path}/model").transform(test)
    return again.select("txn_id", "label", *[F.col(f"first_{c}").alias(c) for c in OUTPUTS],
                        *[F.col(c).alias(f"loaded_{c}") for c in OUTPUTS])
