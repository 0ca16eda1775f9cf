"""The second-order classifier as a pipeline stage: fitted, saved, loaded, and on rows with gaps."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from treeforge.operators import evaluation as ev
from treeforge.operators import labels as lab
from treeforge.plans.classifier import SecondOrderClassifier
from treeforge.sources import tables


def test_a_saved_pipeline_keeps_its_scores(spark, small, scratch):
    rows = lab.clean_labels(tables.txn_history(spark, small)).withColumn("prediction", F.lit("replaced"))
    stages = [SQLTransformer(statement="SELECT *, log1p(greatest(amount, 0D)) AS size FROM __THIS__"),
              SecondOrderClassifier(numeric=["size", "age"], rounds=10, maxDepth=3)]
    model = Pipeline(stages=stages).fit(rows)
    model.save(f"{scratch}/model")
    # Made-up rows: missing and unseen values must be scored as well.
    odd = spark.createDataFrame([(None, None, None, None), ("never seen", "x", float("nan"), float("nan"))],
                                "merchant string, channel string, amount double, age double")
    every = rows.unionByName(odd, allowMissingColumns=True)
    first, again = (m.transform(every) for m in (model, PipelineModel.load(f"{scratch}/model")))
    assert first.count() == rows.count() + 2 and first.exceptAll(again).count() == 0
    assert first.where("probability_1 IS NULL OR prediction <> IF(probability_1 > 0.5, 1D, 0D)").count() == 0
    auc = ev.exact_auc(first.where("label IS NOT NULL").withColumn("g", F.lit(0)), ["g"], "label", "probability_1")
    assert auc.first()["auc"] > 0.9


def test_settings_are_saved(spark, scratch):
    SecondOrderClassifier(rounds=7, stepSize=0.2).save(f"{scratch}/estimator")
    again = SecondOrderClassifier.load(f"{scratch}/estimator")
    assert [again.getOrDefault(p) for p in (again.rounds, again.stepSize, again.maxDepth)] == [7, 0.2, 6]
