"""The four model tables that trainers, the PMML reader, the scorer and the
PMML writer share.  Each row carries ``doc_id``, so one set of tables holds
many models.

- models: one row per model: target, classes, how trees combine, math type,
  and the logit link's coefficient and intercept.
- fields: data fields with their input rules (replacements for missing and
  invalid values); ``usage`` is target, active, or unused by the model.
- trees: one row per tree with its weight and missing-value rules.
- nodes: one row per tree node in document pre-order, with child order,
  predicate, score and default branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MODELS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("classes", T.ArrayType(T.IntegerType())),
    T.StructField("combine", T.StringType()),
    T.StructField("math_type", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("trees", T.IntegerType()),
])

FIELDS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("optype", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("missing_value", T.StringType()),
    T.StructField("invalid_value", T.StringType()),
    T.StructField("usage", T.StringType()),
])

TREES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("missing_strategy", T.StringType()),
    T.StructField("no_true_child_strategy", T.StringType()),
    T.StructField("nodes", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
])

NODES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("parent_id", T.IntegerType()),
    T.StructField("sibling_order", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("cast_type", T.StringType()),
    T.StructField("num_value", T.DoubleType()),
    T.StructField("str_value", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("default_child", T.IntegerType()),
])


class ModelTables:
    """The four tables of one or more models."""

    def __init__(self, models: DataFrame, fields: DataFrame, trees: DataFrame, nodes: DataFrame):
        self.models = models
        self.fields = fields
        self.trees = trees
        self.nodes = nodes

    def persist(self) -> "ModelTables":
        for t in (self.models, self.fields, self.trees, self.nodes):
            t.persist()
        return self

    def collect(self) -> "CollectedModels":
        """Bring the (model-sized) tables to the driver, grouped by model."""
        return CollectedModels(
            self.models.collect(), self.fields.collect(), self.trees.collect(), self.nodes.collect()
        )


class CollectedModels:
    """Model tables on the driver, indexed by doc_id."""

    def __init__(self, models, fields, trees, nodes):
        self.models = {r["doc_id"]: r.asDict() for r in models}
        self.fields: dict[int, list[dict]] = {}
        for r in sorted(fields, key=lambda r: (r["doc_id"], r["position"])):
            self.fields.setdefault(r["doc_id"], []).append(r.asDict())
        self.trees: dict[int, list[dict]] = {}
        for r in sorted(trees, key=lambda r: (r["doc_id"], r["tree_id"])):
            self.trees.setdefault(r["doc_id"], []).append(r.asDict())
        self.nodes: dict[tuple[int, int], list[dict]] = {}
        for r in sorted(nodes, key=lambda r: (r["doc_id"], r["tree_id"], r["node_id"])):
            self.nodes.setdefault((r["doc_id"], r["tree_id"]), []).append(r.asDict())

    def doc_ids(self) -> list[int]:
        return sorted(self.models)

    def node_count(self, doc_id: int) -> int:
        return sum(len(self.nodes.get((doc_id, t["tree_id"]), [])) for t in self.trees.get(doc_id, []))

    def inputs(self, doc_id: int) -> list[dict]:
        return [f for f in self.fields.get(doc_id, []) if f["usage"] == "active"]


def transaction_fields(spark: SparkSession, labels: dict[str, list[str]], means: dict[str, float],
                       missing_category: str | None, doc_id: int = 0,
                       categorical=("merchant", "channel"), numeric=("amount", "age", "days"),
                       label: str = "label", unknown: str = "__unknown") -> DataFrame:
    """The fields table of a model over raw categorical and numeric columns."""
    rows = []
    pos = 0
    for c in categorical:
        rows.append((doc_id, pos, c, "categorical", "string", list(labels[c]), missing_category, unknown, "active"))
        pos += 1
    for c in numeric:
        rows.append((doc_id, pos, c, "continuous", "double", None, number_text(means[c]), None, "active"))
        pos += 1
    rows.append((doc_id, pos, label, "categorical", "integer", ["0", "1"], None, None, "target"))
    return spark.createDataFrame(rows, FIELDS)


def number_text(value: float | None) -> str | None:
    """Shortest decimal text that reads back as the same double."""
    if value is None:
        return None
    return repr(float(value))
