"""Feature preparation: category vocabularies, mean imputation, one-hot, assembly.

Statistics are learned with DataFrame aggregations (partial aggregation on
the map side, so a hot category costs one partial count per task).  They are
then handed to MLlib's own transformers (``StringIndexerModel``,
``OneHotEncoder``, ``Imputer``, ``VectorAssembler``), which ship only the
model-sized vocabularies and means to the executors.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def category_counts(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per column and distinct non-NULL value, with its rows."""
    counts = [df.groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(c).alias("column_name"), "value", "rows") for c in columns]
    return reduce(DataFrame.unionByName, counts).filter(F.col("value").isNotNull())


def category_vocabulary(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per column and distinct non-NULL value: rows and 0-based idx.

    Order is by rows descending, ties by the value's binary UTF-8 order.
    Values are sorted globally and numbered inside each partition; what the
    partitions before hold is added, so no column has to fit in one task.
    """
    rank = [F.col("rows").desc(), F.col("value").asc()]
    ranged = category_counts(df, columns).repartitionByRange("column_name", *rank)
    # Written, since another run could draw the ranges differently.
    ranged = stored(df.sparkSession, ranged.withColumn("part", F.spark_partition_id()), "vocabulary")
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("column_name", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "column_name", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("column_name", "part").orderBy(*rank))
    return ranged.withColumn("place", place).join(parts, ["column_name", "part"]).select(
        "column_name", "value", "rows", (F.col("before") + F.col("place") - 1).cast("int").alias("idx"))


def vocabulary_labels(counts: DataFrame, columns: list[str] | tuple[str, ...]) -> dict[str, list[str]]:
    """The values of each column in the order of their idx; they are part of the model."""
    labels: dict[str, list[str]] = {c: [] for c in columns}
    for row in sorted(counts.collect(), key=lambda r: (-r["rows"], r["value"])):
        labels[row["column_name"]].append(row["value"])
    return labels


def scaled_means(df: DataFrame, values: dict[str, Column]) -> dict[str, Column]:
    """Mean of each double column as an aggregate that does not depend on the order of rows.

    Values are summed as decimals, exactly, in a unit that suits the column:
    a power of 2^64 no greater than its largest magnitude.  Usual columns have
    the unit 1.
    """
    largest = df.agg(*[F.max(F.abs(v)).alias(name) for name, v in values.items()]).first()
    means = {}
    for name, v in values.items():
        top = largest[name] if largest[name] and math.isfinite(largest[name]) else 1.0
        unit = F.lit(2.0 ** max(-1024, 64 * ((math.frexp(top)[1] - 1) // 64)))
        means[name] = F.sum((v / unit).cast("decimal(38,10)")).cast("double") / F.count(v).cast("double") * unit
    return means


def numeric_means(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Per column: mean of values neither NULL nor NaN, with used and missing counts.

    Evaluating the result fails when a column has no usable value.
    """
    aggs = []
    read = {c: F.col(c).cast("double") for c in columns}
    means = scaled_means(df, {c: F.when(v.isNotNull() & ~F.isnan(v), v) for c, v in read.items()})
    for c, v in read.items():
        usable = v.isNotNull() & ~F.isnan(v)
        aggs += [
            means[c].alias(f"{c}__mean"),
            F.count(F.when(usable, F.lit(1))).alias(f"{c}__used"),
            F.count(F.when(~usable | v.isNull(), F.lit(1))).alias(f"{c}__missing"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__used").alias("used"),
            F.col(f"{c}__missing").alias("missing"),
        )
        for c in columns
    ]))
    out = wide.select(rows.alias("r")).select("r.*")
    checked = F.when(
        F.col("used") == 0,
        F.raise_error(F.concat(F.lit("no usable value to impute column "), F.col("column_name"))),
    ).otherwise(F.col("mean"))
    return out.withColumn("mean", checked.cast("double"))


def category_indexer(labels: dict[str, list[str]], columns, suffix: str = "_idx") -> PipelineModel:
    """Index each category by its vocabulary position; unseen and NULL give k.

    One indexer per column: a multi-column indexer built from label lists of
    different lengths pads the shorter lists, which would move their
    unknown index.
    """
    return PipelineModel(stages=[
        StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=f"{c}{suffix}", handleInvalid="keep")
        for c in columns
    ])


class NominalSizes(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Mark index columns as nominal with a size but no value names.

    The indexer names each slot after its category, and MLlib's one-hot
    encoder refuses an empty name, while the empty string is a legitimate
    category.  Sizes alone are all the encoder needs.
    """

    sizes = Param(Params._dummy(), "sizes", "JSON object: index column -> number of values",
                  typeConverter=TypeConverters.toString)

    def __init__(self, sizes: dict[str, int] | None = None):
        super().__init__()
        self._setDefault(sizes="{}")
        if sizes is not None:
            self._set(sizes=json.dumps({k: int(v) for k, v in sizes.items()}, sort_keys=True))

    def _transform(self, df: DataFrame) -> DataFrame:
        for c, n in json.loads(self.getOrDefault(self.sizes)).items():
            df = df.withMetadata(c, {"ml_attr": {"type": "nominal", "num_vals": int(n), "name": c}})
        return df


def index_sizes(labels: dict[str, list[str]], columns, suffix: str = "_idx") -> NominalSizes:
    """Index columns hold k known values plus one unknown value."""
    return NominalSizes({f"{c}{suffix}": len(labels[c]) + 1 for c in columns})


def fit_one_hot(indexed: DataFrame, columns, keep_unknown: bool, suffix: str = "_ohe"):
    """One-hot over ``<c>_idx``: width k+1 with an unknown slot, or k with zeros.

    The indexer's column metadata carries the sizes, so fitting reads no data.
    """
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in columns],
        outputCols=[f"{c}{suffix}" for c in columns],
        handleInvalid="keep" if keep_unknown else "error",
        dropLast=True,
    )
    return encoder.fit(indexed)


def fit_imputer(df: DataFrame, columns, suffix: str = "_imp"):
    """Mean imputation into ``<c>_imp``; NULL and NaN are missing.

    Integer columns are read as doubles first so that the mean is not
    truncated.
    """
    cast = df.withColumns({c: F.col(c).cast("double") for c in columns})
    imputer = Imputer(inputCols=list(columns), outputCols=[f"{c}{suffix}" for c in columns], strategy="mean")
    return imputer.fit(cast)


def fit_preparation(train: DataFrame, categorical, numeric, keep_unknown: bool = True,
                    interleave: list[str] | None = None, features: str = "features") -> PipelineModel:
    """Fit the whole preprocessing on ``train`` and return it as one PipelineModel.

    Stages: index categories, one-hot, impute numbers, assemble.  The vector
    is the one-hot blocks then the imputed numbers unless ``interleave``
    gives an explicit order of assembled columns.  With ``keep_unknown`` the
    one-hot blocks have an unknown slot and the assembler keeps NaN; without
    it unseen values encode as zeros and the assembler rejects missing values.
    """
    stages = []
    prepared = train
    not_double = [c for c in numeric if dict(train.dtypes)[c] != "double"]
    if not_double:
        cast = double_cast_stage(not_double)
        stages.append(cast)
        prepared = cast.transform(prepared)
    labels = vocabulary_labels(category_counts(prepared, categorical), categorical)
    indexer = category_indexer(labels, categorical)
    sizes = index_sizes(labels, categorical)
    indexed = sizes.transform(indexer.transform(prepared))
    encoder = fit_one_hot(indexed, categorical, keep_unknown)
    imputer = fit_imputer(indexed, numeric)
    inputs = interleave or [f"{c}_ohe" for c in categorical] + [f"{c}_imp" for c in numeric]
    assembler = VectorAssembler(inputCols=inputs, outputCol=features,
                                handleInvalid="keep" if keep_unknown else "error")
    return PipelineModel(stages=stages + [indexer, sizes, encoder, imputer, assembler])


def double_cast_stage(columns):
    """An SQL stage that re-types ``columns`` as double, in place."""
    from pyspark.ml.feature import SQLTransformer

    others = ", ".join(f"`{c}`" for c in columns)
    casts = ", ".join(f"CAST(`{c}` AS DOUBLE) AS `{c}`" for c in columns)
    return SQLTransformer(statement=f"SELECT * EXCEPT ({others}), {casts} FROM __THIS__")


def indexer_labels(model) -> dict[str, list[str]]:
    """Labels in index order of every category indexer inside ``model`` (searched recursively)."""
    out: dict[str, list[str]] = {}
    if isinstance(model, StringIndexerModel):
        cols = [model.getInputCol()] if model.isSet("inputCol") else model.getInputCols()
        for c, labels in zip(cols, model.labelsArray):
            out[c] = [v for v in labels if v is not None]
    elif isinstance(model, PipelineModel):
        for stage in model.stages:
            out.update(indexer_labels(stage))
    return out


def as_arrays(df: DataFrame, columns) -> DataFrame:
    """Replace vector columns by ``array<double>`` columns."""
    return df.withColumns({c: vector_to_array(F.col(c)) for c in columns})
