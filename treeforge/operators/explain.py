"""Why a row got its score: each input's exact Shapley value.

The inputs start at neutral values and switch, one after another, to the row's
own; an input's share is the change in margin when it switches, averaged over
all orders.  Trying the orders, or all mixes of own and neutral values, takes
exponential time.  Instead, every way to end in a tree is a set of conditions
on single inputs.  A mix ends there if it uses the own value of the inputs that
only fit with it (u of them) and the neutral value of those that only fit with
that (v of them), so the end's score is shared among these inputs in closed
form: (u-1)! v! / (u+v)! to each of the former, and -u! (v-1)! / (u+v)! to each
of the latter.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..session import ship_package
from ..sources.model_tables import CollectedModels
from .vectorized import (OP_EQ, OP_GE, OP_LE, OP_LT, OP_TRUE, CompiledModel, CompiledTree, compile_model, prepare_inputs)

COMPARE = {OP_LE: np.less_equal, OP_LT: np.less, OP_GE: np.greater_equal, OP_EQ: np.equal}


def neutral_inputs(model: CompiledModel) -> np.ndarray:
    """What the input rules make of a NULL number and of a category that is not declared."""
    columns = {}
    for spec in model.inputs:
        if spec["optype"] == "continuous":
            columns[spec["name"]] = pa.array([None], pa.float64())
        else:
            columns[spec["name"]] = pa.array([max(spec["codes"], key=len, default="") + "?"])
    return prepare_inputs(model, pa.RecordBatch.from_pydict(columns or {"none": pa.array([0])}))[0]


def shares(fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Share of an end's score for an input that must be its own, and for one that must be neutral, by u and v."""
    own, neutral = np.zeros((2, fields + 1, fields + 1))
    for u in range(fields + 1):
        for v in range(fields + 1 - u):
            if u:
                own[u, v] = factorial(u - 1) * factorial(v) / factorial(u + v)
            if v:
                neutral[u, v] = -factorial(u) * factorial(v - 1) / factorial(u + v)
    return own, neutral


def explain_tree(tree: CompiledTree, x: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Shapley values of one tree for every row and input; NaN where some mix gets no score."""
    result = np.zeros(x.shape)
    to_own, to_neutral = shares(x.shape[1])

    def end(rows: np.ndarray, own: np.ndarray, neutral: np.ndarray, score: float) -> None:
        only_own, only_neutral = own & ~neutral, neutral & ~own
        u, v = only_own.sum(1), only_neutral.sum(1)
        result[rows] += score * (only_own * to_own[u, v][:, None] + only_neutral * to_neutral[u, v][:, None])
        if np.isnan(score):
            result[rows] = np.nan

    # Nodes to visit, each with the rows that some mix brings there and, by input, which value fits the way.
    everything = np.ones(x.shape, bool)
    todo = [(0, np.arange(len(x)), everything, everything)]
    while todo:
        node, rows, own, neutral = todo.pop()
        possible = (own | neutral).all(1)
        rows, own, neutral = rows[possible], own[possible], neutral[possible]
        if not len(rows):
            continue
        children = tree.order[tree.first[node]:tree.first[node] + tree.count[node]]
        last = tree.score[node] if tree.has_score[node] else np.nan
        if not len(children):
            end(rows, own, neutral, last)
            continue

        def narrowed(column: int, own_fits: np.ndarray, neutral_fits: bool) -> tuple[np.ndarray, np.ndarray]:
            narrow_own, narrow_neutral = own.copy(), neutral.copy()
            narrow_own[:, column] &= own_fits
            narrow_neutral[:, column] &= neutral_fits
            return narrow_own, narrow_neutral

        for child in children:
            if tree.op[child] == OP_TRUE:
                todo.append((child, rows, own, neutral))
                break
            column, compare = tree.col[child], COMPARE[tree.op[child]]
            value, usual = x[rows, column], base[column]
            fits, usual_fits = compare(value, tree.value[child]), compare(usual, tree.value[child])
            todo.append((child, rows, *narrowed(column, fits, usual_fits)))
            gone, usual_gone = fits, usual_fits
            if tree.null_prediction or tree.default_child:
                missing, usual_missing = np.isnan(value), np.isnan(usual)
                astray = narrowed(column, missing, usual_missing)
                if tree.default_child and tree.default[node] >= 0:
                    todo.append((tree.default[node], rows, *astray))
                else:
                    some = (astray[0] | astray[1]).all(1)
                    end(rows[some], astray[0][some], astray[1][some], np.nan)
                gone, usual_gone = fits | missing, usual_fits | usual_missing
            own, neutral = narrowed(column, ~gone, not usual_gone)
        else:
            left = (own | neutral).all(1)
            if left.any():
                end(rows[left], own[left], neutral[left], last if tree.return_last else np.nan)
    return result


def explain_batch(model: CompiledModel, base: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Contribution of every input to the margin of every row; NaN throughout a row that some mix leaves unscored."""
    x = prepare_inputs(model, batch)
    total = np.zeros(x.shape)
    for tree in model.trees:
        total += explain_tree(tree, x, base) * (tree.weight if model.combine == "weightedSum" else 1.0)
    total[np.isnan(total).any(1)] = np.nan
    return total


def explain_scores(df: DataFrame, models: CollectedModels, doc_ids: list[int], key: str) -> DataFrame:
    """``doc_id, <key>, field, contribution``: one row per model, row and input, in one pass without a shuffle."""
    spark = df.sparkSession
    ship_package(spark)
    compiled = [compile_model(models, d) for d in doc_ids]
    shipped = spark.sparkContext.broadcast([(m, neutral_inputs(m)) for m in compiled])
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField(key, df.schema[key].dataType),
                           T.StructField("field", T.StringType()), T.StructField("contribution", T.DoubleType())])

    def run(batches):
        for batch in batches:
            keys = batch.column(batch.schema.names.index(key))
            for model, base in shipped.value:
                found = explain_batch(model, base, batch)
                for i, spec in enumerate(model.inputs):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), model.doc_id)), keys, pa.array([spec["name"]] * len(keys), pa.string()),
                         pa.array(found[:, i], mask=np.isnan(found[:, i]))], names=schema.names)

    needed = sorted({spec["name"] for m in compiled for spec in m.inputs} - {key})
    return df.select(*[f"`{c}`" for c in [key, *needed]]).mapInArrow(run, schema)
