"""Vectorised tree routing for large ensembles, run in ``mapInArrow``.

The model tables are compiled on the driver into flat NumPy arrays (one
entry per node: operator, input column, threshold or category code, score,
first child, child count, default child) and broadcast once.  Each Arrow
batch is then routed level by level: all rows of the batch step down one
level of one tree at a time, so the Python work per batch is proportional to
trees x depth x children, not to rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..sources.model_tables import CollectedModels

OP_TRUE, OP_LE, OP_LT, OP_GE, OP_EQ = 0, 1, 2, 3, 4
_OPS = {"true": OP_TRUE, "lessOrEqual": OP_LE, "lessThan": OP_LT, "greaterOrEqual": OP_GE, "equal": OP_EQ}


@dataclass
class CompiledTree:
    op: np.ndarray
    col: np.ndarray
    value: np.ndarray
    score: np.ndarray
    has_score: np.ndarray
    first: np.ndarray
    count: np.ndarray
    order: np.ndarray
    default: np.ndarray
    weight: float
    null_prediction: bool
    default_child: bool
    return_last: bool


@dataclass
class CompiledModel:
    doc_id: int
    inputs: list[dict]
    trees: list[CompiledTree]
    combine: str
    float_math: bool
    coefficient: float
    intercept: float
    classes: list[int]


def compile_model(models: CollectedModels, doc_id: int) -> CompiledModel:
    """Flatten one model's tables into arrays for vectorised routing."""
    model = models.models[doc_id]
    float_math = model["math_type"] == "float"
    inputs = []
    index = {}
    for f in models.inputs(doc_id):
        spec = dict(name=f["name"], optype=f["optype"], missing=f["missing_value"], invalid=f["invalid_value"],
                    categories=list(f["categories"] or []))
        if f["optype"] != "continuous":
            codes = {}
            for v in spec["categories"]:
                codes.setdefault(v, len(codes))
            spec["codes"] = codes
        index[f["name"]] = len(inputs)
        inputs.append(spec)
    trees = []
    for tree in models.trees.get(doc_id, []):
        nodes = models.nodes[(doc_id, tree["tree_id"])]
        n = len(nodes)
        op = np.zeros(n, np.int8)
        col = np.zeros(n, np.int32)
        value = np.zeros(n, np.float64)
        score = np.zeros(n, np.float64)
        has_score = np.zeros(n, bool)
        default = np.full(n, -1, np.int32)
        kids: dict[int, list[tuple[int, int]]] = {}
        for nd in nodes:
            i = nd["node_id"]
            op[i] = _OPS[nd["op"]]
            if nd["op"] != "true":
                spec = inputs[index[nd["field"]]]
                col[i] = index[nd["field"]]
                if nd["op"] == "equal" and spec["optype"] != "continuous":
                    value[i] = spec["codes"].setdefault(nd["str_value"], len(spec["codes"]))
                else:
                    raw = nd["num_value"] if nd["op"] != "equal" else float(nd["str_value"])
                    value[i] = np.float64(np.float32(raw)) if nd["cast_type"] == "float" else raw
            if nd["score"] is not None:
                score[i] = np.float32(nd["score"]) if float_math else nd["score"]
                has_score[i] = True
            if nd["default_child"] is not None:
                default[i] = nd["default_child"]
            if nd["parent_id"] is not None:
                kids.setdefault(nd["parent_id"], []).append((nd["sibling_order"], i))
        first = np.zeros(n, np.int32)
        count = np.zeros(n, np.int32)
        order = []
        for parent in range(n):
            ch = [i for _, i in sorted(kids.get(parent, []))]
            first[parent] = len(order)
            count[parent] = len(ch)
            order.extend(ch)
        strategy = tree["missing_strategy"]
        trees.append(CompiledTree(
            op=op, col=col, value=value, score=score, has_score=has_score, first=first, count=count,
            order=np.array(order + [0], np.int32), default=default,
            weight=float(tree["weight"]) if tree["weight"] is not None else 1.0,
            null_prediction=strategy == "nullPrediction", default_child=strategy == "defaultChild",
            return_last=(tree["no_true_child_strategy"] or "returnNullPrediction") == "returnLastPrediction",
        ))
    for spec in inputs:
        if spec["optype"] != "continuous":
            for extra in (spec["missing"], spec["invalid"]):
                if extra is not None:
                    spec["codes"].setdefault(extra, len(spec["codes"]))
    return CompiledModel(doc_id=doc_id, inputs=inputs, trees=trees, combine=model["combine"],
                         float_math=float_math, coefficient=float(model["coefficient"]),
                         intercept=float(model["intercept"]), classes=list(model["classes"]))


def prepare_inputs(model: CompiledModel, batch: pa.RecordBatch) -> np.ndarray:
    """Input matrix after the input rules; NaN marks a missing value.

    Category values become codes; a value outside the vocabulary that is not
    replaced gets a code no predicate uses.
    """
    rows = batch.num_rows
    x = np.empty((rows, max(len(model.inputs), 1)), np.float64)
    names = batch.schema.names
    for j, spec in enumerate(model.inputs):
        arr = batch.column(names.index(spec["name"]))
        if spec["optype"] == "continuous":
            v = arr.cast(pa.float64()).to_numpy(zero_copy_only=False).astype(np.float64, copy=True)
            miss = np.isnan(v)
            if spec["missing"] is not None:
                v[miss] = float(spec["missing"])
            if model.float_math:
                v = v.astype(np.float32).astype(np.float64)
            x[:, j] = v
        else:
            x[:, j] = _category_codes(spec, arr.cast(pa.string()))
    return x


def _category_codes(spec: dict, arr: pa.Array) -> np.ndarray:
    """Codes of category values after the missing and invalid replacements."""
    codes = spec["codes"]
    cats = spec["categories"]
    unknown_code = float(len(codes) + 1)
    pos = pc.index_in(arr, value_set=pa.array(cats, pa.string())) if cats else pa.nulls(len(arr), pa.int32())
    cat_codes = np.array([codes[c] for c in cats] + [0], np.float64)
    pos_np = pos.to_numpy(zero_copy_only=False)
    known = ~np.isnan(pos_np.astype(np.float64)) if pos.null_count else np.ones(len(arr), bool)
    out = np.full(len(arr), np.nan)
    safe = np.where(known, np.nan_to_num(pos_np.astype(np.float64)), len(cats)).astype(np.int64)
    out[known] = cat_codes[safe[known]]
    nulls = arr.is_null().to_numpy(zero_copy_only=False)
    if spec["missing"] is not None:
        out[nulls] = codes[spec["missing"]]
    other = ~known & ~nulls
    if other.any():
        if spec["invalid"] is not None:
            out[other] = codes[spec["invalid"]]
        else:
            raw = np.array(arr.to_pylist(), dtype=object)[other]
            out[other] = [codes.get(v, unknown_code) for v in raw]
    return out


def route_tree(tree: CompiledTree, x: np.ndarray) -> np.ndarray:
    """Score of one tree for every row; NaN where the result is missing."""
    rows = x.shape[0]
    cur = np.zeros(rows, np.int32)
    result = np.full(rows, np.nan)
    active = np.ones(rows, bool)
    idx = np.arange(rows)
    while active.any():
        nk = tree.count[cur]
        leaf = active & (nk == 0)
        if leaf.any():
            result[leaf] = np.where(tree.has_score[cur[leaf]], tree.score[cur[leaf]], np.nan)
            active &= ~leaf
        matched = np.zeros(rows, bool)
        nxt = cur.copy()
        for j in range(int(nk[active].max()) if active.any() else 0):
            pending = active & ~matched & (j < nk)
            if not pending.any():
                continue
            child = tree.order[tree.first[cur] + np.minimum(j, np.maximum(nk - 1, 0))]
            op = tree.op[child]
            val = x[idx, tree.col[child]]
            missing = np.isnan(val) & (op != OP_TRUE)
            thr = tree.value[child]
            with np.errstate(invalid="ignore"):
                hit = np.select(
                    [op == OP_TRUE, op == OP_LE, op == OP_LT, op == OP_GE, op == OP_EQ],
                    [np.ones(rows, bool), val <= thr, val < thr, val >= thr, val == thr],
                    default=False,
                )
            miss_here = pending & missing
            if miss_here.any():
                if tree.null_prediction:
                    active &= ~miss_here
                elif tree.default_child:
                    d = tree.default[cur]
                    go = miss_here & (d >= 0)
                    nxt[go] = d[go]
                    matched |= go
                    active &= ~(miss_here & (d < 0))
            take = pending & ~missing & hit & active
            nxt[take] = child[take]
            matched |= take
        stop = active & ~matched
        if stop.any():
            if tree.return_last:
                result[stop] = np.where(tree.has_score[cur[stop]], tree.score[cur[stop]], np.nan)
            active &= ~stop
        cur = nxt
    return result


def score_batch(model: CompiledModel, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(margin, probability_0, probability_1, prediction) with NaN for missing."""
    x = prepare_inputs(model, batch)
    rows = batch.num_rows
    if model.float_math:
        margin = np.zeros(rows, np.float32)
        for tree in model.trees:
            s = route_tree(tree, x).astype(np.float32)
            if model.combine == "weightedSum" and tree.weight != 1.0:
                s = (s.astype(np.float64) * tree.weight).astype(np.float32)
            margin = (margin + s).astype(np.float32)
        t = (np.float32(model.coefficient) * margin + np.float32(model.intercept)).astype(np.float32)
        e = np.exp(-t.astype(np.float64)).astype(np.float32)
        p1 = (np.float32(1.0) / (np.float32(1.0) + e)).astype(np.float32)
        p0 = (np.float32(1.0) - p1).astype(np.float32)
        margin, p0, p1 = margin.astype(np.float64), p0.astype(np.float64), p1.astype(np.float64)
    else:
        margin = np.zeros(rows, np.float64)
        for tree in model.trees:
            s = route_tree(tree, x)
            margin = margin + (s * tree.weight if tree.weight != 1.0 else s)
        with np.errstate(over="ignore"):
            p1 = 1.0 / (1.0 + np.exp(-(model.intercept + model.coefficient * margin)))
        p0 = 1.0 - p1
    pred = np.where(p1 > p0, float(model.classes[1]), float(model.classes[0]))
    pred[np.isnan(p1)] = np.nan
    return margin, p0, p1, pred


def _nullable(values: np.ndarray) -> pa.Array:
    return pa.array(values, type=pa.float64(), mask=np.isnan(values))


def score_in_arrow(df: DataFrame, models: CollectedModels, doc_ids: list[int], key: str,
                   with_margin: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Score ``df`` with several models in one ``mapInArrow`` pass.

    Columns in ``keep`` are carried through unchanged.
    """
    keep = list(keep or [])
    from ..session import ship_package

    ship_package(df.sparkSession)
    compiled = [compile_model(models, d) for d in doc_ids]
    needed = sorted({spec["name"] for m in compiled for spec in m.inputs})
    spark = df.sparkSession
    shipped = spark.sparkContext.broadcast(compiled)
    fields = [T.StructField("doc_id", T.LongType()), T.StructField(key, df.schema[key].dataType)]
    fields += [T.StructField(c, T.DoubleType()) for c in ("prediction", "probability_0", "probability_1")]
    if with_margin:
        fields.append(T.StructField("margin", T.DoubleType()))
    fields += [df.schema[c] for c in keep]
    schema = T.StructType(fields)

    def run(batches):
        ms = shipped.value
        for batch in batches:
            keys = batch.column(batch.schema.names.index(key))
            for m in ms:
                margin, p0, p1, pred = score_batch(m, batch)
                cols = [pa.array(np.full(batch.num_rows, m.doc_id, np.int64)), keys,
                        _nullable(pred), _nullable(p0), _nullable(p1)]
                if with_margin:
                    cols.append(_nullable(margin))
                cols += [batch.column(batch.schema.names.index(c)) for c in keep]
                yield pa.RecordBatch.from_arrays(cols, names=schema.names)

    wanted = [key] + [c for c in keep if c != key] + [c for c in needed if c not in keep and c != key]
    return df.select(*[f"`{c}`" for c in wanted]).mapInArrow(run, schema)
