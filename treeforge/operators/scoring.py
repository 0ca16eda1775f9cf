"""Score raw rows from model tables, preprocessing included.

For each model the input rules (mean replacement, unknown-category
replacement, float narrowing) become column expressions, each tree becomes a
nested ``CASE`` expression, and the link turns the margin into class
probabilities.  Everything stays inside the JVM and inside one projection:
scoring needs no shuffle and reads only the columns the model uses.

Large ensembles do not fit in one generated method, so models above
``EXPRESSION_NODE_LIMIT`` nodes are routed through the vectorised NumPy
evaluator in :mod:`treeforge.operators.vectorized` inside ``mapInArrow``
instead.  Both paths implement the same rules and are tested against each
other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.model_tables import CollectedModels

# Models with more nodes than this are scored in Arrow batches.
EXPRESSION_NODE_LIMIT = 64

SCORE_COLUMNS = ["prediction", "probability_0", "probability_1"]
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _num(value: float) -> Column:
    return F.lit(float(value)).cast("double")


def _f32(value: float) -> Column:
    return F.lit(float(value)).cast("float")


def input_columns(models: CollectedModels, doc_id: int) -> dict[str, Column]:
    """Each input field of the model after its input rules.

    Numbers: NULL and NaN take the stored replacement (else stay NULL); in
    float-math models the result is narrowed to float32.  Categories: a
    declared value is kept exactly, another non-NULL value becomes the
    invalid-value replacement, and NULL becomes the missing-value replacement
    if there is one.
    """
    model = models.models[doc_id]
    out = {}
    for f in models.inputs(doc_id):
        name = f["name"]
        src = F.col(f"`{name}`")
        if f["optype"] == "continuous":
            v = src.cast("double")
            missing = v.isNull() | F.isnan(v)
            fill = _num(float(f["missing_value"])) if f["missing_value"] is not None else F.lit(None).cast("double")
            v = F.when(missing, fill).otherwise(v)
            if model["math_type"] == "float":
                v = v.cast("float")
            out[name] = v
        else:
            s = src.cast("string")
            cats = f["categories"] or []
            invalid = F.lit(f["invalid_value"]) if f["invalid_value"] is not None else s
            missing = F.lit(f["missing_value"]) if f["missing_value"] is not None else F.lit(None).cast("string")
            known = s.isin(*cats) if cats else F.lit(False)
            out[name] = F.when(s.isNull(), missing).when(known, s).otherwise(invalid) if cats else F.coalesce(s, missing)
    return out


def _predicate(node: dict, inputs: dict[str, Column], optypes: dict[str, str]) -> tuple[Column | None, Column | None]:
    """(predicate, field-is-missing) for a node; (None, None) for True."""
    op = node["op"]
    if op == "true":
        return None, None
    value = inputs[node["field"]]
    missing = value.isNull()
    if node["cast_type"] == "float":
        value = value.cast("float")
    if op == "equal":
        if optypes.get(node["field"]) == "continuous":
            lit = _f32(float(node["str_value"])) if node["cast_type"] == "float" else _num(float(node["str_value"]))
        else:
            lit = F.lit(node["str_value"])
        return value == lit, missing
    lit = _f32(node["num_value"]) if node["cast_type"] == "float" else _num(node["num_value"])
    if op == "lessOrEqual":
        return value <= lit, missing
    if op == "lessThan":
        return value < lit, missing
    if op == "greaterOrEqual":
        return value >= lit, missing
    raise ValueError(f"unsupported operator {op}")


def tree_column(tree: dict, nodes: list[dict], inputs: dict[str, Column], optypes: dict[str, str],
                float_math: bool) -> Column:
    """The tree's score as one nested CASE expression."""
    children: dict[int, list[dict]] = {}
    for n in nodes:
        if n["parent_id"] is not None:
            children.setdefault(n["parent_id"], []).append(n)
    for kids in children.values():
        kids.sort(key=lambda k: k["sibling_order"])
    by_id = {n["node_id"]: n for n in nodes}
    strategy = tree["missing_strategy"] or "none"
    no_true = tree["no_true_child_strategy"] or "returnNullPrediction"
    dtype = "float" if float_math else "double"
    null = F.lit(None).cast(dtype)

    def score(n):
        return F.lit(float(n["score"])).cast(dtype) if n["score"] is not None else null

    def build(nid: int) -> Column:
        node = by_id[nid]
        kids = children.get(nid, [])
        if not kids:
            return score(node)
        fallback = score(node) if no_true == "returnLastPrediction" else null
        fields = {k["field"] for k in kids if k["op"] != "true"}
        default = node["default_child"]
        expr = None

        def add(cond, value):
            nonlocal expr
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)

        for kid in kids:
            pred, missing = _predicate(kid, inputs, optypes)
            if pred is None:
                add(F.lit(True), build(kid["node_id"]))
                continue
            if strategy == "nullPrediction":
                add(missing, null)
                add(pred, build(kid["node_id"]))
            elif strategy == "defaultChild" and default is not None:
                if len(fields) == 1:
                    # All children test one field: a missing value selects the default child.
                    add(F.coalesce(pred, F.lit(kid["node_id"] == default)), build(kid["node_id"]))
                else:
                    add(missing, build(default))
                    add(pred, build(kid["node_id"]))
            else:
                # No missing-value strategy: an unknown comparison is false.
                add(pred, build(kid["node_id"]))
        return expr.otherwise(fallback)

    root = [n for n in nodes if n["parent_id"] is None]
    return build(root[0]["node_id"])


def margin_column(models: CollectedModels, doc_id: int, inputs: dict[str, Column]) -> Column:
    """Ensemble margin: weighted sum (double) or plain float32 sum, in document order."""
    model = models.models[doc_id]
    float_math = model["math_type"] == "float"
    optypes = {f["name"]: f["optype"] for f in models.fields[doc_id]}
    total = None
    for tree in models.trees.get(doc_id, []):
        t = tree_column(tree, models.nodes[(doc_id, tree["tree_id"])], inputs, optypes, float_math)
        if model["combine"] == "weightedSum":
            w = float(tree["weight"]) if tree["weight"] is not None else 1.0
            term = t.cast("double") * _num(w) if w != 1.0 else t.cast("double")
            if float_math:
                term = term.cast("float")
        else:
            term = t
        total = term if total is None else total + term
        if float_math:
            total = total.cast("float")
    if total is None:
        total = F.lit(0.0)
    return total.cast("float") if float_math else total.cast("double")


def link_columns(models: CollectedModels, doc_id: int, margin: Column) -> dict[str, Column]:
    """prediction, probability_0 and probability_1 from the margin (logit link)."""
    model = models.models[doc_id]
    classes = model["classes"]
    if model["math_type"] == "float":
        x = (_f32(model["coefficient"]) * margin.cast("float") + _f32(model["intercept"])).cast("float")
        e = F.exp(-x).cast("float")
        p1 = (_f32(1.0) / (_f32(1.0) + e).cast("float")).cast("float")
        p0 = (_f32(1.0) - p1).cast("float")
    else:
        x = _num(model["intercept"]) + _num(model["coefficient"]) * margin
        p1 = _num(1.0) / (_num(1.0) + F.exp(-x))
        p0 = _num(1.0) - p1
    prediction = F.when(p1.isNull(), F.lit(None).cast("double")).when(
        p1 > p0, _num(float(classes[1]))).otherwise(_num(float(classes[0])))
    return {"prediction": prediction, "probability_0": p0.cast("double"), "probability_1": p1.cast("double")}


def missing_inputs(models: CollectedModels, doc_id: int, schema: T.StructType) -> list[str]:
    """Inputs with no column of that name or of a type that does not fit."""
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for f in models.inputs(doc_id):
        dtype = types.get(f["name"])
        if dtype is None:
            out.append(f["name"])
        elif f["optype"] == "continuous" and not isinstance(dtype, NUMERIC_TYPES):
            out.append(f["name"])
        elif f["optype"] == "categorical" and f["data_type"] == "string" and not isinstance(dtype, T.StringType):
            out.append(f["name"])
        elif f["optype"] == "categorical" and f["data_type"] != "string" and not isinstance(
                dtype, NUMERIC_TYPES + (T.StringType,)):
            out.append(f["name"])
    return sorted(out)


def usable_docs(models: CollectedModels, schema: T.StructType) -> list[int]:
    return [d for d in models.doc_ids() if not missing_inputs(models, d, schema)]


def score_with_expressions(df: DataFrame, models: CollectedModels, doc_id: int, key: str,
                           with_margin: bool = False, keep: list[str] | None = None) -> DataFrame:
    """doc_id, key, prediction, probability_0, probability_1 (and margin) for one model.

    Columns in ``keep`` are carried through unchanged.
    """
    keep = list(keep or [])
    rules = input_columns(models, doc_id)
    # Evaluate each input rule once, then route the trees over the results.
    names = {name: f"_in{i}" for i, name in enumerate(rules)}
    carried = [F.col(key)] + [F.col(c) for c in keep]
    prepared = df.select(*carried, *[rules[n].alias(a) for n, a in names.items()])
    margin = margin_column(models, doc_id, {n: F.col(a) for n, a in names.items()})
    staged = prepared.select(*carried, margin.alias("_margin"))
    link = link_columns(models, doc_id, F.col("_margin"))
    out = [F.lit(doc_id).cast("long").alias("doc_id"), F.col(key)] + [link[c].alias(c) for c in SCORE_COLUMNS]
    if with_margin:
        out.append(F.col("_margin").cast("double").alias("margin"))
    return staged.select(*out, *[F.col(c) for c in keep])


def score_models(df: DataFrame, models: CollectedModels, key: str, doc_ids: list[int] | None = None,
                 with_margin: bool = False, node_limit: int = EXPRESSION_NODE_LIMIT,
                 keep: list[str] | None = None) -> DataFrame:
    """Score ``df`` with every listed model: one row per model and input row.

    Small models become expressions; large ones share one Arrow pass.  The
    result is a union of narrow projections over the same scan, so it runs
    as one job without a shuffle.
    """
    from .vectorized import score_in_arrow

    ids = doc_ids if doc_ids is not None else usable_docs(models, df.schema)
    small = [d for d in ids if models.node_count(d) <= node_limit]
    large = [d for d in ids if models.node_count(d) > node_limit]
    parts = [score_with_expressions(df, models, d, key, with_margin, keep) for d in small]
    if large:
        parts.append(score_in_arrow(df, models, large, key, with_margin, keep))
    if not parts:
        schema = f"doc_id bigint, {key} bigint, prediction double, probability_0 double, probability_1 double"
        if with_margin:
            schema += ", margin double"
        empty = df.sparkSession.createDataFrame([], schema)
        for c in keep or []:
            empty = empty.withColumn(c, F.lit(None).cast(df.schema[c].dataType))
        return empty
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_input_rules(df: DataFrame, models: CollectedModels, doc_id: int, key: str,
                      columns: list[str]) -> DataFrame:
    """The model's inputs as its trees see them; undeclared columns are NULL."""
    inputs = input_columns(models, doc_id)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = [F.lit(doc_id).cast("long").alias("doc_id"), F.col(key)]
    for c in columns:
        dtype = "string" if isinstance(types.get(c), T.StringType) else "double"
        out.append((inputs[c].cast(dtype) if c in inputs else F.lit(None).cast(dtype)).alias(c))
    return df.select(*out)
