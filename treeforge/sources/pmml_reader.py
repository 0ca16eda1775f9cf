"""Read PMML 4.4 model documents into model tables.

Documents are untrusted input.  A first pass with expat checks that the text
is well-formed and looks for a document type declaration, with a default
handler installed so that no entity is ever expanded and nothing external is
fetched.  Only documents without a DTD are parsed into a tree.  Every element
and every attribute value that changes the meaning of a model is checked
against the constructs this library scores; anything else rejects the
document with a reason instead of being ignored.

Parsing runs on the executors in one ``mapInPandas`` pass over the document
table.  Each document yields a stream of tagged records (one per model,
field, tree, node, or a rejection), from which the four model tables are
projected.
"""

from __future__ import annotations

import codecs
import re
import xml.etree.ElementTree as ET
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .model_tables import FIELDS, MODELS, NODES, TREES, ModelTables

PMML_NS = "http://www.dmg.org/PMML-4_4"

NOT_WELL_FORMED = "not well-formed"
DECLARES_DTD = "declares a DTD"
UNSUPPORTED = "unsupported construct"

COMPARISONS = {"lessOrEqual", "lessThan", "greaterOrEqual", "equal"}
OPTYPES = {"categorical", "continuous"}
DATA_TYPES = {"string", "double", "float", "integer"}
MISSING_STRATEGIES = {"nullPrediction", "defaultChild"}
NO_TRUE_CHILD = {"returnLastPrediction", "returnNullPrediction"}
COMBINE = {"weightedSum", "sum"}
#: Usage of a data field outside the top-level mining schema: scoring doesn't need it.
UNUSED = "unused"


class Rejected(Exception):
    def __init__(self, reason: str, detail: str):
        super().__init__(detail)
        self.reason = reason
        self.detail = detail


def _unsupported(detail: str) -> Rejected:
    return Rejected(UNSUPPORTED, detail)


def check_text(text: str) -> None:
    """Raise Rejected unless ``text`` is well-formed XML without a DTD."""
    seen = {"dtd": False}
    parser = expat.ParserCreate()

    def on_doctype(*_args):
        seen["dtd"] = True

    parser.StartDoctypeDeclHandler = on_doctype
    # A plain default handler stops expat from expanding internal entities.
    parser.DefaultHandler = lambda _data: None
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    try:
        parser.Parse(text, True)
    except expat.ExpatError as err:
        raise Rejected(NOT_WELL_FORMED, f"line {err.lineno}, column {err.offset}: {expat.errors.messages[err.code]}")
    if seen["dtd"]:
        raise Rejected(DECLARES_DTD, "document type declarations are not accepted")


def _local(tag: str) -> str:
    if tag.startswith("{"):
        ns, _, name = tag[1:].partition("}")
        if ns != PMML_NS:
            raise _unsupported(f"element {name} in namespace {ns}")
        return name
    return tag


def _children(el, *allowed: str) -> list:
    kids = []
    for kid in el:
        name = _local(kid.tag)
        if name == "Extension":
            raise _unsupported("Extension elements are not accepted")
        if name not in allowed:
            raise _unsupported(f"element {name} inside {_local(el.tag)}")
        kids.append((name, kid))
    return kids


def _one(kids, name: str, where: str):
    found = [k for n, k in kids if n == name]
    if len(found) != 1:
        raise _unsupported(f"{where} needs exactly one {name}, has {len(found)}")
    return found[0]


def _number(text: str | None, what: str) -> float:
    try:
        return float(text)
    except (TypeError, ValueError):
        raise _unsupported(f"{what} is not a number: {text!r}")


def _attr_in(el, name: str, allowed: set, default=None):
    value = el.get(name, default)
    if value is not None and value not in allowed:
        raise _unsupported(f"{_local(el.tag)} {name}={value!r}")
    return value


def _check_true_segment(seg) -> list:
    kids = list(seg)
    if not kids or _local(kids[0].tag) != "True":
        raise _unsupported("segments must be selected by True")
    return [(_local(k.tag), k) for k in kids[1:]]


def parse_document(text: str) -> dict:
    """Parse one document; returns model, fields, trees and nodes as dicts.

    Raises Rejected with a reason when the document cannot be accepted.
    """
    check_text(text)
    root = ET.fromstring(text)
    if _local(root.tag) != "PMML":
        raise _unsupported(f"root element {_local(root.tag)}")
    if root.get("version") != "4.4":
        raise _unsupported(f"PMML version {root.get('version')!r}")
    top = _children(root, "Header", "DataDictionary", "MiningModel", "TreeModel", "RegressionModel",
                    "NeuralNetwork", "TransformationDictionary", "GeneralRegressionModel",
                    "SupportVectorMachineModel", "NaiveBayesModel", "Scorecard", "ClusteringModel")
    for name, _ in top:
        if name not in ("Header", "DataDictionary", "MiningModel"):
            raise _unsupported(f"model type {name}")
    dictionary = _one(top, "DataDictionary", "PMML")
    model = _one(top, "MiningModel", "PMML")

    fields = []
    for pos, (name, df_el) in enumerate(_children(dictionary, "DataField")):
        optype = _attr_in(df_el, "optype", OPTYPES)
        dtype = _attr_in(df_el, "dataType", DATA_TYPES)
        if optype is None or dtype is None or df_el.get("name") is None:
            raise _unsupported("data fields need name, optype and dataType")
        values = []
        for vname, v in _children(df_el, "Value"):
            if v.get("property", "valid") != "valid":
                raise _unsupported(f"value property {v.get('property')!r}")
            values.append(v.get("value"))
        fields.append({"position": pos, "name": df_el.get("name"), "optype": optype, "data_type": dtype,
                       "categories": values or None, "missing_value": None, "invalid_value": None,
                       "usage": UNUSED})
    by_name = {f["name"]: f for f in fields}

    if model.get("functionName") != "classification":
        raise _unsupported(f"top model functionName={model.get('functionName')!r}")
    mkids = _children(model, "MiningSchema", "Output", "Segmentation", "LocalTransformations")
    if any(n == "LocalTransformations" for n, _ in mkids):
        raise _unsupported("top-level transformations")
    schema = _one(mkids, "MiningSchema", "MiningModel")
    target = None
    for _, mf in _children(schema, "MiningField"):
        name = mf.get("name")
        if name not in by_name:
            raise _unsupported(f"mining field {name!r} is not a data field")
        usage = _attr_in(mf, "usageType", {"target", "active", "predicted"}, "active")
        by_name[name]["usage"] = "active"
        if usage in ("target", "predicted"):
            target = name
            by_name[name]["usage"] = "target"
        _attr_in(mf, "missingValueTreatment", {"asMean", "asMode", "asMedian", "asValue", "asIs"})
        _attr_in(mf, "invalidValueTreatment", {"asValue", "asIs", "returnInvalid", "asMissing"})
        by_name[name]["missing_value"] = mf.get("missingValueReplacement")
        by_name[name]["invalid_value"] = mf.get("invalidValueReplacement")
        if mf.get("invalidValueTreatment") == "asMissing":
            raise _unsupported("invalidValueTreatment asMissing")
    if target is None:
        raise _unsupported("no target field")
    tfield = by_name[target]
    if not tfield["categories"] or len(tfield["categories"]) != 2:
        raise _unsupported("the target must have two classes")
    try:
        classes = [int(v) for v in tfield["categories"]]
    except ValueError:
        raise _unsupported("target classes must be integers")
    if any(n == "Output" for n, _ in mkids):
        _check_output(_one(mkids, "Output", "MiningModel"), classes)

    # Only the mining schema's fields reach the trees.
    by_name = {name: f for name, f in by_name.items() if f["usage"] != UNUSED}

    chain = _one(mkids, "Segmentation", "MiningModel")
    if chain.get("multipleModelMethod") != "modelChain":
        raise _unsupported(f"top segmentation {chain.get('multipleModelMethod')!r}")
    _attr_in(chain, "missingPredictionTreatment", {"returnMissing"})
    segs = _children(chain, "Segment")
    if len(segs) != 2:
        raise _unsupported("the model chain must hold an ensemble and a link")
    ens = _check_true_segment(segs[0][1])
    link = _check_true_segment(segs[1][1])
    if len(ens) != 1 or ens[0][0] != "MiningModel" or len(link) != 1 or link[0][0] != "RegressionModel":
        raise _unsupported("the model chain must hold a MiningModel then a RegressionModel")
    ensemble = ens[0][1]
    if ensemble.get("functionName") != "regression":
        raise _unsupported("the ensemble must be a regression")
    math = _attr_in(ensemble, "x-mathContext", {"float", "double"}, "double")
    ekids = _children(ensemble, "MiningSchema", "Output", "Segmentation")
    ens_output = None
    for n, k in ekids:
        if n == "MiningSchema":
            _check_inner_schema(k, by_name)
        elif n == "Output":
            outs = _children(k, "OutputField")
            if len(outs) != 1:
                raise _unsupported("the ensemble must output one value")
            _attr_in(outs[0][1], "feature", {"predictedValue"})
            ens_output = outs[0][1].get("name")
    seg = _one(ekids, "Segmentation", "ensemble")
    combine = _attr_in(seg, "multipleModelMethod", COMBINE)
    if combine is None:
        raise _unsupported("ensemble without a combination method")
    _attr_in(seg, "missingPredictionTreatment", {"returnMissing"})
    trees, nodes = [], []
    for tree_no, (_, s) in enumerate(_children(seg, "Segment"), start=1):
        skids = _check_true_segment(s)
        if len(skids) != 1 or skids[0][0] != "TreeModel":
            raise _unsupported("ensemble segments must hold one TreeModel")
        weight = _number(s.get("weight"), "segment weight") if s.get("weight") is not None else 1.0
        if combine == "sum" and s.get("weight") is not None and weight != 1.0:
            raise _unsupported("weights in a plain sum")
        tree, tnodes = _parse_tree(skids[0][1], tree_no, weight, by_name)
        trees.append(tree)
        nodes.extend(tnodes)

    coefficient, intercept = _parse_link(link[0][1], classes, ens_output, target)
    models = {"target": target, "classes": classes, "combine": combine, "math_type": math,
              "coefficient": coefficient, "intercept": intercept, "trees": len(trees),
              "outputs": final_outputs(root)}
    return {"model": models, "fields": fields, "trees": trees, "nodes": nodes}


def final_outputs(root) -> list[str]:
    """Names of the output fields at any level, in document order, without those marked as not final."""
    return [el.get("name") for el in root.iter(f"{{{PMML_NS}}}OutputField")
            if el.get("isFinalResult", "true").strip() not in ("false", "0")]


def _check_inner_schema(schema, by_name):
    for _, mf in _children(schema, "MiningField"):
        if mf.get("name") not in by_name:
            raise _unsupported(f"inner mining field {mf.get('name')!r} is not a data field")
        for attr in ("missingValueReplacement", "invalidValueReplacement", "missingValueTreatment",
                     "invalidValueTreatment"):
            if mf.get(attr) is not None:
                raise _unsupported("input rules inside a segment")


def _check_output(output, classes):
    for _, of in _children(output, "OutputField"):
        feature = _attr_in(of, "feature", {"probability", "transformedValue", "predictedValue"}, "predictedValue")
        kids = _children(of, "MapValues")
        if feature == "transformedValue":
            if len(kids) != 1:
                raise _unsupported("a transformed output needs one MapValues")
            mv = kids[0][1]
            mkids = _children(mv, "FieldColumnPair", "InlineTable")
            table = _one(mkids, "InlineTable", "MapValues")
            mapping = {}
            for _, row in _children(table, "row"):
                cells = {}
                for cell in row:
                    tag = cell.tag.rpartition("}")[2]
                    cells[tag] = (cell.text or "")
                col_in = _one(mkids, "FieldColumnPair", "MapValues").get("column", "").rpartition(":")[2]
                col_out = mv.get("outputColumn", "").rpartition(":")[2]
                if col_in not in cells or col_out not in cells:
                    raise _unsupported("MapValues rows must hold the paired columns")
                mapping[cells[col_in].strip()] = cells[col_out].strip()
            for c in classes:
                out = mapping.get(str(c))
                if out is None or _number(out, "mapped class") != float(c):
                    raise _unsupported("the class map must send each class to itself")
        elif kids:
            raise _unsupported("MapValues on a non-transformed output")


def _parse_link(reg, classes, ens_output, target):
    if reg.get("functionName") != "classification":
        raise _unsupported("the link must be a classification regression")
    if reg.get("normalizationMethod") != "logit":
        raise _unsupported(f"link normalizationMethod={reg.get('normalizationMethod')!r}")
    _attr_in(reg, "x-mathContext", {"float", "double"})
    kids = _children(reg, "MiningSchema", "Output", "RegressionTable")
    for n, k in kids:
        if n == "Output":
            for _, of in _children(k, "OutputField"):
                _attr_in(of, "feature", {"probability", "predictedValue"}, "predictedValue")
                if _children(of):
                    raise _unsupported("link outputs take no children")
    tables = [k for n, k in kids if n == "RegressionTable"]
    if len(tables) != 2:
        raise _unsupported("the link needs two regression tables")
    by_class = {}
    for tab in tables:
        preds = _children(tab, "NumericPredictor")
        by_class[tab.get("targetCategory")] = (tab, preds)
    positive = str(classes[1])
    negative = str(classes[0])
    if positive not in by_class or negative not in by_class:
        raise _unsupported("regression tables must name both classes")
    neg_tab, neg_preds = by_class[negative]
    if neg_preds or _number(neg_tab.get("intercept", "0"), "intercept") != 0.0:
        raise _unsupported("the class-0 regression table must be empty")
    pos_tab, pos_preds = by_class[positive]
    if len(pos_preds) != 1:
        raise _unsupported("the link needs one numeric predictor")
    pred = pos_preds[0][1]
    if ens_output is not None and pred.get("name") != ens_output:
        raise _unsupported("the link must read the ensemble output")
    if pred.get("exponent", "1") not in ("1",):
        raise _unsupported("predictor exponents")
    return _number(pred.get("coefficient"), "coefficient"), _number(pos_tab.get("intercept", "0"), "intercept")


def _parse_tree(tree_el, tree_id, weight, by_name):
    if tree_el.get("functionName") != "regression":
        raise _unsupported("trees must be regressions")
    missing = _attr_in(tree_el, "missingValueStrategy", MISSING_STRATEGIES)
    no_true = _attr_in(tree_el, "noTrueChildStrategy", NO_TRUE_CHILD)
    _attr_in(tree_el, "splitCharacteristic", {"binarySplit", "multiSplit"})
    _attr_in(tree_el, "x-mathContext", {"float", "double"})
    kids = _children(tree_el, "MiningSchema", "LocalTransformations", "Node", "Output")
    casts = {}
    for n, k in kids:
        if n == "MiningSchema":
            _check_inner_schema(k, by_name)
        elif n == "LocalTransformations":
            for _, d in _children(k, "DerivedField"):
                if d.get("dataType") != "float":
                    raise _unsupported(f"derived field type {d.get('dataType')!r}")
                refs = _children(d, "FieldRef")
                if len(refs) != 1:
                    raise _unsupported("a derived field must be one field reference")
                src = refs[0][1].get("field")
                if src not in by_name:
                    raise _unsupported(f"derived field reads unknown field {src!r}")
                casts[d.get("name")] = src
        elif n == "Output":
            raise _unsupported("tree outputs")
    root = _one(kids, "Node", "TreeModel")
    nodes, depth = _walk(root, casts, by_name, tree_id)
    tree = {"tree_id": tree_id, "weight": weight, "missing_strategy": missing, "no_true_child_strategy": no_true,
            "nodes": len(nodes), "depth": depth}
    return tree, nodes


def _walk(root, casts, by_name, tree_id) -> tuple[list[dict], int]:
    """Records of all nodes in document order, and the depth of the tree; however deep it is."""
    out, depth = [], 0
    todo = [(root, None, 0, 0)]
    while todo:
        el, parent, sibling, level = todo.pop()
        kids = _children(el, "True", "SimplePredicate", "Node", "ScoreDistribution", "False", "CompoundPredicate",
                         "SimpleSetPredicate")
        if not kids or kids[0][0] not in ("True", "SimplePredicate"):
            raise _unsupported("a node must start with a True or simple predicate")
        for n, _ in kids[1:]:
            if n != "Node":
                raise _unsupported(f"element {n} inside a node")
        pname, pred = kids[0]
        rec = {"tree_id": tree_id, "node_id": len(out), "parent_id": None if parent is None else parent["node_id"],
               "sibling_order": sibling, "op": "true", "field": None, "cast_type": None, "num_value": None,
               "str_value": None, "default_child": None,
               "score": _number(el.get("score"), "node score") if el.get("score") is not None else None}
        if pname == "SimplePredicate":
            op = _attr_in(pred, "operator", COMPARISONS)
            field = pred.get("field")
            if field in casts:
                rec["field"], rec["cast_type"] = casts[field], "float"
            elif field in by_name:
                rec["field"] = field
            else:
                raise _unsupported(f"predicate on unknown field {field!r}")
            rec["op"] = op
            if op == "equal":
                rec["str_value"] = pred.get("value")
            else:
                rec["num_value"] = _number(pred.get("value"), "split value")
        default = el.get("defaultChild")
        if default is not None and all(child.get("id") != default for _, child in kids[1:]):
            raise _unsupported(f"default child {default!r} is not a child")
        if parent is not None and el.get("id") is not None and parent["default"] == el.get("id"):
            parent["default_child"] = len(out)
        out.append(rec | {"default": default})
        depth = max(depth, level)
        todo += reversed([(child, out[-1], i, level + 1) for i, (_, child) in enumerate(kids[1:])])
    for rec in out:
        del rec["default"]
    return out, depth


# --- Spark side ---------------------------------------------------------------

RECORD = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("doc_id", T.LongType()),
     T.StructField("doc_name", T.StringType()), T.StructField("reason", T.StringType()),
     T.StructField("detail", T.StringType())]
    + [f for f in MODELS.fields if f.name != "doc_id"]
    + [f for f in FIELDS.fields if f.name != "doc_id"]
    + [f for f in TREES.fields if f.name not in ("doc_id",)]
    + [f for f in NODES.fields if f.name not in ("doc_id", "tree_id")]
    + [T.StructField("outputs", T.ArrayType(T.StringType()))]
)
# "trees" (count) is in MODELS and "nodes" (count) in TREES; names stay unique.
_RECORD_NAMES = [f.name for f in RECORD.fields]


def _records(doc_id: int, doc_name: str, text: str) -> list[dict]:
    try:
        parsed = parse_document(text)
    except Rejected as rej:
        return [{"kind": "reject", "doc_id": doc_id, "doc_name": doc_name, "reason": rej.reason,
                 "detail": rej.detail}]
    except ET.ParseError as err:
        return [{"kind": "reject", "doc_id": doc_id, "doc_name": doc_name, "reason": NOT_WELL_FORMED,
                 "detail": str(err)}]
    out = [dict(parsed["model"], kind="model", doc_id=doc_id, doc_name=doc_name)]
    out += [dict(f, kind="field", doc_id=doc_id) for f in parsed["fields"]]
    out += [dict(t, kind="tree", doc_id=doc_id) for t in parsed["trees"]]
    out += [dict(n, kind="node", doc_id=doc_id) for n in parsed["nodes"]]
    return out


def _parse_batches(batches):
    for pdf in batches:
        rows = []
        for doc_id, name, text in zip(pdf["doc_id"], pdf["doc_name"], pdf["pmml"]):
            rows.extend(_records(int(doc_id), name, text))
        # Object columns keep None as NULL (lists included) instead of NaN.
        frame = pd.DataFrame([[r.get(k) for k in _RECORD_NAMES] for r in rows], columns=_RECORD_NAMES, dtype=object)
        for col in ("doc_id", "trees", "position", "tree_id", "nodes", "depth", "node_id", "parent_id",
                    "sibling_order", "default_child"):
            frame[col] = frame[col].astype("Int64")
        yield frame


def parse_documents(docs: DataFrame) -> DataFrame:
    """One tagged record per model, field, tree and node, or one rejection, per document.

    Each task parses whole documents; a document is model-sized.
    """
    from ..session import ship_package

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "doc_name", "pmml").mapInPandas(_parse_batches, RECORD)


def document_text(content: bytes) -> str:
    """A document file's text in the encoding that its first bytes tell, UTF-8 if they don't; empty if it doesn't fit."""
    declared = re.match(rb"""<\?xml[^>]*?\sencoding\s*=\s*["']([A-Za-z0-9._-]+)""", content)
    encoding = "utf-8-sig"
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        encoding = "utf-16"
    elif declared and declared[1].lower() not in (b"utf-8", b"utf8"):
        encoding = declared[1].decode("ascii")
    try:
        return content.decode(encoding)
    except (UnicodeDecodeError, LookupError):
        return ""


def document_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, doc_name, pmml`` of the files in a folder; the name is the file's.

    A file named by a number has it as its id, any other a negative id from its name.
    Files of no bytes are passed over, as by all of Spark's file readers.
    """
    from ..session import ship_package

    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    number = F.regexp_extract("doc_name", r"^(0|[1-9][0-9]{0,17})\.[^.]*$", 1).try_cast("long")
    decode = F.pandas_udf(lambda contents: contents.map(document_text), "string")
    return files.select(name.alias("doc_name"), "content").select(
        F.coalesce(number, F.xxhash64("doc_name").bitwiseOR(F.lit(-1 << 63))).alias("doc_id"), "doc_name",
        decode("content").alias("pmml"))


def _project(records: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    return records.filter(F.col("kind") == kind).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def model_tables(records: DataFrame) -> ModelTables:
    """The four model tables of the accepted documents."""
    return ModelTables(
        _project(records, "model", MODELS),
        _project(records, "field", FIELDS),
        _project(records, "tree", TREES),
        _project(records, "node", NODES),
    )


def rejected_documents(records: DataFrame) -> DataFrame:
    """doc_id, doc_name, reason and detail of every document not accepted."""
    return records.filter(F.col("kind") == "reject").select("doc_id", "doc_name", "reason", "detail")


def declared_outputs(records: DataFrame) -> DataFrame:
    """doc_id and names of the final outputs of every accepted document."""
    return records.filter(F.col("kind") == "model").select("doc_id", "outputs")


def accepted_names(records: DataFrame) -> DataFrame:
    return records.filter(F.col("kind") == "model").select("doc_id", "doc_name")
