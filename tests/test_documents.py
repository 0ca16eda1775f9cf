"""Reading, rejecting, rendering and scoring model documents written for these tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from treeforge.operators import scoring
from treeforge.operators.vectorized import score_in_arrow
from treeforge.plans import documents
from treeforge.sources import tables

LABEL = {"position": 9, "name": "label", "optype": "categorical", "data_type": "integer",
         "categories": ["0", "1"], "missing_value": None, "invalid_value": None, "usage": "target"}


def node(nid, parent, sib, op="true", field=None, num=None, text=None, score=None, default=None, cast=None):
    return {"node_id": nid, "parent_id": parent, "sibling_order": sib, "op": op, "field": field, "cast_type": cast,
            "num_value": num, "str_value": text, "score": score, "default_child": default}


def _docs(spark, texts):
    rows = [(i + 1, f"doc{i + 1}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, doc_name string, pmml string")


def sigmoid(x):
    return 1.0 / (1.0 + math.exp(-x))


def test_render_reads_back_identically(spark, small):
    docs = documents.load_documents(spark, small)
    rendered = documents.render_model_documents(spark, small)
    again = documents.DocumentSet(rendered.withColumn("doc_name", rendered["doc_id"].cast("string")))
    for name in ("models", "fields", "trees", "nodes"):
        a = getattr(docs.tables, name)
        b = getattr(again.tables, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_expression_and_arrow_paths_agree(spark, small):
    docs = documents.load_documents(spark, small)
    models = docs.collected
    from treeforge.sources import tables
    df = tables.txn_to_score(spark, small)
    for d in scoring.usable_docs(models, df.schema):
        a = {r["txn_id"]: r for r in scoring.score_with_expressions(df, models, d, "txn_id", True).collect()}
        b = {r["txn_id"]: r for r in score_in_arrow(df, models, [d], "txn_id", True).collect()}
        assert a.keys() == b.keys()
        for k, r in a.items():
            for c in ("margin", "probability_1", "prediction"):
                x, y = r[c], b[k][c]
                assert (x is None) == (y is None) and (x is None or abs(x - y) < 1e-12), (d, k, c)


def _random_tree(rnd, depth, nid_counter, parent, sib, out):
    nid = len(out)
    op = "true" if parent is None or rnd.random() < 0.15 else rnd.choice(["lessOrEqual", "equal"])
    if op == "lessOrEqual":
        out.append(node(nid, parent, sib, op, "x", float(rnd.randint(0, 10)), score=rnd.uniform(-1, 1)))
    elif op == "equal":
        out.append(node(nid, parent, sib, op, "c", text=rnd.choice(["a", "b", "c"]), score=rnd.uniform(-1, 1)))
    else:
        out.append(node(nid, parent, sib, score=rnd.uniform(-1, 1)))
    if depth > 0:
        for s in range(rnd.randint(0, 3)):
            _random_tree(rnd, depth - 1, nid_counter, nid, s, out)
    return out


def _evaluate(nodes, row):
    """Plain recursive evaluator: first matching child wins; missing on the path gives None."""
    kids = {}
    for n in nodes:
        if n["parent_id"] is not None:
            kids.setdefault(n["parent_id"], []).append(n)

    def walk(n):
        for k in sorted(kids.get(n["node_id"], []), key=lambda k: k["sibling_order"]):
            if k["op"] == "true":
                return walk(k)
            v = row[k["field"]]
            if v is None:
                return None
            if (k["op"] == "lessOrEqual" and v <= k["num_value"]) or (k["op"] == "equal" and v == k["str_value"]):
                return walk(k)
        return n["score"]

    return walk(nodes[0])


def test_inputs_are_the_files_own_columns(spark, small, scratch):
    tables.model_docs(spark, small).write.parquet(f"{scratch}/model_docs.parquet")
    tables.feature_rows(spark, small).write.parquet(f"{scratch}/feature_rows.parquet")
    rows = tables.txn_to_score(spark, small).withColumn("region_code", F.lit(1.0)).drop("channel")
    rows.write.parquet(f"{scratch}/txn_to_score.parquet")

    def lacking(folder):
        found = documents.check_scoring_inputs(spark, folder).where("table_name = 'txn_to_score'").collect()
        return {r["doc_id"]: set(r["missing_fields"]) for r in found}

    before, after = lacking(small), lacking(scratch)
    assert any("region_code" in names for names in before.values())
    assert not any("region_code" in names for names in after.values())
    assert any("channel" in names for names in after.values()) and not any("channel" in n for n in before.values())


def test_scores_of_dropped_documents_do_not_return(spark, small, scratch):
    docs = tables.model_docs(spark, small)
    tables.txn_to_score(spark, small).limit(20).write.parquet(f"{scratch}/txn_to_score.parquet")
    docs.write.parquet(f"{scratch}/model_docs.parquet")
    first = {r["doc_id"] for r in documents.score_transactions(spark, scratch).select("doc_id").distinct().collect()}
    gone = min(first)
    docs.where(F.col("doc_id") != gone).write.mode("overwrite").parquet(f"{scratch}/model_docs.parquet")
    second = documents.score_transactions(spark, scratch)
    assert {r["doc_id"] for r in second.select("doc_id").distinct().collect()} == first - {gone}
    assert second.schema["doc_id"].dataType.simpleString() == "bigint"
