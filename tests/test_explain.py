"""Shapley values against their definition: every order of switching inputs, scored by the plain evaluator."""

from itertools import permutations
from math import isclose

import numpy as np
import pytest

from treeforge.operators import explain, scoring, vectorized
from treeforge.plans import documents
from treeforge.sources import tables


def margin(model, x):
    weights = [t.weight if model.combine == "weightedSum" else 1.0 for t in model.trees]
    return sum(w * vectorized.route_tree(t, x[None, :])[0] for w, t in zip(weights, model.trees))


def by_definition(model, own, neutral):
    total, orders = np.zeros(len(own)), list(permutations(range(len(own))))
    for order in orders:
        mix = neutral.copy()
        for i in order:
            before = margin(model, mix)
            mix[i] = own[i]
            total[i] += margin(model, mix) - before
    return total / len(orders)


def check(model, x):
    base = explain.neutral_inputs(model)
    found = sum(explain.explain_tree(t, x, base) * (t.weight if model.combine == "weightedSum" else 1.0) for t in model.trees)
    for row, got in zip(x, found):
        want = by_definition(model, row, base)
        if np.isnan(want).any():
            assert np.isnan(got).any()
        else:
            assert np.allclose(got, want, atol=1e-9)


def test_equals_the_definition_on_every_document(spark, small):
    models = documents.load_documents(spark, small).collected
    df = tables.txn_to_score(spark, small)
    rows = df.orderBy("txn_id").limit(5).toArrow().combine_chunks().to_batches()[0]
    for doc_id in scoring.usable_docs(models, df.schema):
        model = vectorized.compile_model(models, doc_id)
        if len(model.trees) <= 25:
            check(model, vectorized.prepare_inputs(model, rows))


def test_contributions_add_up(spark, small):
    found = documents.explain_scores(spark, small).groupBy("doc_id", "txn_id").agg({"contribution": "sum"}).collect()
    margins = {(r["doc_id"], r["txn_id"]): r["margin"] for r in documents.score_margins(spark, small).collect()}
    assert {(r[0], r[1]) for r in found} == set(margins)
    neutral = {}
    for doc_id, txn_id, total in found:
        if total is not None:
            rest = margins[doc_id, txn_id] - total
            assert isclose(neutral.setdefault(doc_id, rest), rest, abs_tol=1e-5)
    assert neutral
