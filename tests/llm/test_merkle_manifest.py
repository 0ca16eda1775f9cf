"""Merkle proofs: every row leads to the root, and a changed one doesn't."""

import hashlib

import pytest
from pyspark.sql import functions as F

from treeforge.llm.merkle_manifest import fold, prove_rows, row_digest, siblings_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17}, {"b": 300, "": 1, "ä": 257, "z": 2}])
def test_roots_and_proofs(spark, sizes):
    rows = [(g, i, digest(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "source string, id long, leaf string")
    found = prove_rows(frame, "source", "id", "leaf").withColumns({
        "folded": fold(F.col("leaf"), F.col("path")), "wrong": fold(F.sha2("leaf", 256), F.col("path")),
        "siblings": siblings_digest(F.col("path"))}).collect()
    keys = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: plain_root([digest(str(g), str(i)) for i in range(sizes[g])]) for g in keys}
    root = plain_root([subroots[g] for g in keys])
    assert sorted((str(r["source"]), r["id"]) for r in found) == sorted((str(g), i) for g, i, _ in rows)
    for r in found:
        assert (r["subroot"], r["root"], r["folded"]) == (subroots[r["source"]], root, root)
        assert r["wrong"] != root
        assert r["siblings"] == digest(*[s["left"] + s["right"] for s in r["path"]])


def test_odd_rows(spark):
    """Nulls, repeated rows, columns named like inner ones, and no rows at all."""
    rows = [(None, None, None), ("a", 1, "x"), ("a", 1, "x"), ("a", None, ""), ("b", 2, "y" * 1_000_000)]
    frame = spark.createDataFrame(rows, "source string, id long, text string").selectExpr(
        "*", "1 AS tree", "2 AS low", "3 AS size", "4 AS row").withColumn("leaf", row_digest(F.col("id"), F.col("text")))
    found = prove_rows(frame, "source", "id", "leaf").collect()
    assert sorted(map(str, (r[:3] for r in found))) == sorted(map(str, rows))
    leaves = {r["leaf"] for r in found}
    assert {digest("--"), digest("1:11:x"), digest("-0:")} < leaves and len({r["root"] for r in found}) == 1
    assert prove_rows(frame.limit(0), "source", "id", "leaf").count() == 0
