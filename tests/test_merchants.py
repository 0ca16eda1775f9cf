"""Merchant spellings: known cases, and counts and choices against plain Python."""

from collections import Counter, defaultdict

from treeforge.operators.merchants import canonical_spellings, merchant_key
from treeforge.plans import merchants


def test_spellings_of_one_merchant():
    same = ["Café Straße", " café  STRASSE　", "CAFÉ\tstrasse"]
    assert len({merchant_key(n) for n in same}) == 1
    assert len({merchant_key(n) for n in ["Cafe Strasse", "Café-Strasse", same[0], "Café Strasse\x1f"]}) == 4
    assert merchant_key("") == merchant_key("  ") == ""


def test_most_frequent_spelling_wins_and_ties_go_by_bytes(spark):
    names = ["b shop", "B shop", "B  shop", "B  shop", "x", "X", "", " ", " ", None]
    found = {r["merchant"]: (r["rows"], r["canonical"]) for r in
             canonical_spellings(spark.createDataFrame([(n,) for n in names], "merchant string")).collect()}
    assert found == {"b shop": (1, "B  shop"), "B shop": (1, "B  shop"), "B  shop": (2, "B  shop"), "x": (1, "X"),
                     "X": (1, "X"), "": (1, " "), " ": (2, " ")}
    assert canonical_spellings(spark.createDataFrame([], "merchant string")).count() == 0


def test_both_feeds_are_written_with_canonical_names(spark, odd, scratch):
    mapping = {r["merchant"]: r for r in merchants.harmonize_merchants(spark, odd, scratch).collect()}
    seen, groups = Counter(), defaultdict(list)
    for feed in ("txn_history", "txn_to_score"):
        before = spark.read.parquet(f"{odd}/{feed}.parquet")
        after = spark.read.parquet(f"{scratch}/{feed}.parquet")
        assert after.columns == before.columns
        rows = before.collect()
        seen.update(r["merchant"] for r in rows if r["merchant"] is not None)
        renamed = [tuple(mapping[v]["canonical"] if c == "merchant" and v is not None else v
                         for c, v in zip(before.columns, r)) for r in rows]
        assert Counter(map(repr, renamed)) == Counter(repr(tuple(r)) for r in after.collect())
    for name in seen:
        groups[merchant_key(name)].append(name)
    assert {n: r["rows"] for n, r in mapping.items()} == seen
    for names in groups.values():
        best = min(names, key=lambda n: (-seen[n], n.encode()))
        assert {mapping[n]["canonical"] for n in names} == {best}
