"""Which documents the quality rules keep."""

import random

from treeforge.llm.perplexity import count_grams, judge_quality

SCHEMA = "doc_id long, lang string, text string"


def test_word_rules_and_symbols(spark):
    words = [f"word{i}" for i in range(40)]
    rows = [(1, "en", " ".join(words)), (2, "en", " ".join(words[:9])), (3, "en", " ".join(words[:10])),
            (4, "en", " ".join(words[:20] + words[:5])), (5, "en", " ".join(words + words[:5])), (6, "en", "#a *b $% &|<> ^ -"),
            (7, None, None)]
    found = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    # 10 of 25 words are in repeated windows, and 10 of 45 too.
    assert {d: r["base_failed"] for d, r in found.items()} == {1: False, 2: True, 3: False, 4: True, 5: True, 6: True, 7: True}
    assert not any(r["kept"] for r in found.values() if r["base_failed"])
    assert (found[6]["n_symbols"], found[7]["n_symbols"]) == (8, 0)


def test_a_null_language_has_its_own_band(spark):
    draw = random.Random(4)
    plain = "the river runs under an old stone bridge near our small town and people walk there every warm evening".split()

    def prose() -> str:
        return " ".join(draw.sample(plain, 18) + draw.sample(plain, 18))

    def codes() -> str:
        return " ".join("".join(draw.choices("QXZJKVW0123456789#;", k=6)) for _ in range(36))

    rows = [(i, None, prose()) for i in range(60)] + [(100, None, codes())] + [(200 + i, "", codes()) for i in range(90)]
    found = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not found[100]
    assert sum(found[i] for i in range(60)) >= 55 and sum(found[200 + i] for i in range(90)) >= 85


def test_every_byte_is_a_symbol_of_its_own(spark):
    texts = ["1234", "1235", "ab.d", "ab!d", "жзий", "жзик", "1234", None]
    counts = {r["gram"]: r["n"] for r in count_grams(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    grams = [t.encode()[i:i + 4] for t in texts if t for i in range(len(t.encode()) - 3)]
    assert counts == {int.from_bytes(g): grams.count(g) for g in grams}
