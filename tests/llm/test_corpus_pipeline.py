"""The stages from documents to a training mix, on made-up documents."""

import random

import corpus_pipeline
from treeforge.llm import language_id

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = "The heaviest naturally occurring element found in large amounts on this planet is known as uranium."
SOUNDS = {"en": "thowshingardle", "fr": "éàouquelainer"}


def sentence(draw, lang, words=60):
    return " ".join("".join(draw.choices(SOUNDS[lang], k=draw.randint(3, 8))) for _ in range(words)) + "."


def made_up_documents():
    """Plain documents, then ones that a stage should drop or change."""
    draw = random.Random(3)
    rows = [(i, sentence(draw, lang), lang, f"s{i % 2}") for i, lang in enumerate(["en", "fr"] * 40)]
    repeated = "\n".join(sentence(draw, "en", 30) for _ in range(3))
    rows += [(100, None, "en", "s0"), (101, "", None, "s1"), (102, "123 456", "en", "s0"),  # in no language
             (110, rows[0][1], "en", None), (111, rows[2][1].replace(".", " more."), None, "s1"),  # near duplicates
             (120, f"{sentence(draw, 'en', 20)} {BENCHMARK}", "en", "s0"),  # holds a benchmark item
             (130, repeated, "en", "s0"), (131, f"{sentence(draw, 'en', 200)}\n{repeated}", "en", "s1")]
    return [(*r, len(r[1]) if r[1] else None) for r in rows]


def test_each_decision_takes_effect(spark, scratch):
    rows = made_up_documents()
    spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS row", "7 AS copies").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    seen, docs = {}, spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, corpus_pipeline.stored(spark, stage(spark, docs, scratch), "stage")
        seen[name] = {r["doc_id"]: r for r in docs.collect()}
        assert docs.columns == columns
    every = {r[0] for r in rows}
    assert set(seen["language ID"]) == every - {100, 101, 102}
    lines = seen["line dedup"]
    assert lines[130]["text"] == rows[-2][1] and rows[-2][1] not in lines[131]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in lines.values())
    left = set(lines) - {110, 111}
    assert set(seen["near duplicates"]) == left
    assert set(seen["decontamination"]) == left - {120}
    assert set(seen["source mix"]) <= left - {120} and all(r["copies"] in (1, 2) for r in seen["source mix"].values())


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_copies_do_not_enlarge_the_language_sample(spark):
    draw = random.Random(9)
    rows = [(sentence(draw, "en", 20), "en") for _ in range(300)]
    once = spark.createDataFrame(rows, "text string, lang string")
    copied = once.union(spark.createDataFrame([r for r in rows[:30] for _ in range(100)], once.schema))
    for docs in (once, copied):
        table, languages = language_id.training_rows(docs, 50, "text", "lang")
        assert len(table) == len(languages) == 100  # each text whole and as an excerpt
