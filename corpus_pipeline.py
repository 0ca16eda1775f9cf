"""From raw documents to a training mix, in stages.

Each stage takes the documents that the one before kept and returns those that
it keeps, in the columns of the documents table.  The last one also says how
often the mix repeats each document.

A document with a null or empty text is in no language, so the first stage
drops it.  Nulls in other columns stay; a null source is a source of its own.
Texts are read whole, however long.  Repeated rows are near duplicates of each
other with one id, and stay together.  Further columns pass through, except
one named ``copies``, which the last stage replaces.  No documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeforge.llm.decontaminate import find_benchmark_items
from treeforge.llm.jaccard_join import join_similar
from treeforge.llm.language_id import keep_identified
from treeforge.llm.line_dedup import drop_repeated_lines
from treeforge.llm.source_mix import mix_sources
from treeforge.session import stored
from treeforge.sources.tables import read_table


#: A text below this score resembles no language more than others.  On held-out documents, only
#: texts of a word or two are.
LEAST_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: those without letters, and those that resemble none."""
    return keep_identified(docs, LEAST_SCORE)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that an earlier document has, and documents of which nothing is left."""
    cleaned = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", size)
    return cleaned.where(F.length("text") > 0)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    others = join_similar(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaked = find_benchmark_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each."""
    taken = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return docs.drop("copies").join(taken, "doc_id").select(*docs.drop("copies").columns, "copies")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked_documents),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
