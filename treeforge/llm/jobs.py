"""Corpus jobs: each applies one operator to the tables of a folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .decontaminate import find_benchmark_items
from .jaccard_join import join_similar
from .language_id import identify_languages
from .license_scan import scan_licenses
from .line_dedup import drop_repeated_lines
from .main_text import extract_main_text
from .perplexity import judge_quality
from .secret_scan import scan_secrets
from .simhash import link_fingerprints
from .source_mix import mix_sources
from .suffix_dedup import repeated_passages


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the runs of lines that an earlier document has."""
    return drop_repeated_lines(documents(spark, folder))


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word rules, perplexity and verdict of every document."""
    return judge_quality(documents(spark, folder))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(documents(spark, folder))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    The last quarter, drawn by a checksum of the id, is held out to measure
    how often the prediction is right.
    """
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, learnable=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of 50 words or more that occur more than once."""
    return repeated_passages(documents(spark, folder))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    return join_similar(documents(spark, folder))


def balance_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix at the target weights takes."""
    return mix_sources(documents(spark, folder))


def find_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also in another order."""
    return find_benchmark_items(documents(spark, folder), read_table(spark, folder, "benchmark"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return scan_secrets(documents(spark, folder))


def link_similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the component that it belongs to."""
    return link_fingerprints(documents(spark, folder))
