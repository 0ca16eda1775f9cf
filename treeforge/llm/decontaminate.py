"""Find benchmark items inside documents by greedy string tiling.

Words are runs of letters and digits, in lower case.  Seeds are runs of
``seed_words`` words that a document and an item share.  Documents are first
held against a bit map of all seeds of the benchmark, which has a fixed size,
and only places that pass are joined.  For each document and item, the longest
shared passage is marked, then the next longest among the words not yet
marked, and so on, so a passage counts however its parts were reordered.  The
item is reported when the marked words cover enough of it.

Seeds are compared by rolling Karp-Rabin hashes of 64 bits.  A shared passage
is a chain of neighbouring seeds, so its length needs no second look at the
texts.  An item with fewer words than a seed is a seed by itself, so it is found
where it stands whole.

Defined results: null and empty texts, and those without a word, share nothing; repeated items are reported once each; a repeated
document row counts once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .text import LOWER, find_words, gram_hashes, slices, within, word_hashes

MAP_BITS = 24
MARK = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _seeds(data: np.ndarray, offsets: np.ndarray, sizes: list[int]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each size: seed hashes with their text and word position, and the number of words of each text."""
    data = LOWER[data]
    words = find_words(data, offsets, MARK[data])
    hashes = word_hashes(data, words)
    for size in sizes:
        seeds = gram_hashes(hashes, size)
        at = np.flatnonzero(within(words.bounds, size, len(seeds)))
        owner = words.rows()[at]
        yield seeds[at], owner, at - words.bounds[owner], np.diff(words.bounds)


def item_seeds(items: DataFrame, size: int) -> DataFrame:
    """``item_id, seed, item_at, item_words`` of every item; one that is shorter than ``size`` has itself as seed."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                for k, (seeds, owner, at, n) in enumerate(_seeds(data, offsets, list(range(1, size + 1))), start=1):
                    own = n[owner] == k if k < size else n[owner] >= k
                    yield pa.record_batch([batch.column(0).take(pa.array(owner[own] + row)),
                                           pa.array(seeds[own].view(np.int64)), pa.array(at[own].astype(np.int32)),
                                           pa.array(n[owner[own]].astype(np.int32))],
                                          names=["item_id", "seed", "item_at", "item_words"])

    kind = items.schema[0].dataType.simpleString()
    return items.mapInArrow(read, f"item_id {kind}, seed long, item_at int, item_words int")


def seed_map(seeds: DataFrame) -> np.ndarray:
    """A bit for each seed, by its lowest ``MAP_BITS`` bits: 2 MB however large the benchmark is."""
    bit = F.col("seed").bitwiseAND((1 << MAP_BITS) - 1)
    parts = seeds.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    size = 1 << 15
    table = np.zeros((1 << MAP_BITS) + size, bool)
    for r in parts:
        # Part 1 starts at bit 1; part 0 holds bit 0 alone.
        start = (r["part"] - 1) * size + 1 if r["part"] > 0 else 0
        bits = np.unpackbits(np.frombuffer(bytes(r["bits"]), np.uint8), bitorder="little").astype(bool)
        table[start:start + size] |= bits[:len(table) - start]
    return np.packbits(table[:1 << MAP_BITS], bitorder="little")


def tile(doc_at: np.ndarray, item_at: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Longest shared passages without overlap, as (document word, item word, length), from seed pairs."""
    order = np.lexsort((item_at, doc_at - item_at))
    doc_at, item_at = np.asarray(doc_at)[order], np.asarray(item_at)[order]
    breaks = np.flatnonzero((np.diff(doc_at - item_at) != 0) | (np.diff(item_at) != 1)) + 1
    starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(doc_at)]])
    runs = [(-int(e - s + size - 1), int(doc_at[s]), int(item_at[s])) for s, e in zip(starts, ends)]
    heapq.heapify(runs)
    doc_marked, item_marked, tiles = set(), set(), []
    while runs:
        length, d, i = heapq.heappop(runs)
        free = [d + k not in doc_marked and i + k not in item_marked for k in range(-length)]
        if all(free):
            tiles.append((d, i, -length))
            doc_marked.update(range(d, d - length))
            item_marked.update(range(i, i - length))
            continue
        # What other tiles have left of this passage competes again.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.array(free, np.int8), [0]])))
        for a, b in edges.reshape(-1, 2):
            if b - a >= size:
                heapq.heappush(runs, (-int(b - a), d + int(a), i + int(a)))
    return sorted(tiles)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, coverage: float = 0.5,
                         id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                         item_text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for every document that holds enough of an item.

    ``coverage`` is the marked share of the item's words; ``tiles`` lists the
    marked passages as (document word, item word, words).
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = item_seeds(benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")),
                       seed_words)
    known = spark.sparkContext.broadcast(seed_map(items))
    sizes = sorted(r[0] for r in items.select(F.least("item_words", F.lit(seed_words))).distinct().collect())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                for seeds, owner, at, _ in _seeds(data, offsets, sizes):
                    bit = (seeds & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
                    hit = np.flatnonzero((known.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)
                    yield pa.record_batch([batch.column(0).take(pa.array(owner[hit] + row)),
                                           pa.array(seeds[hit].view(np.int64)), pa.array(at[hit].astype(np.int32))],
                                          names=["doc_id", "seed", "doc_at"])

    def cover(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tiles = [tile(np.array([p["doc_at"] for p in pairs]), np.array([p["item_at"] for p in pairs]),
                          min(seed_words, int(words))) for pairs, words in zip(frame["pairs"], frame["item_words"])]
            share = [sum(n for _, _, n in t) / words for t, words in zip(tiles, frame["item_words"])]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "item_id": frame["item_id"], "coverage": share,
                                "tiles": [[{"doc_at": d, "item_at": i, "words": n} for d, i, n in t] for t in tiles]})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind, item_kind = (x.schema[0].dataType.simpleString() for x in (texts, items))
    places = texts.mapInArrow(search, f"doc_id {kind}, seed long, doc_at int")
    pairs = places.join(items, "seed").groupBy("doc_id", "item_id").agg(
        F.max("item_words").alias("item_words"), F.collect_set(F.struct("doc_at", "item_at")).alias("pairs"))
    # Words covered by seeds bound what tiling can mark.
    likely = F.size(F.array_distinct("pairs.item_at")) * seed_words >= coverage * F.col("item_words")
    return pairs.where(likely).mapInPandas(
        cover, f"doc_id {kind}, item_id {item_kind}, coverage double, "
               "tiles array<struct<doc_at:int,item_at:int,words:int>>").where(F.col("coverage") >= coverage)
