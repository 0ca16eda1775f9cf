"""Join documents whose sets of word n-grams have a Jaccard similarity of at least a threshold.

Equal texts are joined first and go on as one.  Each text gets MinHash values;
texts that agree in a whole band of them are candidates, and candidates that
hang together form a group.  Inside a group, pairs compare their MinHash
values step by step.  A pair is dropped as soon as the posterior probability
that it reaches the threshold falls below a tolerance; the rest are verified
exactly on their n-gram sets.

A large group is split into blocks, and every pair of blocks is a task of its
own, so neither memory nor a task grows with the group.  Only counts and a
spanning forest leave a task, never all pairs.

A pair at similarity 0.8 shares a band with probability 1 - 3e-6; higher
similarities, higher still.  Defined results: a text with fewer words than an
n-gram counts as one n-gram; a text without words (or null) is linked to
nothing but its equal texts; repeated rows with the same id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, stored
from .components import connected_components
from .text import find_words, gram_hashes, mix, range_hashes, slices, within, word_hashes

BANDS, BAND_SIZE = 32, 5
VALUES = BANDS * BAND_SIZE
#: N-grams that a block of a group holds, about.
BLOCK_GRAMS = 400_000
STEP = 32


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different word n-grams, and the range of each text."""
    words = find_words(data, offsets)
    hashes = word_hashes(data, words)
    grams = gram_hashes(hashes, size)
    inside = within(words.bounds, size, len(grams))
    grams, owner = grams[inside], words.rows()[:len(grams)][inside]
    few = np.flatnonzero((np.diff(words.bounds) > 0) & (np.diff(words.bounds) < size))
    if len(few):
        grams = np.concatenate([grams, range_hashes(hashes, words.bounds[few], words.bounds[few + 1])])
        owner = np.concatenate([owner, few])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def min_hashes(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``VALUES`` MinHash values per text; texts without n-grams get zeros."""
    result = np.zeros((len(bounds) - 1, VALUES), np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        factors = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
        for k in range(VALUES):
            result[full, k] = np.minimum.reduceat(((grams * factors[k]) >> np.uint64(32)).astype(np.uint32),
                                                  bounds[full])
    return result


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """Matches a pair needs after each step to stay, from the posterior under an even prior.

    With m of n values equal, the similarity reaches t with the probability
    that at most m of n + 1 draws succeed at chance t.
    """
    needed = []
    for n in range(STEP, VALUES + 1, STEP):
        reached, m = 0.0, -1
        while reached < tolerance:
            m += 1
            reached += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``count`` nodes is connected with."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[a], root[b])
        following = root.copy()
        np.minimum.at(following, a, least)
        np.minimum.at(following, b, least)
        following = following[following]
        if (following == root).all():
            return root
        root = following


def similar_pairs(values: np.ndarray, sets: list[np.ndarray], side: np.ndarray, threshold: float,
                  needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs at or above the threshold: inside the only side, or between side 0 and side 1."""
    left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == side.max()))
    found_a, found_b = [], []
    for start in range(0, len(left), 256):
        rows = left[start:start + 256]
        same = np.zeros((len(rows), len(right)), np.uint8)
        for k in range(STEP):
            same += values[rows, k][:, None] == values[right, k]
        a, b = np.nonzero(same >= needed[0])
        matches, a, b = same[a, b].astype(np.int64), rows[a], right[b]
        keep = a < b if side.max() == 0 else np.ones(len(a), bool)
        matches, a, b = matches[keep], a[keep], b[keep]
        for step, least in enumerate(needed[1:], 1):
            for k in range(step * STEP, (step + 1) * STEP):
                matches += values[a, k] == values[b, k]
            keep = matches >= least
            matches, a, b = matches[keep], a[keep], b[keep]
        found_a.append(a)
        found_b.append(b)
    a, b = np.concatenate(found_a), np.concatenate(found_b)

    root, exact = _roots(len(sets), a, b), np.zeros(len(a), bool)
    order = np.argsort(root[a], kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(root[a[order]])) + 1) if len(order) else []:
        members, at = np.unique(np.concatenate([a[own], b[own]]), return_inverse=True)
        row = np.repeat(np.arange(len(members)), [len(sets[m]) for m in members])
        _, gram, n = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True, return_counts=True)
        shared = n[gram] > 1
        row, gram = row[shared], np.unique(gram[shared], return_inverse=True)[1]
        common = np.zeros((len(members), len(members)), np.float32)
        order_by_gram = np.argsort(gram, kind="stable")
        row, gram = row[order_by_gram], gram[order_by_gram]
        for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
            i, j = np.searchsorted(gram, [first, first + 4096])
            table = np.zeros((len(members), 4096), np.float32)
            table[row[i:j], gram[i:j] - first] = 1
            common += table @ table.T
        both = common[at[:len(own)], at[len(own):]].astype(np.int64)
        sizes = np.array([len(sets[m]) for m in members])
        exact[own] = both >= threshold * (sizes[at[:len(own)]] + sizes[at[len(own):]] - both) - 1e-9
    return a[exact], b[exact]


def join_similar(docs: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-6,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, class_id, text_id, n_links`` for every document.

    Documents with the same ``text_id`` have equal texts.  ``n_links`` counts
    the other documents at or above the threshold, and ``class_id`` is the
    smallest id that the document is connected with through such links.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.md5(F.coalesce(text_col, F.lit(""))).alias("equal"),
                        F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(2)):
                grams, bounds = shingles(data, offsets, size)
                values = min_hashes(grams, bounds).astype(np.uint64)
                bands = np.zeros((len(values), BANDS), np.uint64)
                for k in range(BAND_SIZE):
                    bands = mix(bands ^ values[:, k::BAND_SIZE]) + np.uint64(k)
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                own = batch.slice(row, len(values))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)),
                                                 pa.array(bands.ravel().view(np.int64)))
                yield pa.record_batch([own.column(0), own.column(1), pa.array(np.diff(bounds).astype(np.int32)), lists],
                                      names=["doc_id", "equal", "n_grams", "bands"])

    signed = stored(spark, texts.mapInArrow(sign, f"doc_id {kind}, equal string, n_grams int, bands array<long>"),
                    "signatures")
    firsts = signed.groupBy("equal").agg(F.min("doc_id").alias("text_id"),
                                         F.count_distinct("doc_id").alias("copies"))
    firsts = stored(spark, firsts, "texts")

    banded = (signed.where("n_grams > 0").join(firsts.select("equal", F.col("text_id").alias("doc_id")),
                                               ["equal", "doc_id"], "left_semi")
              .select(F.col("doc_id").alias("text_id"), F.explode("bands").alias("band")))
    hubs = banded.groupBy("band").agg(F.min("text_id").alias("hub"), F.max("text_id").alias("last")).where("hub < last")
    groups = connected_components(banded.join(hubs, "band").select("text_id", "hub"))
    groups = groups.union(groups.select("root", "root").distinct())

    # Sizes of the groups say into how many blocks each is dealt.
    members = (groups.toDF("text_id", "root").join(firsts, "text_id")
               .join(signed.select(F.col("doc_id").alias("text_id"), "equal", "n_grams").distinct(),
                     ["text_id", "equal"]))
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_grams") / BLOCK_GRAMS).cast("int").alias("blocks"))
    members = members.join(blocks, "root").select(
        F.col("text_id").alias("doc_id"), "equal", "root", "copies", "blocks",
        F.pmod(F.xxhash64("text_id"), "blocks").cast("int").alias("block"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(0)):
                grams, bounds = shingles(data, offsets, size)
                values = min_hashes(grams, bounds)
                own = batch.slice(row, len(values))
                sets = [grams[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.record_batch([*own.columns[1:], pa.array([v.tobytes() for v in values]), pa.array(sets)],
                                      names=[*own.schema.names[1:], "hashes", "grams"])

    sets = texts.join(members, ["doc_id", "equal"]).select("text", "doc_id", "root", "copies", "blocks", "block")
    sets = sets.mapInArrow(read, f"doc_id {kind}, root {kind}, copies long, blocks int, block int, hashes binary, "
                                 "grams binary")
    # Each block meets every block of its group once.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = sets.withColumn("other", other).select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
        "doc_id", "copies", "hashes", "grams")
    needed = least_matches(threshold, tolerance)

    def verify(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        ids, copies = frame["doc_id"].to_numpy(), frame["copies"].to_numpy()
        values = np.frombuffer(b"".join(frame["hashes"]), np.uint32).reshape(len(frame), VALUES)
        sets = [np.frombuffer(g, np.uint64) for g in frame["grams"]]
        crossed = frame["low"][0] != frame["high"][0]
        side = (frame["block"] == frame["high"]).to_numpy(int) if crossed else np.zeros(len(frame), int)
        if crossed and len(set(side)) < 2:
            return pd.DataFrame({"text_id": ids[:0], "links": copies[:0], "near": ids[:0]})
        a, b = similar_pairs(values, sets, side, threshold, needed)
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(links)
        return pd.DataFrame({"text_id": ids[linked], "links": links[linked].astype(np.int64),
                             "near": ids[_roots(len(ids), a, b)[linked]]})

    found = stored(spark, met.groupBy("root", "low", "high").applyInPandas(
        verify, f"text_id {kind}, links long, near {kind}"), "similar")
    classes = connected_components(found.select("text_id", "near")).toDF("text_id", "class_id")
    links = found.groupBy("text_id").agg(F.sum("links").alias("links"))
    texts = firsts.join(links, "text_id", "left").join(classes, "text_id", "left").select(
        "equal", "text_id", F.coalesce("class_id", "text_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "equal").distinct().join(texts, "equal").select(
        "doc_id", "class_id", "text_id", "n_links")
