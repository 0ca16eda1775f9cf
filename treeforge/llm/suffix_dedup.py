"""Find passages that repeat across documents with a sparse suffix array over words.

Only suffixes at minimisers are kept: of every ``WINDOW`` neighbouring word
positions, the one whose next ``CORE`` words hash lowest.  The content alone
selects them, so any passage of ``CORE + WINDOW - 1`` words (50) that occurs
twice has a suffix selected at the same word in both places.

A suffix whose core occurs once cannot match and is dropped early.  The others
are sorted globally by content, and each is compared with its neighbours.  A
match is extended left and right over the words around the core, and counts
when it reaches ``min_words``.  As a neighbour in one order can hide a longer
match, suffixes are sorted a second time by the words on their left.  Ties are
sorted by document, so equal suffixes spread over tasks however many there are.

Where a core has several surroundings, a partner that shares words on both
sides can stand away from the neighbours in both orders.  There, each different
surrounding also gives the hashes of all passages of ``min_words`` around its
core, and equal hashes are counted, which forms no pairs.

Defined results: null, empty and short texts have no passages; a passage that
repeats inside one document counts; repeated rows with the same id are
separate copies; documents without a repeated passage have no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, stored
from .text import find_words, gram_hashes, mix, slices, within, word_hashes

CORE, WINDOW = 32, 19
AROUND = WINDOW - 1


def minimisers(cores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Word positions whose core is the lowest of some window inside a text."""
    if len(cores) < WINDOW:
        return np.zeros(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(cores, WINDOW).argmin(axis=1)
    starts = np.flatnonzero(within(bounds, CORE + WINDOW - 1, len(lowest)))
    return np.unique(starts + lowest[starts])


def _suffixes(texts: DataFrame, kind: str) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                words = find_words(data, offsets)
                cores = gram_hashes(word_hashes(data, words), CORE)
                at = minimisers(cores, words.bounds)
                owner = np.searchsorted(words.bounds, at, "right") - 1
                yield pa.record_batch([batch.column(0).take(pa.array(owner + row)), pa.array(cores[at].view(np.int64)),
                                       pa.array((at - words.bounds[owner]).astype(np.int32))],
                                      names=["doc_id", "core", "at"])

    return texts.mapInArrow(read, f"doc_id {kind}, core long, at int")


def _surrounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each kept suffix, hashes of the words after its core and, backwards, of those before it."""
    for batch in batches:
        for row, data, offsets in slices(batch.column(1)):
            words = find_words(data, offsets)
            hashes = (word_hashes(data, words) >> np.uint64(32)).astype(">u4")
            own = batch.slice(row, len(offsets) - 1)
            kept = own.column(2)
            n = kept.value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(n)), n)
            flat = kept.flatten()
            at = flat.field("at").to_numpy() + words.bounds[owner]
            steps = np.arange(AROUND)
            # Past either end of the text stands a value that differs on every side.
            right, left = (at + CORE)[:, None] + steps, (at - 1)[:, None] - steps
            after = np.where(right < words.bounds[owner + 1][:, None], hashes[np.minimum(right, len(hashes) - 1)], 0)
            before = np.where(left >= words.bounds[owner][:, None], hashes[np.maximum(left, 0)], 0)
            width = 4 * AROUND
            yield pa.record_batch(
                [own.column(0).take(pa.array(owner)), flat.field("core"), flat.field("at"),
                 *[pa.array(np.ascontiguousarray(side.astype(">u4")).view(f"V{width}").ravel().tolist(), pa.binary())
                   for side in (after, before)]],
                names=["doc_id", "core", "at", "after", "before"])


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of words that two tables of contexts share from the core outwards."""
    return np.cumprod((a == b) & (a != 0), axis=1).sum(axis=1)


def _matches(frame: pd.DataFrame, min_words: int) -> pd.DataFrame:
    """Compare each suffix with the next; both get the longest match that is long enough."""
    core = frame["core"].to_numpy()
    after, before = (np.frombuffer(b"".join(frame[c]), ">u4").reshape(len(frame), AROUND) for c in ("after", "before"))
    right, left = _shared(after[1:], after[:-1]), _shared(before[1:], before[:-1])
    good = (core[1:] == core[:-1]) & (CORE + left + right >= min_words)
    first = np.flatnonzero(good)
    rows = np.concatenate([first, first + 1])
    left, right = np.tile(left[first], 2), np.tile(right[first], 2)
    at = frame["at"].to_numpy()[rows]
    return pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[rows], "core": core[rows],
                         "start": (at - left).astype(np.int32), "end": (at + CORE + right).astype(np.int32)})


def _neighbours(suffixes: DataFrame, order: list[str], min_words: int, kind: str) -> DataFrame:
    """Matches between neighbours in the global order, also across the borders of partitions."""
    columns = ["doc_id", "core", "at", "after", "before"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for frame in frames:
            if not len(frame):
                continue
            if last is None:
                yield frame.iloc[:1].assign(part=TaskContext.get().partitionId(), edge=0)
            frame = frame if last is None else pd.concat([last, frame], ignore_index=True)
            yield _matches(frame, min_words)
            last = frame.iloc[-1:]
        if last is not None:
            yield last.assign(part=TaskContext.get().partitionId(), edge=1)

    fields = {"doc_id": kind, "core": "long", "at": "int", "after": "binary", "before": "binary", "start": "int",
              "end": "int", "part": "int", "edge": "int"}

    def complete(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in compare(frames):
            yield frame.reindex(columns=list(fields)).astype(object).where(lambda f: f.notna(), None)

    spark = suffixes.sparkSession
    found = stored(spark, suffixes.repartitionByRange(*order).sortWithinPartitions(*order).select(columns).mapInPandas(
        complete, ", ".join(f"{name} {t}" for name, t in fields.items())), "neighbours")
    matches = found.where("edge IS NULL").select("doc_id", "core", "start", "end")
    # The first and last suffix of each partition: two rows per partition.
    edges = found.where("edge IS NOT NULL").orderBy("part", "edge").toPandas()
    if len(edges) > 2:
        across = _matches(edges.iloc[1:-1].reset_index(drop=True), min_words)
        if len(across):
            matches = matches.union(spark.createDataFrame(across, matches.schema))
    return matches


def _running(core: np.ndarray, side: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the core with the next 0 to ``AROUND`` words of one side, and how many words that side has."""
    words = np.frombuffer(b"".join(side.to_pylist()), ">u4").reshape(len(core), AROUND).astype(np.uint64)
    hashes = [mix(core)]
    for i in range(AROUND):
        hashes.append(mix(hashes[-1] + words[:, i]))
    return np.array(hashes), np.cumprod(words != 0, axis=1).sum(axis=1)


def _around_cores(places: DataFrame, min_words: int, kind: str) -> DataFrame:
    """Hashes of all passages of ``min_words`` words around the core of each row, by their words before the core."""
    more = min_words - CORE

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            core = batch.column(0).to_numpy().view(np.uint64)
            (after, n_after), (before, n_before) = (_running(core, batch.column(i)) for i in (1, 2))
            for left in range(max(0, more - AROUND), min(more, AROUND) + 1):
                rows = np.flatnonzero((n_before >= left) & (n_after >= more - left))
                passage = mix(before[left, rows] + mix(after[more - left, rows]))
                own = batch.take(pa.array(rows))
                yield pa.record_batch([pa.array(passage.view(np.int64)), pa.array(np.full(len(rows), left, np.int32)),
                                       *own.columns[3:]], names=["passage", "left", "place", "n", "first"])

    return places.select("core", "after", "before", "place", "n", "first").mapInArrow(
        read, f"passage long, left int, place long, n long, first {kind}")


def _shared_around_cores(suffixes: DataFrame, min_words: int, kind: str) -> tuple[DataFrame, DataFrame]:
    """Matches that need no neighbour, and each core with its first document where all its suffixes match."""
    spark = suffixes.sparkSession
    place = F.xxhash64("core", "after", "before").alias("place")
    places = stored(spark, suffixes.groupBy("core", "after", "before").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first")).select("*", place), "surroundings")
    # Two suffixes, or equal ones, are neighbours in any order.
    several = (F.count("*") > 1) & (F.sum("n") > 2)
    cores = stored(spark, places.groupBy("core").agg(
        several.alias("several"), F.when(~several, F.min("first")).alias("first")), "core_firsts")

    passages = _around_cores(places.join(cores.where("several").select("core"), "core", "left_semi"), min_words, kind)
    shared = passages.groupBy("passage").agg(F.sum("n").alias("n"), F.min("first").alias("first")).where("n > 1")
    # Written, so that the join can split the rows of a passage that very many places have.
    shared = stored(spark, shared.drop("n"), "shared_passages")
    # All passages hold the core, so those of a place overlap.
    found = passages.select("passage", "left", "place").join(shared, "passage").groupBy("place").agg(
        F.max("left").alias("most"), F.min("left").alias("least"), F.min("first").alias("first"))
    found = stored(spark, found, "shared_places")
    matches = suffixes.select("doc_id", "at", place).join(found, "place").select(
        "doc_id", (F.col("at") - F.col("most")).alias("start"),
        (F.col("at") - F.col("least") + min_words).alias("end"), "first")
    return matches, cores.drop("several")


def repeated_passages(docs: DataFrame, min_words: int = CORE + AROUND, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document that shares a passage: ``doc_id, first_doc_id, n_words, passages``.

    ``passages`` lists the repeated word ranges (first word, number of words);
    ``first_doc_id`` is the smallest id among the documents that share them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    selected = _suffixes(texts, kind)
    common = selected.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
    common = stored(spark, common.drop("n"), "cores")
    kept = (selected.join(common, "core", "left_semi").groupBy("doc_id")
            .agg(F.collect_set(F.struct("core", "at")).alias("kept")))
    suffixes = stored(spark, texts.join(kept, "doc_id").select("doc_id", "text", "kept").mapInArrow(
        _surrounded, f"doc_id {kind}, core long, at int, after binary, before binary"), "suffixes")

    matches = _neighbours(suffixes, ["core", "after", "before", "doc_id", "at"], min_words, kind).union(
        _neighbours(suffixes, ["core", "before", "after", "doc_id", "at"], min_words, kind))
    exact, firsts = _shared_around_cores(suffixes, min_words, kind)
    matches = matches.join(firsts, "core").select("doc_id", "start", "end", "first").union(
        exact.select("doc_id", "start", "end", "first"))
    spans = matches.groupBy("doc_id").agg(
        F.min("first").alias("first_doc_id"),
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def joined(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (span["start"] <= F.get(done, F.size(done) - 1)["end"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))

    merged = F.aggregate("spans", empty, joined)
    return (spans.select("doc_id", "first_doc_id", merged.alias("spans"))
            .select("doc_id", "first_doc_id",
                    F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).alias("n_words"),
                    F.transform("spans", lambda s: F.struct(s["start"].alias("start"),
                                                            (s["end"] - s["start"]).alias("words"))).alias("passages")))
