"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in at most a few bits.

Two fingerprints that differ in 3 bits agree on at least one of any 4 blocks
of bits, so fingerprints are dealt into shards by the bits of a block, once
for each block; every link lies inside some shard.  With more fingerprints,
more and smaller blocks are cut and a shard agrees on several, which keeps
shards small.

Each shard gets a BK-tree: a child hangs on the edge that is labelled with its
Hamming distance to the parent, and by the triangle inequality a search at
distance ``d`` from a node follows only the edges ``d - radius`` to
``d + radius``.  A shard above ``SHARD_PRINTS`` fingerprints is cut into pieces
with a tree each, and every tree is sent to the searches of all pieces, so
neither a tree nor a task grows with a group of near copies.

Equal fingerprints are merged first, and a shard reports a spanning forest of
its links rather than all of them; exact copies are thus never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, stored
from .components import connected_components

BITS = 64
SHINGLE = 3
RADIUS = 3
SEED = 42
#: Fingerprints in one tree, at most.
SHARD_PRINTS = 1 << 16
#: Fingerprints of a shard when they are spread evenly, at most.
EVEN_SHARD = 1 << 12
#: Pairs of a fingerprint and a tree node that are compared at once.
STEP = 1 << 16


def fingerprint(text: str | None) -> int:
    """SimHash of a text's word shingles, repeats counted; 0 for a text without words.

    A-Z count as a-z.  A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, sizes = b" ".join(words), np.array([len(w) for w in words])
    ends = np.cumsum(sizes + 1) - 1
    last = min(SHINGLE, len(words)) - 1
    starts, ends = (ends - sizes)[:len(words) - last], ends[last:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), STEP):
        spans = zip(starts[at:at + STEP].tolist(), ends[at:at + STEP].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py()) for t in batch.column(1)], np.uint64)
        yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "print"])


class Forest:
    """BK-trees of many groups of fingerprints; tree ``g`` holds those with group number ``g``.

    Nodes are numbered level by level, and children of a node by their
    distance, so the children within a range of distances are consecutive.
    """

    def __init__(self, group: np.ndarray, prints: np.ndarray):
        self.order, edges = [], []
        left, slot = np.arange(len(prints)), group.astype(np.int64)
        count = 0
        while len(left):
            by_slot = np.argsort(slot, kind="stable")
            left, slot = left[by_slot], slot[by_slot]
            first = np.concatenate([[True], slot[1:] != slot[:-1]])
            node = count + np.cumsum(first) - 1
            distance = np.bitwise_count(prints[left] ^ prints[left[first]][node - count])
            self.order.append(left[first])
            edges.append(slot[first])
            count += int(first.sum())
            left, slot = left[~first], (node * (BITS + 1) + distance)[~first]
        #: The fingerprint at each node, and where it was given.
        self.order = np.concatenate(self.order) if self.order else np.zeros(0, np.int64)
        self.prints = prints[self.order]
        self.roots = len(edges[0]) if edges else 0
        self.edges = np.concatenate(edges[1:]) if len(edges) > 1 else np.zeros(0, np.int64)

    def within(self, group: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (place in ``prints``, place of a fingerprint in the forest) at most ``radius`` bits apart."""
        todo = [(np.arange(len(prints)), group.astype(np.int64))]
        while todo:
            ask, node = todo.pop()
            if len(ask) > STEP:
                todo.append((ask[STEP:], node[STEP:]))
                ask, node = ask[:STEP], node[:STEP]
            distance = np.bitwise_count(prints[ask] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            yield ask[near], self.order[node[near]]
            edge = node * (BITS + 1)
            low = np.searchsorted(self.edges, edge + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.edges, edge + np.minimum(distance + radius, BITS), "right") - low
            if count.any():
                begin = np.cumsum(count) - count
                child = np.arange(count.sum()) + np.repeat(low - begin, count) + self.roots
                todo.append((np.repeat(ask, count), child))


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of ``a[i]`` and ``b[i]``; a set is labelled by its first member."""
    while True:
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        apart = high != low
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(hop := label[label], label):
            label = hop


def _link_shards(radius: int):
    """Arrow function: rows of whole trees, sorted by tree, to a spanning forest of the links in each."""

    def link(rows: pa.Table) -> pa.RecordBatch:
        tree, prints, planted, asks = (c.to_numpy() for c in rows.columns)
        prints = prints.view(np.uint64)
        group = np.cumsum(np.concatenate([[0], tree[1:] != tree[:-1]]))
        # A tree that nothing was planted in has no searches either.
        number = np.cumsum(np.bincount(group[planted], minlength=group[-1] + 1) > 0) - 1
        at, ask = np.flatnonzero(planted), np.flatnonzero(asks)
        forest, label = Forest(number[group[at]], prints[at]), np.arange(len(prints))
        for a, b in forest.within(number[group[ask]], prints[ask], radius):
            label = join_labels(label, ask[a], at[b])
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.record_batch([pa.array(prints[i].view(np.int64)) for i in (linked, label[linked])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last tree of a batch may go on in the next one.
            tree = batch.column(0).to_numpy()
            cut = int(np.searchsorted(tree, tree[-1]))
            if waiting and (cut or waiting[-1].column(0)[-1].as_py() != tree[0]) \
                    and sum(b.num_rows for b in waiting) >= SHARD_PRINTS:
                yield link(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting, batch = [], batch.slice(cut)
            waiting.append(batch)
        if waiting:
            yield link(pa.Table.from_batches(waiting))

    return run


def shard_masks(count: int, radius: int) -> list[int]:
    """Masks of bits such that any two fingerprints within ``radius`` agree under one of them.

    ``count`` fingerprints, evenly spread, give at most ``EVEN_SHARD`` per value of a mask.
    """
    blocks = radius + 1
    while blocks < BITS and count >> (BITS * (blocks - radius) // blocks) > EVEN_SHARD:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def link_prints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a, b``: links between the different fingerprints ``print``, enough of them to connect what is linked."""
    masks = shard_masks(prints.count(), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed]))
                          .alias("mask", "bits"))
    large = dealt.groupBy("mask", "bits").agg(F.count("*").alias("size")).where(F.col("size") > SHARD_PRINTS)
    pieces = F.coalesce(F.ceil(F.col("size") / SHARD_PRINTS), F.lit(1))
    own = F.pmod(F.xxhash64("print"), F.col("pieces"))
    meetings = (dealt.join(large, ["mask", "bits"], "left").withColumn("pieces", pieces).withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    # Trees that share a hash by chance are one tree; distances decide on links.
    trees = meetings.select(F.xxhash64("mask", "bits", low, high).alias("tree"), "print",
                            (F.col("own") == low).alias("planted"), (F.col("own") == high).alias("asks"))
    return trees.repartition("tree").sortWithinPartitions("tree").mapInArrow(_link_shards(radius), "a long, b long")


def hex_digits(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def link_fingerprints(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs`` (``doc_id, text``).

    Fingerprints that differ in at most ``radius`` bits are linked; the
    component is named by the smallest ``doc_id`` that links lead to, the
    document's own included.  A null text has no words, and texts without
    words are linked like any others.  Repeated rows stay.  A null ``doc_id``
    never names a component unless it has no other.  Further columns are
    ignored, whatever their names, and no rows give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    prints = stored(spark, docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _fingerprints, f"doc_id {id_type}, print long"), "fingerprints")
    distinct = stored(spark, prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprints")
    links = connected_components(link_prints(distinct.select("print"), radius))
    classes = distinct.join(links.withColumnRenamed("id", "print"), "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"), "first")
    named = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(named, "root").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", hex_digits(F.col("print")).alias("fingerprint"), "component_id")
