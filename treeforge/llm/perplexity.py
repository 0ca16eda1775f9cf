"""Quality rules with an n-gram language model: perplexity bands per language.

Spark counts the 4-grams of bytes of all texts; every byte is a symbol of its
own, so letters, digits and marks of every script tell texts apart.  From the counts come interpolated modified Kneser-Ney probabilities, kept as
sorted arrays of n-gram codes with their log probabilities.  A document's
perplexity is that of its whole text.  Each language has a lower and an upper
band around its quartiles, wider for short texts; documents outside are
rejected, as are those that fail the plain word rules.

Defined results: a null text counts as empty and fails the rules; a null
language is a language of its own; a text of under four bytes has no
perplexity and is judged by the rules alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, stored
from .text import find_words, gram_hashes, mix, range_hashes, slices, within, word_hashes

ORDER, BITS = 4, 8
#: Different 4-grams that a task keeps before it hands them on.
KEPT = 1 << 20


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the 4-grams inside each text, and the range of codes of each text."""
    count = max(0, len(data) - ORDER + 1)
    codes = np.zeros(count, np.uint32)
    for i in range(ORDER):
        codes = (codes << BITS) | data[i:i + count]
    inside = within(offsets, ORDER, count)
    return codes[inside], np.concatenate([[0], np.cumsum(np.maximum(np.diff(offsets) - ORDER + 1, 0))])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def told() -> Iterator[pa.RecordBatch]:
        for i in range(0, len(grams), 1 << 16):
            yield pa.record_batch([pa.array(x[i:i + (1 << 16)].astype(np.int64)) for x in (grams, counts)], names=["gram", "n"])

    for batch in batches:
        for _, data, offsets in slices(batch.column(0)):
            seen, n = np.unique(_codes(data, offsets)[0], return_counts=True)
            merged, at = np.unique(np.concatenate([grams, seen]), return_inverse=True)
            grams, counts = merged, np.bincount(at, np.concatenate([counts, n]), len(merged)).astype(np.int64)
            if len(grams) > KEPT:
                yield from told()
                grams, counts = grams[:0], counts[:0]
    yield from told()


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram, n`` over all rows of a one-column table of texts."""
    ship_package(texts.sparkSession)
    return texts.mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


class KneserNey:
    """Interpolated modified Kneser-Ney model over sorted n-gram codes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        tables = [(grams[order].astype(np.int64), counts[order].astype(np.float64))]
        for size in range(ORDER - 1, 0, -1):
            # Lower orders count the different symbols seen before an n-gram.
            tables.insert(0, tuple(x.astype(t) for x, t in zip(np.unique(
                tables[0][0] & ((1 << (size * BITS)) - 1), return_counts=True), (np.int64, np.float64))))
        self.levels = []
        for keys, n in tables:
            discount = self._discounts(n)[np.minimum(n, 3).astype(int)]
            context, at = np.unique(keys >> BITS, return_inverse=True)
            total = np.bincount(at, n, len(context))
            spare = np.bincount(at, discount, len(context)) / total
            lower = self.probabilities(keys & ((1 << (BITS * len(self.levels))) - 1))
            self.levels.append((keys, (n - discount) / total[at] + spare[at] * lower, context, spare))

    @staticmethod
    def _discounts(n: np.ndarray) -> np.ndarray:
        """Discount for counts of 0, 1, 2, and 3 or more, from how many n-grams have counts 1 to 4."""
        one, two, three, four = (max(float((n == k).sum()), 1.0) for k in (1, 2, 3, 4))
        y = one / (one + 2 * two)
        found = [0.0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three]
        return np.clip(found, [0.0, 0.1, 0.1, 0.1], [0.0, 0.9, 1.8, 2.7])

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Probability of the last symbol of each n-gram, of the highest order built so far."""
        result = np.full(len(codes), 1.0 / (1 << BITS))
        for size, (keys, chance, contexts, spare) in enumerate(self.levels, 1):
            own = codes & ((1 << (size * BITS)) - 1)
            at = np.minimum(np.searchsorted(contexts, own >> BITS), len(contexts) - 1)
            result = np.where(contexts[at] == own >> BITS, spare[at] * result, result)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            result = np.where(keys[at] == own, chance[at], result)
        return result


def text_rules(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Plain counts of each text."""
    rows = len(offsets) - 1
    words = find_words(data, offsets)
    owner = words.rows()
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    marks = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)))])

    def repeated(values: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which values occur twice or more in their text, and which of them not for the first time."""
        _, first, at, n = np.unique(mix(values ^ mix(of.astype(np.uint64))), return_index=True, return_inverse=True,
                                    return_counts=True)
        return n[at] > 1, first[at] != np.arange(len(at))

    # Lines end at each \n and at the end of each text; those without a word don't count.
    breaks = np.flatnonzero(data == 0x0A)
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    starts = np.sort(np.concatenate([breaks + 1, offsets[:-1]]))
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    of = np.searchsorted(offsets, starts, "right") - 1
    again = repeated(range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends), of)[1]

    grams = gram_hashes(word_hashes(data, words), 5)
    inside = np.flatnonzero(within(words.bounds, 5, len(grams)))
    twice = inside[repeated(grams[inside], owner[inside])[0]]
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + 5, -1)
    covered = np.cumsum(cover[:-1]) > 0
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.bincount(owner, letters[words.ends] - letters[words.starts], rows).astype(np.int64),
        "n_symbols": marks[offsets[1:]] - marks[offsets[:-1]],
        "n_dup_lines": np.bincount(of[again], minlength=rows),
        "n_repeat_words": np.bincount(owner[covered], minlength=rows),
    }


def judge_quality(docs: DataFrame, reach: float = 1.0, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and ``perplexity``.

    ``reach`` is how many quartile distances beyond its quartiles a language's
    perplexities may lie.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = count_grams(docs.select(text_col)).toPandas()
    model = spark.sparkContext.broadcast(KneserNey(counts["gram"].to_numpy(), counts["n"].to_numpy())
                                         if len(counts) else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(2)):
                codes, bounds = _codes(data, offsets)
                different, at = np.unique(codes, return_inverse=True)
                chance = np.log(model.value.probabilities(different.astype(np.int64))) if len(codes) else np.zeros(0)
                sums = np.concatenate([[0.0], np.cumsum(chance[at])])
                n = np.diff(bounds)
                mean = np.where(n > 0, -(sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(n, 1), np.nan)
                rules = text_rules(data, offsets)
                own = batch.slice(row, len(n))
                yield pa.record_batch(
                    [own.column(0), own.column(1), *[pa.array(v.astype(np.int64)) for v in rules.values()],
                     pa.array(mean, from_pandas=True), pa.array(n.astype(np.int64))],
                    names=["doc_id", "lang", *rules, "surprise", "n_grams"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = stored(spark, rows.mapInArrow(
        score, f"doc_id {id_type}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, surprise double, n_grams long"), "perplexity")

    rounded = F.round("surprise", 3)
    bands = scored.groupBy("lang").agg(F.percentile(rounded, F.array(F.lit(0.25), F.lit(0.75))).alias("quartiles"))
    # Written, so that Spark sees how small the table is and need not deal the documents by language.
    bands = stored(spark, bands, "perplexity_bands")
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    # A mean over few symbols scatters more than one over many.
    room = reach * F.greatest(high - low, F.lit(0.02)) + 2 / F.sqrt(F.greatest("n_grams", F.lit(1)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    usual = F.coalesce(F.col("surprise").between(low - room, high + room), F.lit(True))
    # A null language has a band of its own.
    same = scored["lang"].eqNullSafe(bands["lang"])
    return scored.join(bands, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & usual).alias("kept"), F.exp("surprise").alias("perplexity"))
