"""Hierarchical language identification with linear support vector machines.

The features of a text are its hashed byte trigrams, letters in lower case and
everything between words as one space.  The first step picks the language
family, the second the language inside the family.  Both steps let linear
support vector machines, one per pair of classes, vote with their margins.

The machines are trained on a bounded sample: at most ``per_language`` different
texts of each language, each whole and as a short excerpt, so that short texts
are recognised too.  However many copies a text has, it is drawn once at most.

Defined results: a text that is null or has no letter is ``und`` with score 0;
with a single language to learn, every other text gets that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .text import LOWER, slices, within

BUCKET_BITS = 12
EXCERPT = 60
UNKNOWN = "und"

#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af", "lb", "fy"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "baltic": ["lt", "lv"],
    "celtic": ["ga", "gd", "cy", "br"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz", "ky", "tk"],
    "indic": ["hi", "ur", "bn", "mr", "ne", "pa", "gu"],
    "semitic": ["ar", "he", "mt", "am"],
}
FAMILY = {language: family for family, members in FAMILIES.items() for language in members}


def _clean(data: np.ndarray) -> np.ndarray:
    """Lower-case bytes; ASCII characters other than letters become spaces."""
    data = LOWER[data]
    # In UTF-8, capitals of the Latin-1 letters follow byte C3, 32 below their small letters.
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    data[accented] |= np.where((data[accented] >= 0x80) & (data[accented] != 0x9F), 0x20, 0).astype(np.uint8)
    return np.where((data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))), data, 0x20).astype(np.uint8)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of unit length per text: square roots of trigram counts in ``2 ** BUCKET_BITS`` buckets."""
    rows, clean = len(offsets) - 1, _clean(data).astype(np.uint32)
    count = max(0, len(clean) - 2)
    codes = (clean[:count] << 16) | (clean[1:count + 1] << 8) | clean[2:count + 2]
    inside = within(offsets, 3, count) & ((codes & 0xFFFF) != 0x2020) & ((codes >> 8) != 0x2020)
    buckets = (codes * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    owner = np.repeat(np.arange(rows), np.diff(offsets))[:count]
    table = np.bincount((owner << BUCKET_BITS | buckets)[inside], minlength=rows << BUCKET_BITS)
    table = np.sqrt(table.reshape(rows, -1).astype(np.float32))
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def train_machine(positive: np.ndarray, negative: np.ndarray, penalty: float = 1e-4, steps: int = 100) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by accelerated gradient descent; both classes weigh the same."""
    w = ahead = np.zeros(positive.shape[1], np.float32)
    for step in range(steps):
        slope = penalty * ahead
        for x, side in ((positive, np.float32(1)), (negative, np.float32(-1))):
            slope -= x.T @ (np.maximum(0, 1 - side * (x @ ahead)) * (side / np.float32(len(x))))
        following = ahead - 0.25 * slope
        ahead = following + step / (step + 3) * (following - w)
        w = following
    return w


@dataclass
class PairwiseMachines:
    """One machine per pair of classes; the class with the largest sum of margins wins."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def train(cls, x: np.ndarray, labels: list[str]) -> PairwiseMachines:
        """Train on rows that end in a 1 and lie class by class, so that no machine copies its rows."""
        classes = sorted(set(labels))
        rows = {c: x[labels.index(c):labels.index(c) + labels.count(c)] for c in classes}
        machines = [train_machine(rows[a], rows[b]) for a, b in combinations(classes, 2)]
        return cls(classes, np.array(machines, np.float32).reshape(-1, x.shape[1]))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winner and its confidence, from 0.5 to 1 for two classes."""
        margins = np.clip(x @ self.weights[:, :-1].T + self.weights[:, -1], -1, 1)
        votes = np.zeros((len(x), len(self.classes)), np.float32)
        least = np.ones((len(x), len(self.classes)), np.float32)
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            votes[:, a] += margins[:, k]
            votes[:, b] -= margins[:, k]
            least[:, a] = np.minimum(least[:, a], margins[:, k])
            least[:, b] = np.minimum(least[:, b], -margins[:, k])
        best = votes.argmax(axis=1)
        return best, (1 + least[np.arange(len(x)), best]) / 2


@dataclass
class LanguageModel:
    families: PairwiseMachines
    members: dict[str, PairwiseMachines]

    @classmethod
    def train(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        order = sorted(range(len(x)), key=lambda i: (FAMILY.get(languages[i], languages[i]), languages[i]))
        languages = [languages[i] for i in order]
        families = [FAMILY.get(language, language) for language in languages]
        rows = np.ones((len(x), x.shape[1] + 1), np.float32)
        for place, i in enumerate(order):
            rows[place, :-1] = x[i]
        members = {}
        for f in sorted(set(families)):
            own = slice(families.index(f), families.index(f) + families.count(f))
            members[f] = PairwiseMachines.train(rows[own], languages[own])
        return cls(PairwiseMachines.train(rows, families), members)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, score = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        family, sure = self.families.predict(x)
        for k in np.unique(family):
            own, machines = np.flatnonzero(family == k), self.members[self.families.classes[k]]
            language, surer = machines.predict(x[own])
            found[own] = np.array(machines.classes, object)[language]
            score[own] = sure[own] * surer
        return found, score


def training_rows(docs: DataFrame, per_language: int, text_col: str, lang_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and languages of the training sample; texts are drawn by their hash."""
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash")) \
        .where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not counts:
        return np.zeros((0, 1 << BUCKET_BITS), np.float16), np.zeros(0, object)
    # The counts are estimates, so a quarter more is drawn and the surplus left out.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.25 * per_language / n))])
    drawn = known.where(F.pmod("hash", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("hash", F.lit(1 << 20)), "hash"))
    drawn = drawn.dropDuplicates(["lang", "hash"]).withColumn("place", place).where(F.col("place") <= per_language)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(0), rows=256):
                begin = offsets[:-1] + np.maximum(np.diff(offsets) - EXCERPT, 0) // 2
                short = [data[a:min(a + EXCERPT, b)] for a, b in zip(begin, offsets[1:])]
                short = features(np.concatenate(short), np.concatenate([[0], np.cumsum([len(s) for s in short])]))
                for table in (features(data, offsets), short):
                    yield pa.record_batch([batch.column(1).slice(row, len(table)),
                                           pa.array([r.tobytes() for r in table.astype(np.float16)])],
                                          names=["lang", "features"])

    rows = drawn.select("text", "lang").mapInArrow(read, "lang string, features binary").toPandas()
    table = np.frombuffer(b"".join(rows["features"]), np.float16).reshape(len(rows), 1 << BUCKET_BITS)
    return table, rows["lang"].to_numpy(object)


def train_model(docs: DataFrame, per_language: int, text_col: str, lang_col: str) -> Broadcast[LanguageModel | None]:
    ship_package(docs.sparkSession)
    x, languages = training_rows(docs, per_language, text_col, lang_col)
    return docs.sparkSession.sparkContext.broadcast(LanguageModel.train(x, languages) if len(x) else None)


def classify(model: LanguageModel | None, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, languages and scores of runs of texts."""
    for row, data, offsets in slices(texts, rows=256):
        # Whether a text without ASCII letters has other letters, only Python's tables tell.
        ascii_letters = np.concatenate([[0], np.cumsum((LOWER[data] >= ord("a")) & (LOWER[data] <= ord("z")))])
        lettered = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
        for k in np.flatnonzero(~lettered):
            lettered[k] = any(c.isalpha() for c in texts[row + int(k)].as_py() or "")
        found, score = np.full(len(lettered), UNKNOWN, object), np.zeros(len(lettered))
        if model is not None:
            found, score = model.predict(features(data, offsets))
        yield row, np.where(lettered, found, UNKNOWN), np.where(lettered, score, 0.0)


def identify_languages(docs: DataFrame, learnable: Column | None = None, per_language: int = 500,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc_id, lang_pred, score`` for every document; only rows where ``learnable`` holds are learned from."""
    model = train_model(docs if learnable is None else docs.where(learnable), per_language, text_col, lang_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found, score in classify(model.value, batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(row, len(found)), pa.array(found, pa.string()),
                                       pa.array(score)], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, "
                                    "score double")


def keep_identified(docs: DataFrame, least_score: float, per_language: int = 500, text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in a known language with a score of at least ``least_score``.

    Rows are read once and not moved.  Where no row names a language, texts
    can't be told apart, and none is in a known language.
    """
    model, place = train_model(docs, per_language, text_col, lang_col), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found, score in classify(model.value, batch.column(place)):
                yield batch.slice(row, len(found)).filter(pa.array((found != UNKNOWN) & (score >= least_score)))

    return docs.mapInArrow(keep, docs.schema)
