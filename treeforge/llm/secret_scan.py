"""Find secrets: known credential forms, and strings that pass a battery of randomness tests.

Each long token gets the encoding whose alphabet it fits (decimal, hex, base32,
base64).  Three tests ask whether its symbols could be drawn evenly and
independently from that alphabet: chi-squared uniformity, a runs test about
the median symbol, and serial correlation.  The combined score is the largest
of the three standardised deviations, so a random string scores low and words
score high.

How often words score low depends on their length and alphabet and differs
between corpora, so the false-discovery control is fitted to the corpus: all
short words of all texts are joined to word-like tokens of every length, as
plain words, names in capitals, camel case and slugs.  Their scores tell how
many word-like tokens pass at each threshold, and the real tokens that score
high tell how many word-like tokens there are.  For each alphabet and length,
the threshold is the highest at which the expected share of word-like tokens
among all accepted ones stays below ``rate``.  Letters of one case are judged
in the same way, among themselves.

Defined results: a null or empty text has no spans; repeated rows are reported
once each; positions are in code points, the end is exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, stored

KINDS = ("assign", "access", "hex")
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), lambda m: m.end(2) - m.start(2) >= 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: m.end() - m.start() >= 20),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: m.end() - m.start() >= 24),
}
#: A quick look for each form: without it, the form cannot match.
HINTS = {"assign": re.compile(r"[:=]"), "access": re.compile("AKIA"), "hex": re.compile(r"[0-9a-f]{24}")}

TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
ALPHABETS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "letters": "abcdefghijklmnopqrstuvwxyz",
    "base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
BASE32 = list(ALPHABETS).index("base32")
SIZES = np.array([len(symbols) for symbols in ALPHABETS.values()])
#: The place of each byte in each alphabet; -1 if it has none.
RANKS = np.full((len(ALPHABETS), 256), -1)
for _ranks, _symbols in zip(RANKS, ALPHABETS.values()):
    _ranks[np.frombuffer(_symbols.encode(), np.uint8)] = np.arange(len(_symbols))
SHORTEST, LONGEST, STEPS = 16, 64, 10
#: A short word between white space, perhaps before a mark.
SHORT_WORD = re.compile(r"(?<!\S)[A-Za-z]{2,15}(?=[.,;:!?]?(?:\s|$))")
#: Rates are taken over so many lengths.
NEAR = 8
#: Tokens that are scored at once.
TOGETHER = 4096
#: Ways to write word-like tokens; a token is compared with those of its own alphabet.
PLAIN, CAPITALS, MIXED = range(3)
STYLES = np.array([{"base32": CAPITALS, "base36": CAPITALS, "base64": MIXED}.get(name, PLAIN) for name in ALPHABETS])


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Credential forms as (start, end, kind), by start and then kind."""
    found = []
    for kind, name in enumerate(KINDS):
        pattern, long_enough = FORMS[name]
        if HINTS[name].search(text):
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if long_enough(m)]
    return sorted(found, key=lambda span: (span[0], span[2]))


def judge(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The smallest alphabet that holds every symbol of each token, and the token's deviation.

    That is the largest standardised deviation from even, independent symbols;
    a random string has about 1 to 3.
    """
    tokens = [t.rstrip("=").replace("-", "+").replace("_", "/") for t in tokens]
    data = np.frombuffer("".join(tokens).encode(), np.uint8)
    n = np.array([len(t) for t in tokens])
    starts, owner = np.cumsum(n) - n, np.repeat(np.arange(len(n)), n)
    fits = np.logical_and.reduceat(RANKS[:, data] >= 0, starts, axis=1)
    # Capitals count as base32 only with one of its digits.
    fits[BASE32] &= np.logical_or.reduceat((data >= ord("2")) & (data <= ord("7")), starts)
    alphabet = np.where(fits[BASE32], BASE32, fits.argmax(axis=0))
    values, size = RANKS[alphabet[owner], data], SIZES[alphabet]

    counts = np.bincount(owner * SIZES.max() + values, minlength=len(n) * SIZES.max()).reshape(len(n), -1)
    chi = (counts * counts).sum(axis=1) * size / n - n
    uniform = (chi - (size - 1)) / np.sqrt(2 * (size - 1) * (1 - 1 / n))

    def neighbours(pairs: np.ndarray) -> np.ndarray:
        """Sums over the pairs of neighbours inside each token."""
        pairs = np.concatenate([[0], pairs])
        pairs[starts] = 0
        return np.add.reduceat(pairs, starts)

    centred = values - ((size - 1) / 2)[owner]
    above = centred > 0
    high, runs = np.add.reduceat(above.astype(int), starts), 1 + neighbours(above[1:] != above[:-1])
    expected = 1 + 2 * high * (n - high) / n
    spread = np.sqrt(np.maximum((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    switching = np.where((high > 0) & (high < n), np.abs(runs - expected) / np.maximum(spread, 0.5), np.sqrt(n))

    serial = np.abs(neighbours(centred[1:] * centred[:-1])) / ((size * size - 1) / 12 * np.sqrt(n - 1))
    return alphabet, np.maximum(np.maximum(uniform, switching), serial)


def deviation(token: str) -> float:
    """How far one token is from even, independent symbols."""
    return float(judge([token])[1][0])


def is_word(token: str) -> bool:
    """Letters of one case, the first may differ: spelt like a word."""
    return token.isalpha() and (token[1:].islower() or token.isupper())


def _scores(deviations: np.ndarray) -> np.ndarray:
    return np.clip(deviations * STEPS, 0, 99).astype(int)


def joined_words(text: str) -> Iterator[tuple[int, str]]:
    """Word-like tokens made of all short words of the text in turn, with their style.

    The text alone decides how long they are.
    """
    words = SHORT_WORD.findall(text)
    seed = zlib.crc32(text.encode("utf-8", "replace"))
    number, end, i = str(seed % 997), 0, 0
    while end < len(words):
        size = SHORTEST + (seed // 64 + i * 17) % (LONGEST - SHORTEST + 1)
        start, length = end, 0
        while end < len(words) and length < size:
            length, end = length + len(words[end]), end + 1
        # Too few words at the end of a text go with those before them.
        while start and length < SHORTEST:
            start -= 1
            length += len(words[start])
        run = words[start:end]
        slug = number + "-" + "-".join(run).lower()
        for style, token in ((PLAIN, "".join(run).lower()), (CAPITALS, number + "".join(run).upper()),
                             (MIXED, slug if (seed + i) % 2 else "".join(w.capitalize() for w in run))):
            if len(token) >= SHORTEST:
                yield style, token[:size]
        i += 1


def _group(style: int, alone: bool, length: int) -> int:
    """One number for the tokens that share a threshold: style, whether of one case, and length."""
    return (2 * style + alone) * 100 + min(length, LONGEST)


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [text or "" for text in frame["text"]]
        forms, tokens, waiting = [], [], []
        for text in texts:
            found = known_forms(text)
            forms.append([{"start": s, "end": e, "kind": k} for s, e, k in found])
            ahead, reach, kept = iter(found), 0, []
            span = next(ahead, None)
            for m in TOKEN.finditer(text):
                token, start, end = m.group(), m.start(), m.end()
                # Both are in order: a known form overlaps if one that starts before the token's end reaches into it.
                while span is not None and span[0] < end:
                    reach, span = max(reach, span[1]), next(ahead, None)
                if reach > start:
                    continue
                kept.append({"start": start, "end": end})
                waiting.append((token, kept[-1]))
            tokens.append(kept)
        for some in batched(waiting, TOGETHER):
            # Words in capitals are scored like the lower-case words they are.
            alone = [is_word(token) for token, _ in some]
            alphabets, far = judge([token.lower() if word else token for (token, _), word in zip(some, alone)])
            for (_, told), word, style, score in zip(some, alone, STYLES[alphabets].tolist(), _scores(far).tolist()):
                told |= {"group": _group(PLAIN if word else style, word, told["end"] - told["start"]), "score": score}
        usual: Counter = Counter()
        for some in batched((pair for text in texts for pair in joined_words(text)), TOGETHER):
            scores = _scores(judge([token for _, token in some])[1]).tolist()
            usual.update((_group(style, False, len(token)), score) for (style, token), score in zip(some, scores))
        # Only totals over all texts count, so those of a batch stand in its first row.
        words = [[{"group": n, "score": s, "n": c} for (n, s), c in usual.items()], *[[] for _ in texts[1:]]][:len(texts)]
        yield pd.DataFrame({"doc_id": frame["doc_id"], "forms": forms, "tokens": tokens, "words": words})


def thresholds(scanned: DataFrame, rate: float) -> dict[int, int]:
    """For each group of tokens, the highest score at which they still count as random.

    Counts cover all documents; there is one number per group and score.
    """
    def counted(column: str, n: Column) -> dict[int, list[int]]:
        table: dict[int, list[int]] = {}
        for r in scanned.select(F.inline(column)).groupBy("group", "score").agg(n.alias("n")).collect():
            table.setdefault(r["group"], [0] * 100)[r["score"]] = r["n"]
        return table

    usual, tokens = counted("words", F.sum("n")), counted("tokens", F.count("*"))
    limits = {}
    for group, found in tokens.items():
        (kind, length), high = divmod(group, 100), 4 * STEPS
        style = kind // 2
        # Shorter words score lower, so lengths just below can only raise the estimate.
        near = [usual[g] for n in range(max(SHORTEST, length - NEAR), length + 1)
                if (g := _group(style, False, n)) in usual]
        words = [sum(column) for column in zip(*near)] or [0] * 100
        spare = 1 / (rate / 2)
        # Word-like tokens that score high tell how many there are in all.
        wordlike = (1 + sum(found[high:])) * (sum(words) + spare) / (sum(words[high:]) + 1)
        passing = accepted = 0
        for score in range(high):
            passing, accepted = passing + words[score], accepted + found[score]
            if accepted and wordlike * (passing + 1) / (sum(words) + spare) <= rate * accepted:
                limits[group] = score
    return limits


def scan_secrets(docs: DataFrame, rate: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists all findings as ``kind:start:end``; ``random`` is the kind
    of tokens found by the randomness tests, which don't overlap known forms.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    scanned = stored(docs.sparkSession, texts.mapInPandas(
        _scan, f"doc_id {id_type}, forms array<struct<start:int,end:int,kind:int>>, "
               "tokens array<struct<start:int,end:int,group:int,score:int>>, "
               "words array<struct<group:int,score:int,n:int>>"), "secrets")
    limits = thresholds(scanned, rate)
    passing = F.lit(False)
    limit = F.create_map(*[F.lit(x) for pair in sorted(limits.items()) for x in pair]) if limits else None

    def told(span):
        name = F.element_at(F.array(*[F.lit(k) for k in (*KINDS, "random")]), span["kind"] + 1)
        return F.concat_ws(":", name, span["start"].cast("string"), span["end"].cast("string"))

    def counted(kind):
        return F.size(F.filter("forms", lambda span: span["kind"] == kind))

    def taken(token):
        return passing if limit is None else F.coalesce(token["score"] <= limit[token["group"]], F.lit(False))

    extra = F.transform(F.filter("tokens", taken), lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), F.lit(len(KINDS)).alias("kind")))
    by_start = F.array_sort(F.transform(F.concat("forms", extra), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return scanned.select(
        "doc_id",
        *[counted(k).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(F.array_join(F.transform("forms", told), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(by_start, told), ",").alias("spans"))
