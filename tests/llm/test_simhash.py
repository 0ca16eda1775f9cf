"""SimHash links against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from treeforge.llm import simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    """Bit by bit, as the definition says."""
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, radius=3):
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                root[find(i)] = find(j)
    least = {}
    for i, d in enumerate(ids):
        least[find(i)] = min(d, least.get(find(i), d))
    return {d: least[find(i)] for i, d in enumerate(ids)}


def made_up_texts(count):
    """Made-up texts in which a third are copies and a third differ from another one in a word."""
    draw = random.Random(5)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 7))) for _ in range(300)]
    texts = []
    for i in range(count):
        if i % 3 and texts:
            text = draw.choice(texts).split(" ")
            if i % 3 == 1:
                text[draw.randrange(len(text))] = draw.choice(words)
            texts.append(" ".join(text))
        else:
            texts.append(" ".join(draw.choices(words, k=draw.choice([1, 2, 3, 40, 400]))))
    return texts


def test_links_equal_a_comparison_of_all_pairs(spark):
    texts = made_up_texts(400) + ["", None, " \n\t", "ÄÖÜ Word WORD x", "word " * 100_000]
    docs = spark.createDataFrame([(1000 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = [plain_fingerprint(t) for t in texts]
    want = plain_components([1000 - i for i in range(len(texts))], prints)
    found = simhash.link_fingerprints(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {1000 - i: f"{p:016x}" for i, p in enumerate(prints)}
    assert len(set(want.values())) < len(texts) - 100


def near_copies(draw, count, bits):
    """Made-up fingerprints around a common one, and as many that have nothing in common."""
    center = draw.getrandbits(64)
    flips = [sum(1 << b for b in draw.sample(range(64), draw.randint(0, bits))) for _ in range(count)]
    return sorted({center ^ f for f in flips} | {draw.getrandbits(64) for _ in range(count)})


def test_pieces_of_a_large_shard_lose_no_link(spark, monkeypatch):
    prints = near_copies(random.Random(1), 600, 4)
    want = plain_components(prints, prints)
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    monkeypatch.setattr(simhash, "SHARD_PRINTS", 100)
    monkeypatch.setattr(simhash, "STEP", 50)
    for even in (1 << 12, 4):  # one block to agree on, or several
        monkeypatch.setattr(simhash, "EVEN_SHARD", even)
        label, place = np.arange(len(prints)), {p: i for i, p in enumerate(prints)}
        for a, b in simhash.link_prints(rows).collect():
            label = simhash.join_labels(label, *(np.array([place[v % (1 << 64)]]) for v in (a, b)))
        assert [prints[i] for i in label] == [want[p] for p in prints]


def test_search_finds_what_is_within_the_radius():
    prints = np.array(near_copies(random.Random(2), 300, 8), np.uint64)
    group = np.sort(np.random.default_rng(0).integers(0, 3, len(prints)))
    group = np.unique(group, return_inverse=True)[1]
    pairs = {(int(a), int(b)) for x, y in simhash.Forest(group, prints).within(group, prints, 5) for a, b in zip(x, y)}
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 5
    assert pairs == {(int(a), int(b)) for a, b in np.argwhere(near & (group[:, None] == group[None]))}


def test_odd_rows(spark):
    """Nulls in every column, repeated rows, a null id, columns named like inner ones, and no rows at all."""
    rows = [(1, None), (2, ""), (3, "one"), (3, "one"), (None, "one"), (None, "two three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS print", "2 AS root", "3 AS tree")
    found = sorted(((r["doc_id"], r["component_id"]) for r in simhash.link_fingerprints(docs).collect()), key=str)
    assert found == [(1, 1), (2, 1), (3, 3), (3, 3), (None, 3), (None, None)]
    assert simhash.link_fingerprints(docs.limit(0)).count() == 0
