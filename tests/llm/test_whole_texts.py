"""Long, broken and very short texts are read whole, and in time that grows with their length only."""

import hashlib
import random
import time

from treeforge.llm import decontaminate, main_text, secret_scan


def words_of(page):
    return " ".join(b.text for b in main_text.leaf_blocks(page))


def test_custom_and_self_closed_elements_hide_nothing():
    for tag in ("<svg-icon>", "<svg/>", '<svg class="x" />', "<select-box></select-box>", "<object-card>"):
        assert words_of(f"<p>before</p>{tag}<p>after</p>") == "before after", tag
    assert words_of("<p>a</p><svg><text>no</text></svg><p>b</p><script>no") == "a b"
    assert words_of('<p title="open>text</p><p>more</p>') == "text more"


def test_broken_pages_take_linear_time():
    for unit in ("<b ", '<b "', "</b ", "<!x ", "<svg ", "<b '\""):
        start = time.monotonic()
        main_text.leaf_blocks("<p>text</p>" + unit * (1_000_000 // len(unit)))
        assert time.monotonic() - start < 20, unit


def test_many_known_forms_take_linear_time(spark):
    # Made-up checksum list.
    text = "\n".join(f"{hashlib.sha256(str(i).encode()).hexdigest()}  file-number-{i:08d}.bin" for i in range(100_000))
    start = time.monotonic()
    frame = next(secret_scan._scan(iter([secret_scan.pd.DataFrame({"doc_id": [1], "text": [text]})])))
    assert time.monotonic() - start < 60
    forms, tokens = frame["forms"][0], frame["tokens"][0]
    assert len(forms) == len(tokens) == 100_000
    assert all(f["end"] <= t["start"] for f, t in zip(forms, tokens))


def test_words_count_wherever_they_stand():
    draw = random.Random(1)
    text = "1 " * 2000 + " ".join(draw.choices(["plain", "words", "late", "here"], k=200))
    assert len(list(secret_scan.joined_words(text))) > 3


def test_every_word_counts():
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    tokens = [token for style, token in secret_scan.joined_words(" ".join(words)) if style == secret_scan.PLAIN]
    # A token may cut its last word to its own length.
    assert sum(not any(w in token for token in tokens) for w in words) <= len(tokens) < len(words) / 5


def test_short_items_are_found_whole(spark):
    items = spark.createDataFrame([(1, "capital city Paris"), (2, "What?"), (3, "one two three four five six"), (4, " .")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "The Capital, city: PARIS."), (2, "capital of the city Paris"), (3, "so what"),
                                  (4, "two three four"), (5, None), (6, "one two three four five six")],
                                 "doc_id long, text string")
    found = decontaminate.find_benchmark_items(docs, items).select("doc_id", "item_id", "coverage").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0), (3, 2, 1.0), (6, 3, 1.0)]
