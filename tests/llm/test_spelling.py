"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random

from candlewick.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(1, 12))) for _ in range(300)}
                   | {"aaaa", "aaaaa", "x" * 60, "x" * 61, "x" * 30 + "y" + "x" * 29, "日本語", "日本"})
    found = spelling.near_words(spark.createDataFrame([*enumerate(words)], "w long, word string")).collect()
    want = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if near(a, b)}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_forms_and_roots(spark):
    counts = {"receive": 500, "recieve": 5, "receeive": 20, "recceeive": 5, "reeceive": 1, "letters": 10, "lettres": 10,
              "letterz": 2, "tied-ab": 50, "tied-ac": 50, "tied-ad": 10, "short": 99}
    docs = [(w, "kept") for w, n in counts.items() for _ in range(n)] + [(None, "kept")]
    rows = spelling.spelling_variants(spark.createDataFrame(docs, "word string, root string"), min_count=2).collect()
    found = {r["word"]: tuple(r)[1:] for r in rows}
    assert set(found) == {w for w, n in counts.items() if len(w) >= 6 and n >= 2}
    assert found["receeive"] == (20, 2, "receive", 500, "receive") or found["receeive"][2] == "receive"
    assert found["recceeive"][2:] == (None, None, "recceeive") and found["recceeive"][1] == 1
    assert found["letterz"] == (2, 1, "letters", 10, "letters")
    assert found["tied-ad"] == (10, 2, "tied-ab", 50, "tied-ab")
    assert found["tied-ab"][2] is None


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Élan d'ABC_x×y 12", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert [tuple(r) for r in spelling.word_runs(docs).collect()] == [(1, w) for w in ("Élan", "d", "abc", "x×y")]
    assert spelling.spelling_variants(spelling.word_runs(docs.limit(0))).isEmpty()
