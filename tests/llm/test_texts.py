"""Word matching, token counts, page text, archives and languages against plain versions. All rows are made up."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time

import pytest

from candlewick.llm import decontamination, html_text, language, licences, token_counts, warc
from candlewick.llm.corpus import words

LONG = " ".join(f"w{k}" for k in range(30))
PROSE = "The river rose again on Tuesday, and the town, which had seen worse, waited. Nobody left."


def test_overlap_marks_every_word_of_every_window(spark):
    bench = spark.createDataFrame([(7, LONG), (8, "Tiny Item"), (9, None), (10, ""), (11, LONG)], "item_id long, text string")
    inside = " ".join(f"W{k}," for k in range(5, 17))  # twelve words of the long item
    rows = [(1, "x " + inside + " y"), (2, " ".join(f"w{k}" for k in range(9))), (3, None), (4, ""),
            (5, "a tiny-item b"), (6, "tiny other item"), (6, "tiny other item"), (None, LONG)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, n_words string")
    got = {r["doc_id"]: r for r in decontamination.overlaps(docs, bench).collect()}
    assert [got[k]["n_hit"] for k in (1, 2, 3, 4, 5, 6, None)] == [12, 0, 0, 0, 2, 0, 30]
    assert got[1]["items"] == [7, 11] and got[1]["spans"] == [[1, 13]] and got[5]["items"] == [8]
    clean = decontamination.without_benchmark(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4, 6, 6]
    assert decontamination.overlaps(docs, bench.limit(0)).where("n_hit > 0").isEmpty()
    # Many small blocks give what one block gives.
    apart = decontamination.overlaps(docs, bench, block_bytes=60)
    assert {(r["doc_id"], r["n_hit"], tuple(r["items"])) for r in apart.collect()} == {
        (k, r["n_hit"], tuple(r["items"])) for k, r in got.items()}


def _runs(words_, size):
    return {tuple(words_[k:k + size]): k for k in reversed(range(len(words_) - size + 1))}


def _plain_overlap(text, bench, window):
    """Hit words, items found and the longest match, by comparing every window and every run of words."""
    own = words(text)
    hit, found, runs = set(), set(), []
    for item_id, item in bench:
        theirs = words(item)
        size = min(window, len(theirs))
        passages = _runs(theirs, size) if size else {}
        at = [k for k in range(len(own) - size + 1) if tuple(own[k:k + size]) in passages]
        hit |= {k + j for k in at for j in range(size)}
        found |= {item_id} if at else set()
        runs += [(-n, first, item_id, places[run]) for n in range(max(size, 1), len(theirs) + 1)
                 for places in [_runs(theirs, n)] for first in range(len(own) - n + 1)
                 if (run := tuple(own[first:first + n])) in places]
    best = min(runs, default=None)
    return len(own), len(hit), sorted(found), best and (-best[0], *best[1:])


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_overlap_equals_a_plain_comparison(spark, block_bytes):
    # Made-up texts of few different words, so that passages of all lengths repeat.
    draw = random.Random(5)
    bench = [(k, " ".join(draw.choices("abc", k=draw.randint(0, 14)))) for k in range(12)]
    texts = [" ".join(draw.choices("abcx", weights=[9, 9, 9, 1], k=draw.randint(0, 40))) for _ in range(60)]
    texts += [f"{bench[0][1]} {bench[1][1]}", *(t for _, t in bench)]
    found = decontamination.overlaps(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                     spark.createDataFrame(bench, "item_id long, text string"), 5, block_bytes)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["longest"] and tuple(r["longest"])) for r in found.collect()}
    assert got == {k: _plain_overlap(t, bench, 5) for k, t in enumerate(texts)}


def test_words_fold_ascii_case_only():
    assert words("Ab-1 ÉÀ_z") == [b"ab", b"1", "ÉÀ".encode(), b"z"]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    texts = ["", "a", "aaaaaaa" * 30, "<|endoftext|> x <|endoftext|>", "日本語 x   y", "  \n\n  a ", "é 🎉🎉", "'s 'll I'D",
             "\x1c\x1d \x85a", "==" * 4000, "word " * 3000, "word " * 3000]
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in token_counts.count_tokens(docs, path).collect()}
    assert [got[k]["n_tokens"] for k in range(len(texts))] == [
        len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert [got[k]["n_bytes"] for k in range(len(texts))] == [len(t.encode()) for t in texts]
    assert tuple(got[99]) == (99, 0, 0, False)


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>One,  two.<br><p>Three&nbsp;<b>four</b>.</article>"
     "<footer>Imprint</footer>", "Title\nOne, two.\nThree four."),
    ("<article><p>Kept.</p><div class='comments'><p>Nice post, thanks a lot!</p></div><script>var a='<p>no</p>'</script>"
     "<form><label>Name</label></form></article><aside>Aside text.</aside>", "Kept."),
    ("<div class=sidebar><p>Links, links, links.</p></div><div id=body><h2>Head</h2><p>A long first sentence, with marks.</p>"
     "<p>Short.</p></div>", "Head\nA long first sentence, with marks.\nShort."),
    ("<nav>menu only</nav>", ""), ("<article><p>never closed", "never closed"),
    (f"<div class='site has-sidebar'><div class=sidebar>Links.</div><article><p>{PROSE}</p></article></div>", PROSE),
    (f"<form id=page><nav>Menu</nav><div><h1>Head</h1><p>{PROSE}</p></div></form>", f"Head\n{PROSE}"),
    (f"<section id=a><p>{PROSE} {PROSE}</p></section><section id=b><p>A short part.</p></section>",
     f"{PROSE} {PROSE}\nA short part."),
    (f"<article><header><h1>Head</h1></header><p>{PROSE}</p></article>", f"Head\n{PROSE}"),
    (f"<article><ul class=topics><li><a href=/>Home</a><li><a href=/n>News</a></ul><p>{PROSE}</p>"
     "<div class=partner>Buy watches now!</div></article>", PROSE),
    (f"<article><p>{PROSE}</p><ul><li>salt<li><p>oil</ul><table><tr><td>a<td>b</table></article>", f"{PROSE}\nsalt\noil\na\nb"),
    (f"<article><p title=it's>One, two.</p><p>{PROSE}</p><p>It's fine.</p></article>", f"One, two.\n{PROSE}\nIt's fine."),
    ("<article><p>Short post.</p></article><div class=comments>" + f"<article><p>{PROSE}</p></article>" * 3 + "</div>",
     "Short post."),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("piece", ["<div>x ", '<p title="x>a', "<a '", "<p>a<ul>", "<b>x</i>", "<!-- ", "<span>x<hr>", "<script>"])
def test_main_text_of_broken_pages_takes_linear_time(piece):
    start = time.process_time()
    html_text.main_text(piece * 100_000)
    assert time.process_time() - start < 20


def test_extract_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "u", "<p>A &amp; b</p>", 5), (1, "u", "<p>A &amp; b</p>", 5), (None, None, None, None)],
                                  "page_id long, url string, html string, text int")
    got = html_text.extract(pages).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "u", "A & b", 5), (1, "u", "A & b", 5), (None, None, "", 0)]
    assert html_text.extract(pages.limit(0)).isEmpty()


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/", "same\r\n\r\nbody"), (2, None, "same\r\n\r\nbody"), (3, "http://b.example/ x", "é" * 5000),
             (4, "u", None), (5, "u", ""), (9, "u", "same\r\n\r\nbody")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = {r["record_id"]: r for r in warc.archive(df, str(tmp_path)).collect()}
    whole = {r["record_id"]: r for r in spark.read.format("warc").load(str(tmp_path)).collect()}
    last = {(h or ""): k for k, _, h in pages}
    for page_id, _, html in pages:
        payload, key = (html or "").encode(), f"<urn:page:{page_id}>"
        first = last[html or ""]
        assert found[key]["payload_bytes"] == len(payload)
        assert found[key]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[key]["record_type"] == ("response" if first == page_id else "revisit")
        assert found[key]["refers_to"] == (None if first == page_id else f"<urn:page:{first}>")
        assert whole[key]["payload"] == (payload if first == page_id else None)
    revisits = spark.read.format("warc").option("record_type", "revisit").load(str(tmp_path))
    assert revisits.count() == 3


def test_language_of_short_and_odd_texts():
    rows = [(f"the cat and the dog {k} went there with this thing", "en") for k in range(20)] + [
        (f"der Hund und die Katze {k} gingen nicht dorthin auf", "de") for k in range(20)]
    model = language.fit(rows)
    got = model.predict(["THE DOG went", "die Katze", None, "", "123 !!", "the " * 50_000])
    assert [x for x, _ in got] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= s <= 1 for _, s in got)
    assert language.fit([]).predict(["a text"])[0][0] == "und"


def test_language_training_skips_held_out_rows(spark):
    docs = spark.createDataFrame([(k, "the cat sat", "en") for k in range(30)] + [(31, None, "en"), (32, "x", None)],
                                 "doc_id long, text string, lang string")
    assert language.train(docs.where(language.held_out())).languages == ["und"]
    assert language.with_language(docs, language.train(docs)).count() >= 30


def test_language_sample_is_bounded(spark):
    rows = [(k, f"the cat sat on mat {k}", "en") for k in range(3000)] + [(None, "x y", "en")] * 50 + [
        (7001, "der Hund lief", "de")] * 40
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=20)
    assert model.languages == ["de", "en"] and len(model.landmarks) == 21


def test_licence_notices(spark):
    plain = "Ordinary people walk along the river and talk about the weather today."
    docs = spark.createDataFrame([
        (1, f"{plain}\nReleased under the MIT License."), (2, f"{plain} Licensed under the Apache License, Version 2.0."),
        (3, plain), (4, None), (5, ""), *[(k, f"{plain} It is day {k}.") for k in range(10, 60)]], "doc_id long, text string")
    found = licences.train(docs).scan(docs)
    assert {(r["doc_id"], r["family"]) for r in found.collect()} == {(1, "MIT"), (2, "Apache")}


def test_licence_notices_of_ordinary_words(spark):
    usual = ["She reserved a table for all of us.", "They know their rights.", "The film was released in May.",
             "He lost his driving license.", "Er kam mit dem Zug under the bridge."]
    docs = spark.createDataFrame([(1, "All rights reserved."), (2, "Released under the MIT License."), *[
        (k, f"{usual[k % 5]} It is day {k}.") for k in range(10, 110)]], "doc_id long, text string")
    found = licences.train(docs).scan(docs)
    assert {(r["doc_id"], r["family"]) for r in found.collect()} == {(1, "proprietary"), (2, "MIT")}


def test_licence_scan_learns_from_every_document(spark):
    # One document of 20,000 has all the lines that resemble notices.
    lines = ["All seats are reserved.", "Permission to copy was granted.", "Any person may use the source."]
    docs = spark.createDataFrame([(k, f"She walked along the river on day {k}.") for k in range(20000)] + [
        (-1, "\n".join(lines * 60)), (-2, "Released under the MIT License.")], "doc_id long, text string")
    found = licences.train(docs).scan(docs)
    assert [(r["doc_id"], r["family"]) for r in found.collect()] == [(-2, "MIT")]


@pytest.fixture(scope="module")
def ordinary(spark):
    usual = ["She reserved a table for all of us.", "The film was released in May.", "He lost his driving license.",
             "They met under the terms of the treaty.", "Nobody may enter without a ticket."]
    return spark.createDataFrame([(k, f"{usual[k % 5]} It is day {k}.") for k in range(200)], "doc_id long, text string")


def _families(scanner, texts, spark):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["family"] for r in scanner.scan(rows).collect()}
    return [found.get(k) for k in range(len(texts))]


def test_licence_templates_get_their_family(spark, ordinary):
    scanner = licences.train(ordinary)
    texts = {t: f for f, all_ in licences.TEMPLATES.items() for t in all_}
    assert _families(scanner, list(texts), spark) == list(texts.values())
    assert scanner.scan(ordinary).isEmpty()
    assert _families(scanner, [
        "This software is distributed under the MIT Licence terms.", "Licensed under the EUPL, Version 1.2.",
        "They met under the terms of the agreement."], spark) == ["MIT", "unknown", None]


@pytest.mark.parametrize("family", ["Apache", "MPL"])
def test_notices_of_a_family_without_templates_are_unknown(spark, ordinary, family):
    scanner = licences.train(ordinary, {f: t for f, t in licences.TEMPLATES.items() if f != family})
    named = [t for t in licences.TEMPLATES[family] if "icense" in t and "http" not in t and "may not" not in t]
    assert _families(scanner, named, spark) == ["unknown"] * len(named)
