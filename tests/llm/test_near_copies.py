"""Near copies of texts and vectors against brute force. All rows are made up."""

from __future__ import annotations

import itertools
import tracemalloc

import numpy as np

from candlewick.llm import groups, near_text, near_vectors


def test_components_of_chains_and_loops(spark):
    links = [(k + 1, k) for k in range(20)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 200), (None, 3)]
    got = {r["node"]: r["component"] for r in groups.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), 100: 100, 101: 100, 102: 100, 200: 200}


def _connected(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_text_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [[f"t{rng.integers(400)}" for _ in range(120)] for _ in range(12)]
    rows = []
    for k in range(90):
        words = list(base[k % 12])
        for place in rng.integers(0, 120, k % 5):
            words[place] = f"new{k}"
        rows.append((k, " ".join(words)))
    rows += [(200, rows[3][1].upper()), (201, "two words"), (202, "Two, words!"), (203, None), (204, ""), (205, "..."),
             (None, rows[3][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component long")
    got = {r["doc_id"]: r for r in near_text.near_copies(docs).where("doc_id is not null").collect()}
    named = [r for r in rows if r[0] is not None]
    sets = {i: set(s.tolist()) for (i, _), s in zip(named, near_text.text_sets([t for _, t in named]), strict=True)}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9]
    label = _connected(list(sets), linked)
    assert len(linked) > 50
    assert {i: r["component_id"] for i, r in got.items()} == label
    extra = sets[3]  # the row without an id counts as a copy of row 3 nowhere
    assert extra and {i: r["n_links"] for i, r in got.items()} == {i: sum(i in pair for pair in linked) for i in sets}
    kept = near_text.one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id is not null").count() == len(set(label.values()))
    assert near_text.near_copies(docs.limit(0)).isEmpty()


def test_no_link_is_lost_among_texts_with_a_common_passage(spark, monkeypatch):
    # Buckets of the passage stay large, so their blocks have to meet.
    monkeypatch.setattr(near_text, "SMALL_BUCKET", 10)
    monkeypatch.setattr(near_text, "MEETING", 25)
    passage = " ".join(f"common{k}" for k in range(120))
    rows = []
    for k in range(150):
        own = [f"own{k}x{n}" for n in range(80)]
        rows += [(k, f"{passage} {' '.join(own)}"), (1000 - k, f"{passage} {' '.join(own[:-1])} end{k}")]
    got = near_text.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["component_id"], r["n_links"]) for r in got} == {
        (i, min(i, 1000 - i), 1) for i, _ in rows}


def test_vectors_link_within_their_dimension(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.0, 0.0]), (5, [0.0, 1.0, 0.0]), (6, [1.0])]
    got = near_vectors.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["component_id"], r["n_links"]) for r in got} == {
        1: (1, 1), 2: (1, 1), 3: (3, 1), 4: (3, 1), 5: (5, 0), 6: (6, 0)}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    x = np.vstack([base, base[:10] + 0.05 * rng.normal(size=(10, 16)), base[:1] + 0.03 * rng.normal(size=(30, 16)), base[5:6] * 3])
    rows = [(k, [float(c) for c in v]) for k, v in enumerate(x)]
    odd = [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [1.0, 2.0]), (504, [None] * 16), (505, rows[2][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in near_vectors.near_copies(df).collect()}
    x = np.vstack([x, x[2]])
    ids = [*range(len(rows)), 505]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    linked = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(near, 1)), strict=True)]
    label = _connected(ids, linked)
    for i in ids:
        assert (got[i]["n_links"], got[i]["component_id"]) == (sum(i in pair for pair in linked), label[i])
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in range(500, 505))
    assert near_vectors.near_copies(df.limit(0)).isEmpty()


def test_search_of_a_large_group_of_near_copies_takes_little_memory():
    rng = np.random.default_rng(5)
    x = rng.normal(size=64) + 0.05 * rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = near_vectors.both_ways(near_vectors.pruned_edges(x))
    ends = np.searchsorted(a, np.arange(len(x) + 1))
    tracemalloc.start()
    found = sum(len(q) for q, _ in near_vectors.range_search(x, ends, b, np.arange(128), 0.95))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 128 * 3999
    assert peak < 150e6
