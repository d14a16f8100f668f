"""Near duplicates and neighbours against brute force, on small invented rows."""

import numpy as np
import pytest

from moodspark.llm import graph, nearest
from moodspark.llm.graph import components, spanning_forest
from moodspark.llm.near_text import near_duplicates
from moodspark.llm.near_vectors import _blocks, _cells, near_vectors
from moodspark.llm.nearest import nearest_neighbours
from pyspark.sql import functions as F


def groups(links, nodes):
    """Smallest node reachable from each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (2, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups(links, {n for p in links for n in p})
    assert found == {n: c for n, c in expected.items() if n != 7}


def test_components_known_are_not_searched_again(spark, monkeypatch):
    """Links that already lead to the smallest node take no pass, and no further links no table at all."""
    made = []
    monkeypatch.setattr(graph, "stored", lambda df, name, write=graph.stored: made.append(name) or write(df, name))
    known = graph.joined(None, spark.createDataFrame([(1, 5), (6, 1), (2, 9)], "a long, b long"))
    assert made == ["links"]
    assert graph.joined(known, spark.createDataFrame([], "a long, b long")) is known
    more = graph.joined(known, spark.createDataFrame([(9, 6), (20, 21)], "a long, b long"))
    assert {tuple(r) for r in more.collect()} == {(1, 1), (5, 1), (6, 1), (2, 1), (9, 1), (20, 20), (21, 20)}


def test_spanning_forest_takes_the_heaviest_links():
    left, right = np.array([0, 1, 0, 3]), np.array([1, 2, 2, 4])
    assert sorted(spanning_forest(6, left, right, np.array([0.9, 0.5, 0.8, 0.1]))) == [0, 2, 3]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_documents_equal_brute_force(spark):
    random = np.random.default_rng(5)
    texts = {}
    for base in range(12):
        words = [f"w{random.integers(400)}" for _ in range(80)]
        for copy in range(6):
            own = list(words)
            for at in random.integers(80, size=copy):
                own[at] = f"x{random.integers(400)}"
            texts[base * 10 + copy] = " ".join(own)
    texts |= {200: None, 201: "", 202: " \n\t", 203: "Two words", 204: "two  WORDS", 205: "words two", 206: "long " * 30_000}
    rows = [(i, t, "x") for i, t in texts.items()] + [(3, texts[3], "again"), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = near_duplicates(docs, percent=80).collect()
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups(links, sets)
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)


def expected_groups(texts, percent):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return groups(links, sets)


def template_family(pairs):
    """Pages of one template, mostly 0.81 alike, in pairs that are 0.85 alike."""
    random = np.random.default_rng(3)
    texts = {}
    for pair in range(pairs):
        places = random.permutation(150)[:14] * 5 + 4
        for page in range(2):
            words = [f"w{i}" for i in range(754)]
            for k in places[:2]:
                words[k] = f"p{pair}"
            for k in places[2 + 6 * page : 8 + 6 * page]:
                words[k] = f"p{pair}-{page}"
            texts[2 * pair + page] = " ".join(words)
    return texts


def test_pairs_are_found_among_pages_just_below_the_threshold(spark):
    texts = template_family(60)
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == expected_groups(texts, 85)


def test_a_node_that_no_path_splits_is_still_joined(spark):
    """More near copies than a node compares at once: each differs from the others in one word."""
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words[: i % 300], f"own{i}", *words[i % 300 + 1 :]])) for i in range(400)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert {r.component_id for r in found} == {0}


def test_pairs_meet_in_a_node_that_no_path_splits(spark):
    """Pages that share one template, below the threshold, with pairs right at it, of which about 2 in 1000 may be missed."""
    texts = template_family(300)
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent=85).collect()
    expected = expected_groups(texts, 85)
    assert sum(r.component_id != expected[r.doc_id] for r in found) <= 3


VECTORS = "vec_id long, embedding array<float>, n_links string"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(2)
    x = random.normal(size=(150, 64)).astype(np.float32)
    for i in range(0, 60, 3):
        x[i + 1] = x[i] + random.normal(size=64) * 0.1 * (i % 5)
        x[i + 2] = x[i]
    odd = [(900, None), (901, []), (902, [0.0] * 64), (903, [float("nan")] * 64), (904, [None] + [1.0] * 63), (905, [1.0, 2.0])]
    return x, [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(i, v, None) for i, v in odd]


def test_near_vectors_equal_brute_force(spark, vectors):
    x, rows = vectors
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    expected = groups([(int(a), int(b)) for a, b in np.argwhere(near)], range(len(x)))
    for i in range(len(x)):
        assert (found[i].n_links, found[i].component_id) == (near[i].sum(), expected[i])
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906)) and len(found) == len(rows)


@pytest.mark.parametrize("dimensions", [4, 8, 16, 32, 64])
def test_pairs_at_the_threshold_share_a_cell(dimensions):
    """Random pairs with a cosine of 0.951 meet within some block's share of their distance."""
    random = np.random.default_rng(dimensions)
    a, b = random.normal(size=(2, 2000, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.951 * a + (1 - 0.951**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    (left, p), (right, q) = _cells(a), _cells(b)
    within = [((left[:, s] - right[:, s]) ** 2).sum(axis=1) <= 0.1 * (s.stop - s.start) / dimensions for s in _blocks(dimensions)]
    assert ((p == q) & np.stack(within, axis=1)).any(axis=1).mean() >= 0.99


def test_neighbours_reach_the_wanted_recall(spark, vectors):
    x, rows = vectors
    found = nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, k=5).collect()
    hits = 0
    for q in range(0, 150, 10):
        distance = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        distance[q] = np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 6))
        assert np.allclose([r.score for r in own], distance[[r.vec_id for r in own]], rtol=1e-12)
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(150), distance))[:5].tolist()))
    assert hits >= 0.9 * 75


def test_neighbours_across_blocks_and_odd_rows(spark, monkeypatch):
    """Many blocks, two lengths of vectors, a repeated row and fewer candidates than asked for."""
    monkeypatch.setattr(nearest, "ROWS", 10)
    random = np.random.default_rng(4)
    x = random.normal(size=(60, 3))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7, x[7].tolist()), (100, [1.0, 2.0]), (110, [3.0, 2.0]), (None, [1.0, 1.0, 1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=4).collect()
    assert {(r.vec_id, r.score) for r in found if r.query_id == 100} == {(110, 2.0)}
    hits = 0
    for q in range(0, 60, 10):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(distance)[:4].tolist()))
    assert hits >= 0.9 * 24


def test_empty_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    empty = spark.createDataFrame([], VECTORS)
    assert near_vectors(empty).count() == 0
    assert nearest_neighbours(empty, F.col("vec_id") % 10 == 0).count() == 0
