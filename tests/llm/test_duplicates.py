"""The n-gram join, the embedding forest and components against all pairs."""

import random
from pathlib import Path

import numpy as np

from ledgerloom.llm import text_units,  embedding_forest, prefix_tree_join
from ledgerloom.llm.components import components
from ledgerloom.session import work_dir
from tests.llm.conftest import prose


def _groups(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in ids}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    random.Random(0).shuffle(links)
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert found == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 130)}}


def _ngrams(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_all_pairs(spark, documents):
    rng, rows = random.Random(3), []
    for k in range(60):  # made-up near copies with more and more changes
        words = prose(20 + k % 6, 80).split()
        for _ in range(k // 6):
            words[rng.randrange(80)] = f"edit{k}"
        rows.append((100 + k, " ".join(words)))
    frame = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {d: _ngrams(t) for d, t in frame.collect()}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = _groups(sets, links)
    found = prefix_tree_join.join_similar(frame).collect()
    assert len(found) == frame.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(s), want[d]) for d, s in sets.items()}
    assert prefix_tree_join.join_similar(frame.limit(0)).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    made = np.concatenate([centres, np.repeat(centres[:8], 6, axis=0) + 0.05 * rng.standard_normal((48, 16))])
    made = np.concatenate([made, made[:3]])  # exact copies
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0] * 3]
    rows = [(i, v, 1) for i, v in enumerate([*made.tolist(), *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept long")
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    links = [(a, b) for a in range(len(made)) for b in range(a + 1, len(made)) if unit[a] @ unit[b] >= 0.9]
    want = _groups(range(len(rows)), links)
    found = {r.vec_id: r for r in embedding_forest.near_duplicates(frame).collect()}
    assert {i: r.component_id for i, r in found.items()} == want
    assert all(found[i].n_links == sum(i in pair for pair in links) for i in want)
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert embedding_forest.near_duplicates(frame.limit(0)).count() == 0


def _link_counts(made):
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    return (unit @ unit.T >= 0.9).sum(axis=1) - 1


def _found_counts(spark, vectors, trees):
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = embedding_forest.near_duplicates(frame, trees=trees).collect()
    return np.array([r.n_links for r in sorted(found)])


def test_groups_that_fit_stay_whole_while_others_are_split(spark):
    rng = np.random.default_rng(8)
    group = rng.standard_normal(16) + 0.2 * rng.standard_normal((900, 16))
    others = rng.standard_normal((3000, 8))  # another length, so other nodes
    found = _found_counts(spark, [*group.tolist(), *others.tolist()], 1)
    assert (found[:900] == _link_counts(group)).all()


def test_large_groups_of_distinct_near_copies_keep_their_links(spark):
    rng = np.random.default_rng(9)
    group = rng.standard_normal(16) + 0.2 * rng.standard_normal((3000, 16))
    made = np.concatenate([group, rng.standard_normal((2000, 16))])
    found, want = _found_counts(spark, made.tolist(), 2), _link_counts(made)
    assert (found <= want).all()
    assert found[:3000].sum() > 0.99 * want[:3000].sum()


def test_stored_tables_stay_in_proportion_to_the_vectors(spark):
    rng = np.random.default_rng(10)
    made = rng.standard_normal((6000, 32))
    made[3000:] = made[:3000] + 0.1 * rng.standard_normal((3000, 32))
    folder = Path(work_dir(spark, "any")).parent

    def size():
        return sum(f.stat().st_size for f in folder.rglob("*.parquet"))

    before = size()
    assert (_found_counts(spark, made.tolist(), 10) == _link_counts(made)).all()
    assert size() - before < 4 * made.nbytes


def test_trees_keep_near_vectors_together():
    rng = np.random.default_rng(6)
    points = rng.standard_normal((3000, 16))
    points = np.concatenate([points, points + 0.02 * rng.standard_normal(points.shape)])
    together = np.zeros(3000, dtype=bool)
    for seed in range(8):
        splits = embedding_forest.fit(points[::3], seed, 0.1, 5)
        for _, inside in embedding_forest.descend(points, splits):
            assert len(inside) < len(points) / 2
            together[np.intersect1d(inside, inside - 3000)] = True
    assert together.mean() > 0.99


def test_long_texts_are_hashed_piece_by_piece(monkeypatch):
    raw = (" ".join(f"word{k}" for k in range(500)) + "\n\n" + "x" * 300 + "  end ").encode()
    whole = text_units.hashed_words(raw)
    monkeypatch.setattr(text_units, "PIECE", 50)
    pieces = text_units.hashed_words(raw)
    assert len(whole[0]) == 502
    assert all((a == b).all() for a, b in zip(whole, pieces, strict=True))
