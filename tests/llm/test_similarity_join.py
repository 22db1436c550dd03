"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np

from roadwatch.llm.similarity_join import _cells, keep_first_of_groups, linked_groups, near_duplicates


def brute_groups(rows):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited_texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "One two"), (904, "one TWO"), (905, "one two three")]
    for i in range(160):
        base = random.Random(i // 8).choices(words, k=[9, 12, 25, 60, 300][i % 5])
        for _ in range(rng.randint(0, 3)):
            base[rng.randrange(len(base))] = rng.choice(words)
        rows.append((i, " ".join(base[:len(base) - rng.randint(0, 1)])))
    rows += [(1000 + i, " ".join(f"v{(k * 7) % 90}" for k in range(90 + i % 9))) for i in range(40)]
    return rows


def test_groups_equal_all_pairs(spark, corpus):
    rows = edited_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark, corpus(rows)).collect()}
    assert got == brute_groups(rows)


def test_large_meetings_are_cut(spark, corpus, monkeypatch):
    monkeypatch.setattr("roadwatch.llm.similarity_join.PART_TEXTS", 7)
    rows = edited_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark, corpus(rows)).collect()}
    assert got == brute_groups(rows)


def test_cells_of_a_family_grow_with_its_texts(spark, monkeypatch):
    monkeypatch.setattr("roadwatch.llm.similarity_join.PART_TEXTS", 50)

    def cells(n, apart):
        meetings = spark.range(n).selectExpr("0L meeting", "id doc_id")
        grouped = meetings.where(f"doc_id = 0 OR doc_id >= {apart}")
        return _cells(meetings, grouped, spark.createDataFrame([(0, n // 50)], "meeting long, parts long")).collect()

    assert cells(2000, 1) == []  # all link with the first text
    assert len(cells(8000, 41)) < 4.5 * len(cells(2000, 41))
    # Every text outside the group meets all others.
    found = {}
    for r in cells(400, 70):
        found.setdefault(r.cell, set()).add(r.doc_id)
    for i in range(1, 70):
        assert set().union(*(own for own in found.values() if i in own)) == set(range(400))


def test_groups_join_through_a_middle_text():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 20, 10)]
    assert sorted(linked_groups(np.array([5, 9, 7]), sets)) == [(7, 5), (9, 5)]


def test_first_of_each_group_stays(spark, corpus):
    text = "a b c d e f g"
    docs = corpus([(3, text), (2, text), (None, text), (7, None), (8, None)])
    assert sorted((r.doc_id or 0) for r in keep_first_of_groups(spark, docs).collect()) == [0, 2, 7, 8]


def test_empty_table(spark, corpus):
    assert near_duplicates(spark, corpus([])).count() == 0
