"""Repeated passages and similar documents against brute force on small rows."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd

from sigtally.llm import components, jaccard_join
from sigtally.llm.components import connected_components
from sigtally.llm.suffix_dedup import remove_repeats

LENGTH = 400


def repeats_by_force(rows):
    data = {i: (text or "").encode() for i, text in rows}
    seen = Counter(d[s : s + LENGTH] for d in data.values() for s in range(len(d) - LENGTH + 1))
    found = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for s in range(len(d) - LENGTH + 1):
            if seen[d[s : s + LENGTH]] > 1:
                gone[s : s + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, g in zip(d, gone) if not g)
        found[i] = (len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return found


def test_removes_exactly_the_repeated_bytes(texts):
    pick = random.Random(5)
    prose = lambda n: " ".join(pick.choice(["é", "the", "of", "lorem", "ing"]) + pick.choice("abcdefgh") for _ in range(n))
    passage = prose(200)
    rows = [prose(pick.randint(0, 60)) + passage[pick.randint(0, 300) : pick.randint(500, 900)] + prose(pick.randint(0, 60)) for _ in range(30)]
    rows += [None, "", "a" * 1000, "ab" * 600, passage + passage, rows[0], "x" * 399, "y" * 400, "y" * 400 + "z"]
    docs = texts(*rows)
    got = {r.doc_id: tuple(r)[1:5] for r in remove_repeats(docs).collect()}
    assert got == repeats_by_force([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_tables_give_empty_results(texts):
    none = texts("a").where("doc_id < 0")
    assert remove_repeats(none).count() == 0
    assert jaccard_join.similar_components(none).count() == 0


def components_by_force(rows, ngram, percent):
    sets, parent = {}, {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + ngram]) for k in range(max(1, len(words) - ngram + 1))} if words else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_links_similar_texts_and_no_others(texts, monkeypatch):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [pick.choice(words) for _ in range(120)]
    rows = []
    for _ in range(150):
        own = list(base)
        for _ in range(pick.choice([0, 1, 2, 3, 5, 8])):
            own[pick.randrange(len(own))] = pick.choice(words)
        rows.append(" ".join(own))
    docs = texts(*rows, None, "", "a B", "A\tb", "É a b", "é a b")
    given = [(r.doc_id, r.text) for r in docs.collect()]
    for ngram, percent, size in ((3, 90, 2_000_000), (5, 80, 4_000)):
        monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", size)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_components(docs, ngram, percent).collect()}
        assert got == components_by_force(given, ngram, percent)


def test_links_a_pair_among_older_half_similar_texts(texts, monkeypatch):
    pick = random.Random(11)
    rows, pairs = [], []
    for topic in range(6):
        word = lambda: f"t{topic}w{pick.randrange(5000)}"
        base = [word() for _ in range(150)]
        for changes in [15] * 200 + [0, 2]:
            own = list(base)
            for at in pick.sample(range(0, 150, 3), changes):
                own[at] = word()
            rows.append(" ".join(own))
        pairs.append((len(rows) - 2, len(rows) - 1))
    docs = texts(*rows)
    want = components_by_force(list(enumerate(rows)), 3, 90)
    assert all(want[a][1] == want[b][1] for a, b in pairs)
    for size in (jaccard_join.LIST_BLOCK, 20):
        monkeypatch.setattr(jaccard_join, "LIST_BLOCK", size)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_components(docs, 3, 90).collect()}
        assert got == want


def test_components_of_chains_stars_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(20, 40)] + [(5, i) for i in range(1, 10)] + [(3, 3), (None, 4), (50, None), (1, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**dict.fromkeys(range(20, 41), 20), **dict.fromkeys(range(1, 10), 1)}


def test_components_that_are_stars_take_no_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or df.localCheckpoint())
    edges = [(1, i) for i in range(2, 30)] + [(i, 40) for i in range(41, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long"), "stars").collect()}
    assert got == {**dict.fromkeys(range(1, 30), 1), **dict.fromkeys(range(40, 50), 40)}
    assert written == ["stars"]


def test_sets_are_tied_to_the_smallest_that_links_reach():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in range(0, 12, 3)] + [np.arange(500, 600, dtype=np.uint64)]
    group = pd.DataFrame({"doc_id": [9, 4, 7, 5, 1], "tokens": [s.tobytes() for s in sets]})
    assert jaccard_join.connecting_links(group, 90) == [(5, 4), (7, 4), (9, 4)]
