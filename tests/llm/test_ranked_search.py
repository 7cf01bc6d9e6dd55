"""Ranked search against scoring every pair. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in TERM.findall(text or "")]


def expected(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    length = sum(sum(c.values()) for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    wanted: dict = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms(t))
    out = []
    for item, query in wanted.items():
        scores = []
        for doc_id, c in counts:
            if not c or doc_id is None:
                continue
            m = 100 - 90 + 90 * sum(c.values()) * n_docs // length
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in query if t in c), doc_id))
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(out, key=str)


def result(spark, docs, items, k=10):
    found = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_terms_of_odd_texts():
    for text in ["", "Ünïcode-ÀB's x_1", "a\x7fb\x00c", "😀 emoji😀x 日本語、テキスト", "{[(1.5)]}"]:
        assert [w.decode() for w in ranked_search.split_terms(text)] == terms(text)


@pytest.mark.parametrize("terms_per_block", [60, 50_000])
def test_best_documents_are_those_of_all_pairs(spark, monkeypatch, terms_per_block):
    monkeypatch.setattr(ranked_search, "TERMS_PER_BLOCK", terms_per_block)
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgÉ1") for _ in range(rng.randint(1, 5))) for _ in range(300)]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), 299)] for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(20)] + [(2000, None), (2001, ""), (2002, text(20_000)), (None, docs[7][1]), (3, docs[3][1])]
    items = [(i, text(rng.randint(1, 30))) for i in range(40)] + [(50, docs[5][1]), (51, None), (52, "-"), (53, "unheard"), (0, text(5)), (None, text(5))]
    assert result(spark, docs, items) == expected(docs, items, 10)


def test_empty_tables(spark):
    assert result(spark, [], [(1, "a")]) == [] == result(spark, [(1, "a")], [])
    assert result(spark, [(1, None)], [(1, "a")]) == []
    assert result(spark, [(1, "a"), (2, "b")], [(1, "a")]) == expected([(1, "a"), (2, "b")], [(1, "a")], 10)


def test_groups_that_cannot_win_are_passed_over():
    # Two kinds of documents and queries that share no term.
    queries = [np.arange(5) + 5 * (i % 2) for i in range(16)]
    root = ranked_search.query_tree(queries, np.full(10, 3.0))
    rows = np.repeat(np.arange(640), 5)
    values = np.random.default_rng(1).integers(1, 100, 3200).astype("f8")
    top = ranked_search.TopDocuments(16, 3)
    pairs = ranked_search.search_piece(top, root, np.arange(640), rows, np.arange(3200) % 5 + 5 * (rows % 2), values, 10)
    sums = 3 * values.reshape(-1, 5).sum(axis=1)
    for q in range(16):
        own = [i for i in np.lexsort((np.arange(640), -sums)) if i % 2 == q % 2][:3]
        assert top.ids[q].tolist() == own
    assert pairs < 32  # half of all pairs of leaves share no term
