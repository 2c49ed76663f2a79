"""Ranked search against scoring every document by the formula."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from starhouse.llm import ranked_search
from starhouse.llm.ranked_search import search_items

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or ""))


def brute_force(documents, items, k):
    """Sorted rows of (item_id, rank, doc_id, score)."""
    bags = [(i, terms(t)) for i, t in documents if terms(t)]
    n_all, length = len(bags), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 75 + 25 * bag.total() * n_all // length
            score = sum(n * math.floor(1000 * math.log((2 * n_all + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t, n in terms(text).items() if t in bag)
            if score:
                scored.append((-score, doc_id is None, doc_id))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scored[:k], 1)]
    return sorted(map(repr, out))


@pytest.mark.parametrize("block_terms", [200_000, 150])
def test_search_equals_brute_force(spark, odd_documents, texts, block_terms, monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", 100)
    monkeypatch.setattr(ranked_search, "POSTINGS", 5000)
    items = [("a", texts[20]), ("b", texts[31][:600]), ("b", "İstanbul ÉA 42 done done"), (None, texts[47][:900]), ("c", None), ("d", "... !"), ("e", "zzzz")]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id string, text string, rank int")
    got = search_items(odd_documents, table, k=7, block_terms=block_terms).collect()
    assert sorted(repr(tuple(r)) for r in got) == brute_force([(r.doc_id, r.text) for r in odd_documents.collect()], items, 7)


def test_equal_scores_rank_by_id(spark):
    documents = [(i, "one two" if i % 2 else "TWO, one") for i in range(60, 0, -1)] + [(0, "three"), (99, None)]
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    items = spark.createDataFrame([("i", "two")], "item_id string, text string")
    assert [(r.rank, r.doc_id) for r in search_items(table, items).orderBy("rank").collect()] == [(i, i) for i in range(1, 21)]


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([("i", "a b")], "item_id string, text string")
    assert search_items(documents.limit(0), items).count() == 0
    assert search_items(documents, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
