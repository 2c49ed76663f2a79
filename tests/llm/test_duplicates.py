"""Near-duplicate components and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from starhouse.llm import suffix_dedup
from starhouse.llm.components import component_labels
from starhouse.llm.simhash import cell_links, keep_one_per_component, near_duplicate_components
from starhouse.llm.suffix_array import common_prefixes, repeated_starts, suffix_array


def fingerprint(text):
    own = (text or "").encode().lower().split()
    grams = [b" ".join(own[i:i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            label[a] = min(label[b] for b in nodes if linked(a, b))
    return label


def test_near_duplicates_equal_brute_force(documents, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    label = smallest_reachable(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = near_duplicate_components(documents, shingle=4, distance=4).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], label[i]) for i in texts}
    kept = keep_one_per_component(documents)
    assert {r.doc_id for r in kept.collect()} == set(label.values()) and set(kept.columns) == set(documents.columns)


def test_near_duplicates_of_odd_and_empty_tables(odd_documents):
    assert near_duplicate_components(odd_documents).count() == odd_documents.count()
    assert near_duplicate_components(odd_documents.limit(0)).count() == 0


def test_each_component_keeps_exactly_one_row(spark, texts):
    one, other = texts[20], texts[47]
    rows = [(1, one), (1, one), (2, one), (None, one), (None, other), (None, other), (1, other), (3, other)]
    kept = keep_one_per_component(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, one), (1, other)])


def test_dense_cells_stay_connected_without_all_pairs():
    rnd = random.Random(5)
    prints = np.array(sorted({sum(1 << rnd.randrange(12) for _ in range(3)) for _ in range(300)}), np.uint64)
    links = list(cell_links(prints, 4))
    assert len(links) < len(prints)
    assert all(int(a ^ b).bit_count() <= 4 for a, b in links)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_suffix_array_and_prefixes():
    rnd = random.Random(2)
    for turn in range(400):
        text = bytes(rnd.randrange(rnd.randint(1, 4)) for _ in range(rnd.randint(1, 50))) * (1 + turn % 3)
        text += b"\1" * (turn % 100 == 0) * 600
        data = np.frombuffer(text, np.uint8)
        order = sorted(range(len(text)), key=lambda i, text=text: text[i:])
        assert suffix_array(data).tolist() == order
        before, common = common_prefixes(data, np.array(order))
        for low, high in zip(order, order[1:], strict=False):
            n = common[high]
            assert before[high] == low and text[low:low + n] == text[high:high + n]
            assert text[low + n:low + n + 1] != text[high + n:high + n + 1]
        found = Counter(text[i:i + 3] for i in range(len(text) - 2))
        assert repeated_starts(data, 3).tolist() == [found[text[i:i + 3]] > 1 for i in range(len(text))]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 4000])
def test_repeated_passages_equal_brute_force(odd_documents, shard_bytes, monkeypatch):
    """Also with keys too large for one shard, which are cut anew, and with hot keys."""
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(suffix_dedup, "HOT_ROWS", shard_bytes // 1000)
    length, expected = 400, []
    bodies = [(r.doc_id, (r.text or "").encode()) for r in odd_documents.collect()]
    found = Counter(b[i:i + length] for _, b in bodies for i in range(len(b) - length + 1))
    for doc_id, b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if found[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        expected.append((doc_id, bytes(x for x, g in zip(b, gone, strict=True) if not g), sum(gone), runs))
    rows = suffix_dedup.remove_repeats(odd_documents, length).select(
        "doc_id", F.col("repeats.kept"), "repeats.n_removed", "repeats.n_spans").collect()
    assert sorted(repr((r[0], bytes(r[1]), r[2], r[3])) for r in rows) == sorted(map(repr, expected))


def test_periodic_texts_take_one_row_per_passage():
    bodies = [b"0123456789" * 50, b"x" * 60, b"no repeats at all in here", b""]
    batch = pa.RecordBatch.from_pydict({"document": range(4), "body": bodies})
    rows = [r for found in suffix_dedup._scan(20, 20)(iter([batch])) for r in found.to_pylist()]
    starts = {}
    for r in rows:
        for at in (r["start"], *r["more"]):
            assert bodies[r["document"]][at:at + 20] == bodies[r["document"]][r["start"]:r["start"] + 20]
            starts.setdefault(r["document"], []).extend(range(at, at + r["stop"] - r["start"]))
    assert {d: sorted(s) for d, s in starts.items()} == {0: list(range(481)), 1: list(range(41)), 2: list(range(6))}
    assert sum(r["document"] == 0 for r in rows) == 10


def test_hashes_alone_make_no_passages_equal():
    data, at = np.frombuffer(b"abcdabcdabce", np.uint8), np.array([0, 4, 8])
    assert suffix_dedup.equal_passages(data, at, np.array([False, True, True]), 4).tolist() == [False, True, False]


def test_clashing_column_names_stay(spark, texts):
    rows = [(i, t, "mine", i, "x") for i, t in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, repeats string, place long, document string")
    for result in (suffix_dedup.without_repeats(table, 200), keep_one_per_component(table)):
        assert result.schema == table.schema
        assert all((r.repeats, r.place, r.document) == ("mine", r.doc_id, "x") for r in result.collect())


def test_passages_of_an_empty_table(odd_documents):
    assert suffix_dedup.without_repeats(odd_documents.limit(0)).columns == odd_documents.columns
    assert suffix_dedup.without_repeats(odd_documents.limit(0)).count() == 0
