"""Packing, counting and shards against the tokenizer library and exact round trips."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm import jobs
from starhouse.llm.best_fit_packing import best_fit, pack_token_matrices
from starhouse.llm.byte_shards import assign_shards
from starhouse.llm.harmonic_packing import cut_lengths, pack_documents
from starhouse.llm.token_counts import with_token_count


@pytest.fixture(scope="module")
def ids(texts, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_cut_lengths_waste_little():
    for total in range(1, 5000):
        lengths = cut_lengths(total, 2048)
        assert sum(lengths) == total and all(2048 // n * n >= 0.9 * 2048 for n in lengths)


def test_harmonic_packing_is_exact_and_tight(documents, ids, tokenizer_path):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(documents, tokenizer_path, capacity=256).collect():
        own = [*ids[p.doc_id], 1]
        data = np.array(own[p.start:p.start + p.length], "<u4").tobytes()
        assert (p.doc_tokens, p.ids) == (len(own), data)
        pieces[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    for placed, total in [*((p, len(ids[i]) + 1) for i, p in pieces.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(placed):
            assert start == at
            at += length
        assert at == total or total is None and at <= 256
    assert set(pieces) == set(ids)
    used = [sum(n for _, n in s) for s in sequences.values()]
    assert sum(used) > 0.97 * sum(n if n & (n - 1) == 0 else 256 for n in used)


def test_packed_job_gives_checksums_of_the_ids(spark, documents, tokenizer_path, tmp_path):
    documents.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    ids = {(p.doc_id, p.start): p.ids for p in pack_documents(spark.read.parquet(f"{tmp_path}/documents.parquet"), tokenizer_path).collect()}
    packed = jobs.packed_documents(spark, str(tmp_path))
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert {(p.doc_id, p.start): p.ids_crc32 for p in packed.collect()} == {k: zlib.crc32(v) for k, v in ids.items()}


def test_packing_odd_and_empty_tables(odd_documents, tokenizer_path):
    packed = pack_documents(odd_documents, tokenizer_path)
    assert packed.where("start = 0").count() == odd_documents.count()
    assert pack_documents(odd_documents.limit(0), tokenizer_path).count() == 0
    assert pack_token_matrices(odd_documents.limit(0), tokenizer_path).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    assert best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    assert best_fit([10, 1], 10) == [[0], [1]]


def test_token_matrices_round_trip(documents, ids, tokenizer_path):
    found = defaultdict(dict)
    for row in pack_token_matrices(documents, tokenizer_path, capacity=256, block_tokens=5000).collect():
        tokens, positions = np.frombuffer(row.input_ids, "<u4"), np.frombuffer(row.position_ids, "<u2")
        assert len(tokens) == len(positions) == 256
        bounds = row.cumulative_lengths
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, bounds, bounds[1:], strict=False):
            found[doc][start] = tokens[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert {i: sum((p[s] for s in sorted(p)), []) for i, p in found.items()} == {i: [*t, 1] for i, t in ids.items()}


def test_token_counts_equal_the_library(documents, ids, tokenizer_path):
    counted = with_token_count(documents, tokenizer_path, count_column="shard")
    assert counted.columns == documents.columns
    assert {r.doc_id: r.shard for r in counted.collect()} == {i: len(t) for i, t in ids.items()}
    assert with_token_count(documents.limit(0), tokenizer_path).count() == 0


def test_shards_are_contiguous_balanced_and_gapless(odd_documents):
    size = F.octet_length("text")
    rows = assign_shards(odd_documents, size, ["doc_id"], 4).withColumn("size", size).collect()
    assert len(rows) == odd_documents.count()
    rows.sort(key=lambda r: (r.shard, r.slot))
    order = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert order == sorted(order)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        total, largest = sum(r.size or 0 for r in rows), max(r.size or 0 for r in rows)
        assert abs(sum(r.size or 0 for r in own) - total / 4) <= largest
    assert assign_shards(odd_documents.limit(0), size, ["doc_id"], 4).count() == 0


def test_shards_equal_running_totals(documents, texts):
    sizes = {i: len((t or "").encode()) + 1 for i, t in sorted(texts.items())}
    expected, before, slots = {}, 0, [0] * 8
    for doc_id, size in sizes.items():
        shard = (2 * before + size) * 8 // (2 * sum(sizes.values()))
        expected[doc_id] = (shard, slots[shard])
        slots[shard] += 1
        before += size
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    assert {r.doc_id: (r.shard, r.slot) for r in assign_shards(documents, size, ["doc_id"], 8).collect()} == expected
