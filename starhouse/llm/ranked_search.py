"""Ranked lexical search of many items over all documents.

An item sees of a document only how often each item word occurs in it, and how
long it is. Documents that agree in both are one class: found by hash, told
apart by their bytes, and scored once. Copies and documents of little overlap
with the items thus cost one score however many they are. The best classes are
then expanded into their documents.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from starhouse.session import staged

ITEM_TERMS = 200_000
PIECE_BYTES = 1 << 22
POSTINGS = 1 << 21

# Every ASCII character that is no letter or digit parts terms; A-Z are lower-cased.
_PLAIN = bytes(ord(chr(c).lower()) if chr(c) in string.ascii_letters + string.digits else 32 for c in range(128)) + bytes(range(128, 256))


def term_counts(text: bytes) -> Counter:
    """How often each term occurs; long texts are taken in pieces that end between terms."""
    plain, found, at = text.translate(_PLAIN), Counter(), 0
    while at < len(plain):
        stop = plain.find(b" ", at + PIECE_BYTES)
        stop = len(plain) if stop < 0 else stop
        found.update(plain[at:stop].split())
        at = stop
    return found


def _bags(vocabulary: dict[bytes, int]):
    """Per document the number of its terms, and number and frequency of those in ``vocabulary``, in order."""
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, out = [], []
            for text in batch.column(1):
                found = term_counts(text.as_py() or b"")
                known = sorted((vocabulary[t], n) for t, n in found.items() if t in vocabulary)
                sizes.append(found.total())
                out.append(np.array(known, "<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(out, pa.binary())], ["id", "n", "bag"])
    return bags


def _document_counts(n_terms: int):
    """In how many documents each term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4")[::2], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])
    return count


def _score(first: np.ndarray, item: np.ndarray, weight: np.ndarray, n_items: int, k: int):
    """The best classes of each item. Term t stands in the items ``item[first[t]:first[t + 1]]``, with its weight in each."""
    def score_chunk(m: np.ndarray, owner: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        impact = 1_000_000_000 * tf // (1000 * tf + 12 * m[owner])
        held = first[term + 1] - first[term]
        posting = np.arange(held.sum()) + np.repeat(first[term] - np.cumsum(held) + held, held)
        scores = np.zeros(len(m) * n_items, np.int64)
        np.add.at(scores, np.repeat(owner * n_items, held) + item[posting], weight[posting] * np.repeat(impact, held))
        return scores.reshape(len(m), n_items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((k, n_items), np.int64)
        for batch in batches:
            # By least id, so that of equal scores the first ones count.
            batch = batch.take(pc.sort_indices(pc.list_element(batch.column(2), 0).field("id"), null_placement="at_end"))
            m, bags = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            entries = np.frombuffer(b"".join(bags), "<i4").reshape(-1, 2).astype(np.int64)
            owner = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
            load = np.cumsum(np.bincount(owner, first[entries[:, 0] + 1] - first[entries[:, 0]], len(bags)) + n_items)
            cuts = np.unique(np.concatenate(([0], np.flatnonzero(np.diff(load // POSTINGS)) + 1, [len(bags)])))
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                own = slice(*np.searchsorted(owner, (low, high)))
                scores = score_chunk(m[low:high], owner[own] - low, entries[own, 0], entries[own, 1])
                row, found = np.nonzero(scores >= np.maximum(best.min(axis=0), 1))
                order = np.lexsort((row, -scores[row, found], found))
                row, found = row[order], found[order]
                start = np.searchsorted(found, found)
                top = np.arange(len(found)) - start < k
                row, found = row[top], found[top]
                best = np.partition(np.concatenate((best, scores)), -k, axis=0)[-k:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int32()), pa.array(scores[row, found]), batch.column(2).take(pa.array(row + low))],
                    ["item", "score", "members"])
    return search


def _search_block(documents: DataFrame, items: list[tuple[object, Counter]], id_type: str, k: int) -> DataFrame:
    """The ``k`` best documents for each of ``items``: item (its place in the list), rank, doc_id, score."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    bags = staged(documents.mapInArrow(_bags(vocabulary), f"id {id_type}, n long, bag binary").where("n > 0"), "term-bags")
    n_documents, n_terms = bags.agg(F.count("*"), F.sum("n")).first()
    held = bags.select("bag").mapInArrow(_document_counts(len(vocabulary)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    weight = {r.term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * r.df + 1))) for r in held.collect()}

    postings = sorted((vocabulary[t], i, n * weight.get(vocabulary[t], 0)) for i, (_, terms) in enumerate(items) for t, n in terms.items())
    term, item, weights = np.array(postings, np.int64).reshape(-1, 3).T.copy()
    first = np.searchsorted(term, np.arange(len(vocabulary) + 1))

    same = [F.xxhash64("bag").alias("hash"), "m", "bag"]
    length = F.expr(f"75 + (25 * n * {n_documents}L) div {n_terms or 1}L").alias("m")
    place = F.row_number().over(Window.partitionBy("hash", "m", "bag").orderBy(F.col("id").asc_nulls_last()))
    classes = (
        bags.where("length(bag) > 0").select("id", "bag", length).select("id", *same)
        .withColumn("place", place).where(F.col("place") <= k)  # an item never lists more of one class
        .groupBy("hash", "m", "bag").agg(F.array_sort(F.collect_list(F.struct("place", "id"))).alias("members")))
    member = f"array<struct<place: int, id: {id_type}>>"
    best = classes.select("m", "bag", "members").mapInArrow(
        _score(first, item, weights, len(items), k), f"item int, score long, members {member}")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last()))
    return (best.select("item", "score", F.explode("members.id").alias("doc_id"))
            .withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "doc_id", "score"))


def search_items(
    documents: DataFrame, items: DataFrame, k: int = 20, block_terms: int = ITEM_TERMS,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each row of ``items``: item_id, rank, doc_id, score.

    A term weighs the more the fewer documents hold it, counts less with each
    repetition, and less in long documents. Equal scores rank by id, null ids
    last; documents without a term of the item are not listed. Null and empty texts
    have no terms. Repeated rows are documents, or items, of their own.

    Items come in blocks of at most ``block_terms`` terms (or one item), so what the
    tasks are sent is bounded; each block is searched in one pass over the documents.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column), F.col(text_column).cast("binary"))
    named = f"item int, item_id {items.schema[item_column].dataType.simpleString()}"
    found = spark.createDataFrame([], f"{named.split(', ')[1]}, rank int, doc_id {id_type}, score long")

    def search(block: list[tuple[object, Counter]]) -> DataFrame:
        names = spark.createDataFrame([Row(item=i, item_id=name) for i, (name, _) in enumerate(block)], named)
        return _search_block(texts, block, id_type, k).join(F.broadcast(names), "item").select(*found.columns)

    block, size = [], 0
    for row in items.select(item_column, F.col(item_text_column).cast("binary")).toLocalIterator():
        terms = term_counts(bytes(row[1] or b""))
        if block and size + len(terms) > block_terms:
            found, block, size = found.union(search(block)), [], 0
        if terms:
            block.append((row[0], terms))
            size += len(terms)
    return found.union(search(block)) if block else found
