"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Each pair of neighbouring fingerprint bits is a segment. The embedding of a
fingerprint is the number of ones in each of its 32 segments, and the Manhattan
distance of two embeddings never exceeds the fingerprints' bit distance. Counts
are written in unary (00, 01, 11), so an embedding is a 64-bit number and the
Manhattan distance of two is the number of bits in which they differ.

Fingerprints within distance d agree in at least g - d of g groups of segments.
The counts in each choice of g - d groups are a grid cell, and near fingerprints
meet in at least one cell. Inside a cell, candidates pass the Manhattan bound
first and the exact bit distance then.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.components import component_labels
from starhouse.operators.joins import skew_safe_join
from starhouse.session import staged

HASH_SEED = 42
GROUPS = 8  # of eight bits, that is four segments, each
BLOCK = 1 << 16
HOT_ROWS = 200_000


def text_fingerprint(text: bytes, shingle: int) -> int:
    """64 majority bits over the hashes of all word shingles; 0 without words."""
    words = text.lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle, len(words))
    bounds = list(zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(bounds), BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in bounds[i:i + BLOCK]]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(bounds), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int, id_column: str, text_column: str) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row."""
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return documents.select(F.col(id_column).alias("doc_id"), of_texts(F.col(text_column).cast("binary")).alias("fingerprint"))


def embedding(prints: np.ndarray) -> np.ndarray:
    """Ones per two-bit segment, in unary."""
    low, high = prints & np.uint64(0x5555555555555555), (prints >> np.uint64(1)) & np.uint64(0x5555555555555555)
    return (low | high) | ((low & high) << np.uint64(1))


def near(one: np.ndarray, other: np.ndarray, distance: int) -> np.ndarray:
    """Where two fingerprints are within ``distance`` bits; the Manhattan bound decides first."""
    close = np.bitwise_count(embedding(one) ^ embedding(other)) <= distance
    if close.any():
        exact = np.bitwise_count(one ^ other) <= distance
        close &= exact
    return close


def cell_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever near fingerprints connect, without listing all pairs.

    Each fingerprint looks only at those that nothing has reached yet, so a dense
    group of thousands costs about one look per member.
    """
    left = prints
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            hit = near(left, at, distance)
            if hit.any():
                for other in left[hit]:
                    yield at, other
                frontier.extend(left[hit])
                left = left[~hit]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links a, b between distinct fingerprints that connect all pairs within ``distance`` bits."""
    masks = []
    for chosen in combinations(range(GROUPS), GROUPS - distance):
        mask = sum(0xFF << (8 * g) for g in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    cells = (
        prints.select("fingerprint", F.expr("fingerprint & 6148914691236517205").alias("low"),
                      F.expr("shiftrightunsigned(fingerprint, 1) & 6148914691236517205").alias("high"))
        .select("fingerprint", F.expr("(low | high) | shiftleft(low & high, 1)").alias("counts"))
        .select("fingerprint", "counts", F.posexplode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("choice", "mask"))
        .select("choice", F.expr("counts & mask").alias("cell"), "fingerprint"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def found(rows: np.ndarray) -> pa.RecordBatch:
            """Links inside the cells of ``rows`` (choice, cell, fingerprint), which are sorted."""
            new_cell = np.flatnonzero((np.diff(rows[:, :2], axis=0) != 0).any(axis=1)) + 1
            bounds = np.concatenate(([0], new_cell, [len(rows)]))
            sizes = np.diff(bounds)
            prints = rows[:, 2].view(np.uint64)
            pair = bounds[:-1][sizes == 2]
            pair = pair[near(prints[pair], prints[pair + 1], distance)]
            a, b = [prints[pair]], [prints[pair + 1]]
            for start, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                if more := list(cell_links(prints[start:start + size], distance)):
                    one, other = zip(*more, strict=True)
                    a.append(np.array(one, np.uint64))
                    b.append(np.array(other, np.uint64))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if not len(rows):
                continue
            # The last cell may go on in the next batch.
            other = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = other[-1] + 1 if len(other) else 0
            if cut or held and (held[-1][-1, :2] != rows[0, :2]).any():
                yield found(np.concatenate([*held, rows[:cut]]))
                held = []
            held.append(rows[cut:])
        if held:
            yield found(np.concatenate(held))

    return (cells.repartition("choice", "cell").sortWithinPartitions("choice", "cell")
            .mapInArrow(match, "a long, b long").distinct())


def near_duplicate_components(
    documents: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document row: doc_id, fingerprint (signed long), component_id.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; component_id is the smallest id that links lead to. Equal fingerprints
    are one node, so thousands of copies cost as much as one. Null and empty texts
    have no words and the fingerprint 0. Repeated rows repeat; a row without id
    gets the component of its fingerprint, null if no row with an id is in reach.
    """
    prints = staged(fingerprints(documents, shingle, id_column, text_column), "fingerprints")
    nodes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "nodes")
    labels = component_labels(links(nodes, distance))
    reached = nodes.join(labels, nodes["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = reached.groupBy(F.col("component").alias("reachable")).agg(F.min("first_id").alias("component_id"))
    # Members of a large component, and copies of one text, are spread over tasks.
    named = skew_safe_join(reached, smallest, "component", "reachable", "inner", HOT_ROWS, spread_by=["fingerprint"])
    return skew_safe_join(
        prints, named.select(F.col("fingerprint").alias("node"), "component_id"), "fingerprint", "node", "inner", HOT_ROWS,
        spread_by=["doc_id"]).select("doc_id", "fingerprint", "component_id")


def keep_one_per_component(
    documents: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row of ``documents`` per component, with all its columns: the one with the smallest id.

    Rows are told apart by a number of their own, not by their id, so of repeated
    rows, rows without id and different texts under one id just one per component
    stays as well. A row without id stays only if no row of its component has one.
    """
    # Written once, because the numbers may differ when the rows are read again.
    rows = staged(documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "rows")
    own_id, text = F.col("row")[id_column], F.col("row")[text_column].alias("text")
    keyed = rows.select(F.struct(own_id.isNull().alias("unnamed"), own_id.alias("id"), "place").alias("key"), text)
    components = near_duplicate_components(keyed, shingle, distance, "key", "text")
    others = components.where("doc_id != component_id").select("doc_id.place")
    return rows.join(others, "place", "left_anti").select(*(F.col("row")[c].alias(c) for c in documents.columns))
